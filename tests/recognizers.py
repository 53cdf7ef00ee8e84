"""Recognizer test doubles that let tests inspect how they were called."""

import os
import sys
import time
import uuid
from pathlib import Path

from pyspark import TaskContext, cloudpickle

from clipscribe.recognizers.protocol import Request, Results
from clipscribe.recognizers.tone import ToneRecognizer

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class LoggedCalls(ToneRecognizer):
    """A tone recognizer that writes one log file per call and acts as its own factory."""

    def __init__(self, folder: Path, seconds: float = 0):
        folder.mkdir()
        self.folder = folder
        self.seconds = seconds

    def __call__(self) -> "LoggedCalls":
        return self

    def recognize(self, request: Request) -> Results:
        start_time = time.time()
        time.sleep(self.seconds)
        (self.folder / uuid.uuid4().hex).write_text(f"{start_time} {time.time()}")
        return super().recognize(request)

    def count(self) -> int:
        return len(list(self.folder.iterdir()))

    def most_at_once(self) -> int:
        intervals = [
            tuple(map(float, file.read_text().split()))
            for file in self.folder.iterdir()
        ]
        return max(
            sum(start <= timestamp < end for start, end in intervals)
            for timestamp, _ in intervals
        )


class CrashOnceRecognizer(LoggedCalls):
    """Kills its worker process on a task's first attempt once three calls have been logged."""

    def recognize(self, request: Request) -> Results:
        if TaskContext.get().attemptNumber() == 0 and self.count() >= 3:
            (self.folder / "died").touch()
            os._exit(1)
        return super().recognize(request)

    def has_died(self) -> bool:
        return (self.folder / "died").exists()


class Scripted:
    """Returns canned results keyed by request content, after a configured number of polls."""

    def __init__(self, script: dict, polls: dict | None = None):
        self.script = script
        self.polls = dict(polls or {})

    def __call__(self) -> "Scripted":
        return self

    def recognize(self, request: Request) -> Results:
        assert request[1:] == ("ko-KR", "LINEAR16", 16000)
        return self.script[request.content]

    def submit(self, request: Request) -> Request:
        if request.content == b"refused":
            raise ConnectionError("refused")
        return request

    def poll(self, operation: Request) -> Results | None:
        remaining_polls = self.polls[operation.content] = (
            self.polls.get(operation.content, 0) - 1
        )
        return self.recognize(operation) if remaining_polls < 0 else None
