"""The interface between the jobs and a speech recognizer."""

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple, Protocol

ENCODING = "LINEAR16"
CHANNELS = 1
SAMPLE_BITS = 16
SAMPLE_RATE_HZ = 16_000

# One mapping per utterance, most likely alternative first: {"alternatives": [{"transcript": "..."}]}.
Results = Sequence[Mapping[str, Any]]


class Request(NamedTuple):
    """A recognition request for one audio file."""

    content: bytes
    language_code: str
    encoding: str = ENCODING
    sample_rate_hz: int = SAMPLE_RATE_HZ


class Recognizer(Protocol):
    """A synchronous speech recognizer."""

    def recognize(self, request: Request) -> Results:
        """Return the recognition results. An exception fails only this file."""


class LongRunningRecognizer(Protocol):
    """An asynchronous speech recognizer with a submit-and-poll interface."""

    def submit(self, request: Request) -> Any:
        """Start an operation and return a handle to pass to ``poll``."""

    def poll(self, operation: Any) -> Results | None:
        """Return the results, or ``None`` if still running. An exception fails only this file."""


def extract_transcript(results: Results) -> bytes:
    """Concatenate each result's first alternative, without a separator, as UTF-8 bytes.

    Raises if a result has no alternatives or its text is not valid Unicode.
    """
    return "".join(
        result["alternatives"][0]["transcript"] for result in results
    ).encode()
