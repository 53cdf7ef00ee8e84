"""Operators that call a speech recognizer from Spark tasks.

Each operator passes Arrow batches to one recognizer per task and records every exception as an
error on the row that caused it. Python workers return only text, never audio. Spark repeats the
calls whenever it recomputes a task, so write the result to storage before reusing it.
"""

import math
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from clipscribe.recognizers.protocol import (
    LongRunningRecognizer,
    Recognizer,
    Request,
    extract_transcript,
)
from clipscribe.sources.download import download_error_code

# Approximate upper bound on the calls repeated when a failed task is retried.
CLIPS_PER_TASK = 2_000


class RecognitionResult(NamedTuple):
    """The columns that recognition adds to a row."""

    stt_text: bytes | None = None
    error_code: str | None = None
    error_detail: str | None = None


class Concurrency(NamedTuple):
    """Limits on concurrent calls (cluster-wide and per task) and on clips per wave."""

    total: int | None = None
    per_task: int = 1
    wave_clips: int = 250_000

    def shared_out(self, spark: SparkSession) -> tuple[int | None, int]:
        """Return the maximum task count (None if unlimited) and the concurrent calls per task."""
        if self.total is None:
            return None, self.per_task
        calls_per_task = min(
            self.per_task, math.ceil(self.total / spark.sparkContext.defaultParallelism)
        )
        return self.total // calls_per_task, calls_per_task

    def wave_size(self, spark: SparkSession) -> int:
        """Return the clips per wave, capped by task capacity if there is a cluster-wide limit."""
        max_tasks = self.shared_out(spark)[0]
        return (
            min(self.wave_clips, max_tasks * CLIPS_PER_TASK)
            if max_tasks
            else self.wave_clips
        )

    def spread(self, df: DataFrame, clips: int | None) -> DataFrame:
        """Repartition based on the row count, if known, rather than the size in bytes."""
        num_partitions = self.shared_out(df.sparkSession)[0]
        if clips is not None:
            cores = df.sparkSession.sparkContext.defaultParallelism
            target_partitions = max(
                1, min(clips, cores), math.ceil(clips / CLIPS_PER_TASK)
            )
            num_partitions = min(num_partitions or target_partitions, target_partitions)
        return (
            df.repartition(num_partitions, *df.drop("content").columns)
            if num_partitions
            else df
        )


ONE_CALL_PER_TASK = Concurrency()


def with_language_code(audio: DataFrame, language_code: str) -> DataFrame:
    return audio.withColumn("language_code", lit(language_code))


def recognize(
    audio: DataFrame,
    recognizer: Callable[[], Recognizer],
    concurrency: Concurrency = ONE_CALL_PER_TASK,
    clips: int | None = None,
) -> DataFrame:
    """Replace each row's ``content`` with its recognition result, using its ``language_code``.

    Args:
        clips: The row count. If omitted with no cluster-wide limit, rows are not repartitioned.
    """
    calls_per_task = concurrency.shared_out(audio.sparkSession)[1]

    def recognize_batch(
        client: Recognizer, batch: pa.RecordBatch
    ) -> list[RecognitionResult]:
        return _map_concurrently(
            partial(_recognize_request, client), _iter_requests(batch), calls_per_task
        )

    return _map_batches(concurrency.spread(audio, clips), recognizer, recognize_batch)


def download_and_recognize(
    requests: DataFrame,
    download: Callable[[str], bytes],
    recognizer: Callable[[], Recognizer],
    concurrency: Concurrency = ONE_CALL_PER_TASK,
    clips: int | None = None,
) -> DataFrame:
    """Download and transcribe each ``url`` in the Python worker, so the audio never enters Spark.

    Args:
        clips: The row count. Computed from ``requests`` if omitted.
    """
    clips = requests.count() if clips is None else clips
    calls_per_task = concurrency.shared_out(requests.sparkSession)[1]

    def recognize_url(client: Recognizer, row: dict) -> RecognitionResult:
        try:
            content = download(row["url"])
        except Exception as error:
            return _failure_result(error, download_error_code(error))
        return _recognize_request(client, Request(content, row["language_code"]))

    def recognize_batch(
        client: Recognizer, batch: pa.RecordBatch
    ) -> list[RecognitionResult]:
        return _map_concurrently(
            partial(recognize_url, client), batch.to_pylist(), calls_per_task
        )

    return _map_batches(
        concurrency.spread(requests, clips), recognizer, recognize_batch
    )


def recognize_by_polling(
    audio: DataFrame,
    recognizer: Callable[[], LongRunningRecognizer],
    concurrency: Concurrency = ONE_CALL_PER_TASK,
    *,
    deadline_seconds: float = 600,
    poll_seconds: float = 10,
) -> DataFrame:
    """Like ``recognize``, but submit long-running operations and poll until they finish.

    Each pending operation counts as one concurrent call. A task polls all its pending operations
    and then sleeps once per round.
    """
    calls_per_task = concurrency.shared_out(audio.sparkSession)[1]

    def recognize_batch(
        client: LongRunningRecognizer, batch: pa.RecordBatch
    ) -> list[RecognitionResult]:
        operations = _OperationBatch(client, deadline_seconds, poll_seconds)
        for request in _iter_requests(batch):
            operations.wait_until_fewer_than(calls_per_task)
            operations.submit(request)
        operations.wait_until_fewer_than(1)
        return operations.heard

    return _map_batches(concurrency.spread(audio, None), recognizer, recognize_batch)


class _OperationBatch:
    """Tracks one batch's long-running operations and their results in submission order."""

    def __init__(
        self,
        client: LongRunningRecognizer,
        deadline_seconds: float,
        poll_seconds: float,
    ):
        self._client = client
        self._deadline_seconds = deadline_seconds
        self._poll_seconds = poll_seconds
        self._open: dict[int, tuple[Any, float]] = {}
        self.heard: list[RecognitionResult | None] = []

    def submit(self, request: Request) -> None:
        try:
            operation = self._client.submit(_with_content(request))
        except Exception as error:
            self.heard.append(_failure_result(error))
        else:
            self._open[len(self.heard)] = (
                operation,
                time.monotonic() + self._deadline_seconds,
            )
            self.heard.append(None)

    def wait_until_fewer_than(self, limit: int) -> None:
        while len(self._open) >= limit:
            for row_index, (operation, deadline) in list(self._open.items()):
                if (result := self._poll(operation, deadline)) is not None:
                    self.heard[row_index] = result
                    del self._open[row_index]
            if len(self._open) >= limit:
                time.sleep(self._poll_seconds)

    def _poll(self, operation: Any, deadline: float) -> RecognitionResult | None:
        try:
            if (results := self._client.poll(operation)) is not None:
                return RecognitionResult(extract_transcript(results))
        except Exception as error:
            return _failure_result(error)
        if time.monotonic() > deadline:
            return _failure_result(
                TimeoutError(f"no answer within {self._deadline_seconds} seconds")
            )
        return None


def _recognize_request(client: Recognizer, request: Request) -> RecognitionResult:
    try:
        return RecognitionResult(
            extract_transcript(client.recognize(_with_content(request)))
        )
    except Exception as error:
        return _failure_result(error)


def _with_content(request: Request) -> Request:
    if request.content is None:
        raise ValueError("the file has no content")
    return request


def _failure_result(error: Exception, code: str = "RECOGNIZER") -> RecognitionResult:
    detail = f"{type(error).__name__}: {error}".encode(errors="replace").decode()
    return RecognitionResult(error_code=code, error_detail=detail)


def _iter_requests(batch: pa.RecordBatch) -> Iterator[Request]:
    for content, language_code in zip(
        batch["content"], batch["language_code"].to_pylist()
    ):
        yield Request(content.as_py(), language_code)


def _append_results(
    batch: pa.RecordBatch, results: list[RecognitionResult]
) -> pa.RecordBatch:
    batch = batch.select([name for name in batch.schema.names if name != "content"])
    for position, name in enumerate(RecognitionResult._fields):
        batch = batch.append_column(
            name, pa.array([row[position] for row in results], pa.string())
        )
    return batch


def _map_concurrently(
    func: Callable[[Any], RecognitionResult], items: Iterable[Any], max_workers: int
) -> list[RecognitionResult]:
    if max_workers == 1:
        return [func(item) for item in items]
    with ThreadPoolExecutor(max_workers) as pool:
        return list(pool.map(func, items))


def _map_batches(
    df: DataFrame,
    recognizer: Callable[[], Any],
    recognize_batch: Callable[[Any, pa.RecordBatch], list[RecognitionResult]],
) -> DataFrame:
    def recognize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        client = None
        for batch in batches:
            if client is None:
                client = recognizer()
            yield _append_results(batch, recognize_batch(client, batch))

    passthrough_fields = [field for field in df.schema if field.name != "content"]
    schema = StructType(
        [
            *passthrough_fields,
            *(StructField(name, StringType()) for name in RecognitionResult._fields),
        ]
    )
    return df.mapInArrow(recognize_partition, schema)
