"""Streaming tables derived from the long-running recognizer's event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, when

from clipscribe.functions import exprs
from clipscribe.functions.times import epoch_micros
from clipscribe.model import JOB
from clipscribe.operators.joins import matching, union_all
from clipscribe.operators.operations import (
    RUNNING_JOB_TABLES,
    assemble_running_jobs,
    reduce_operations,
    running_entries,
)
from clipscribe.operators.transcription import REQUEST_KEY
from clipscribe.sources.output import Draft, JobOutput
from clipscribe.sources.scratch import pin
from clipscribe.sources.tables import TOMBSTONE_COLUMN
from clipscribe.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    drop_repeats,
    upsert_sink,
    read_stream,
    get_replaced_rows,
    run_streams,
)

_OPERATION_KEY = ["operation_id"]


def stream_transcript_assembly(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``assembled_transcripts`` for running jobs that have a response for every clip.

    Each micro-batch reassembles only the jobs that reference a file whose operations changed. This
    also lets a late event update or retract a transcript.
    """
    output = JobOutput(spark, "stream_transcript_assembly", source, target)
    tables = output.source.read_all(*RUNNING_JOB_TABLES)
    entries = pin(running_entries(tables).filter("pos IS NOT NULL"))
    operations = reduce_operations(
        read_stream(output.source, "recognition_events", pace)
    ).select(*_OPERATION_KEY, *REQUEST_KEY, "done_at", "status", "stt_text")

    def update_transcripts(draft: Draft, changed_df: DataFrame) -> None:
        affected_operations = union_all(
            [
                changed_df,
                get_replaced_rows(draft, "operations", changed_df, _OPERATION_KEY),
            ]
        )
        affected_entries = matching(
            entries, matching(entries, affected_operations, REQUEST_KEY), JOB
        )
        jobs = assemble_running_jobs(
            affected_entries,
            matching(draft.read("operations"), affected_entries, REQUEST_KEY),
        )
        transcripts = jobs.selectExpr(
            *JOB,
            "clip_cnt",
            "completed_at",
            "value",
            f"state != 'COMPLETE' AS {TOMBSTONE_COLUMN}",
        )
        draft.merge("assembled_transcripts", transcripts, JOB)

    run_streams(
        spark,
        pace,
        upsert_sink(
            operations, output, "operations", _OPERATION_KEY, update_transcripts
        ),
    )
    return output.newest().read("assembled_transcripts")


def stream_operation_deadlines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    *,
    deadline_seconds: int = 600,
) -> DataFrame:
    """Track whether each submitted operation met its deadline in ``operation_verdicts``.

    Timeouts are evaluated against the maximum event time seen, so a running operation can time out
    without any new events of its own. A response that arrives afterwards still corrects the verdict.
    """
    output = JobOutput(
        spark, "stream_operation_deadlines", source, target, deadline=deadline_seconds
    )
    timings = (
        read_stream(output.source, "recognition_events", pace)
        .select(*_OPERATION_KEY, "event_id", "kind", "event_time")
        .transform(drop_repeats, "event_id")
        .groupBy(*_OPERATION_KEY)
        .agg(
            *exprs(
                "min(event_time) FILTER (WHERE kind = 'SUBMIT') AS submitted_at",
                "min(event_time) FILTER (WHERE kind = 'DONE') AS done_at",
                "count_if(kind = 'POLL') AS poll_cnt",
                "max(event_time) AS last_event_at",
            )
        )
    )

    def update_verdicts(draft: Draft, changed_df: DataFrame) -> None:
        max_event_time = _update_max_event_time(draft, changed_df)
        columns = [*_OPERATION_KEY, "submitted_at", "done_at", "poll_cnt"]
        deadline = f"(submitted_at + INTERVAL {deadline_seconds} SECONDS)"
        is_overdue = expr(epoch_micros(deadline)) < lit(max_event_time)
        operations = changed_df.filter("submitted_at IS NOT NULL").select(columns)
        if draft.base.has_stored("operation_verdicts"):
            running_df = draft.base.read("operation_verdicts").filter(
                "verdict = 'RUNNING'"
            )
            expired_df = running_df.filter(is_overdue).join(
                changed_df, _OPERATION_KEY, "left_anti"
            )
            operations = union_all([operations, expired_df.select(columns)])
        verdict = (
            when(expr(f"done_at <= {deadline}"), "ON_TIME")
            .when(expr("done_at IS NOT NULL"), "LATE")
            .when(is_overdue, "TIMED_OUT")
            .otherwise("RUNNING")
        )
        draft.merge(
            "operation_verdicts",
            operations.withColumn("verdict", verdict),
            _OPERATION_KEY,
        )

    sink = upsert_sink(
        timings, output, "operation_timings", _OPERATION_KEY, update_verdicts
    )
    run_streams(spark, pace, sink)
    return output.newest().read("operation_verdicts")


def _update_max_event_time(draft: Draft, changed_df: DataFrame) -> int | None:
    """Update the maximum event time in the version metadata and return it in epoch microseconds."""
    (batch_max,) = changed_df.selectExpr(epoch_micros("max(last_event_at)")).first()
    timestamps = [
        ts for ts in (batch_max, draft.base.facts.get("clock")) if ts is not None
    ]
    draft.facts["clock"] = max(timestamps, default=None)
    return draft.facts["clock"]
