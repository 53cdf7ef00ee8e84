"""Streaming tables derived from the job change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from clipscribe.functions import exprs
from clipscribe.model import ASSIGNEE_KEY, JOB
from clipscribe.operators.change_feed import get_latest_changes, unusable_changes
from clipscribe.sources.output import Draft, JobOutput
from clipscribe.sources.tables import TOMBSTONE_COLUMN
from clipscribe.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    append_sink,
    drop_repeats,
    upsert_sink,
    read_stream,
    get_replaced_rows,
    run_streams,
    update_totals,
)

_ASSIGNEE_COUNTS = {
    "job_cnt": "1",
    "complete_cnt": "IF(state = 'COMPLETE', 1, 0)",
    "fail_cnt": "IF(state = 'FAIL', 1, 0)",
}


def stream_job_states(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each job's current state into ``job_states`` and quarantine invalid changes.

    Deletes are retained in streaming state, so an older, late-arriving change cannot undo them.
    """
    output = JobOutput(spark, "stream_job_states", source, target)
    changes = read_stream(output.source, "job_sub_changes", pace)
    states = _get_latest_jobs(
        changes, "process_code", "user_id", "state", "reject_state"
    )
    run_streams(
        spark,
        pace,
        upsert_sink(states, output, "job_states", JOB),
        append_sink(unusable_changes(changes), output, "unusable_changes"),
    )
    return output.newest().read("job_states")


def stream_assignee_progress(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain job counts in ``assignee_progress`` as jobs are updated, reassigned or deleted."""
    output = JobOutput(spark, "stream_assignee_progress", source, target)
    changes = read_stream(output.source, "job_sub_changes", pace)
    jobs = _get_latest_jobs(changes, *ASSIGNEE_KEY, "process_code", "state")
    run_streams(
        spark,
        pace,
        upsert_sink(jobs, output, "job_holders", JOB, _update_assignee_progress),
    )
    return output.newest().read("assignee_progress")


def stream_job_throughput(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    *,
    late_minutes: int = 60,
) -> DataFrame:
    """Count transcription claims, completions and failures per project in ten-minute windows.

    Lateness is based on each change's ingestion delay rather than a watermark, so the counts do not
    depend on batch boundaries. Late changes are excluded and written to ``late_changes``.
    """
    output = JobOutput(
        spark, "stream_job_throughput", source, target, late_minutes=late_minutes
    )
    changes = read_stream(output.source, "job_sub_changes", pace).filter(
        "op IN ('INSERT', 'UPDATE') AND process_code = 'STT' AND project_id IS NOT NULL"
    )
    is_late = f"received_at > changed_at + INTERVAL {late_minutes} MINUTES"
    windowed_counts = (
        changes.filter(f"NOT ({is_late})")
        .select("change_id", "changed_at", "project_id", "state")
        .transform(drop_repeats, "change_id")
        .groupBy(window("changed_at", "10 minutes"), "project_id")
        .agg(
            *exprs(
                "count(*) AS change_cnt",
                "count_if(state = 'PROGRESS') AS claim_cnt",
                "count_if(state = 'COMPLETE') AS complete_cnt",
                "count_if(state = 'FAIL') AS fail_cnt",
            )
        )
        .selectExpr("window.start AS window_start", "* EXCEPT (window)")
    )
    run_streams(
        spark,
        pace,
        upsert_sink(
            windowed_counts, output, "job_throughput", ["window_start", "project_id"]
        ),
        append_sink(changes.filter(is_late), output, "late_changes"),
    )
    return output.newest().read("job_throughput")


def _get_latest_jobs(changes: DataFrame, *columns: str) -> DataFrame:
    latest_changes = get_latest_changes(changes, *columns)
    return latest_changes.selectExpr(
        "* EXCEPT (op)", f"op = 'DELETE' AS {TOMBSTONE_COLUMN}"
    )


def _update_assignee_progress(draft: Draft, changed: DataFrame) -> None:
    def filter_assigned_stt_jobs(jobs: DataFrame) -> DataFrame:
        return jobs.filter("process_code = 'STT'").dropna(subset=ASSIGNEE_KEY)

    update_totals(
        draft,
        "assignee_progress",
        ASSIGNEE_KEY,
        _ASSIGNEE_COUNTS,
        added=filter_assigned_stt_jobs(changed.filter(f"NOT {TOMBSTONE_COLUMN}")),
        withdrawn=filter_assigned_stt_jobs(
            get_replaced_rows(draft, "job_holders", changed, JOB)
        ),
        finish=lambda totals: totals.selectExpr(
            "*", "complete_cnt = job_cnt AS is_complete"
        ),
    )
