"""Force jobs into the failed state, recording the change in the history without writing results."""

from pyspark.sql import DataFrame, SparkSession

from clipscribe.functions.times import timestamp_literal
from clipscribe.model import JOB, QUEUE_TABLES, TABLE_SPECS, Tables
from clipscribe.operators.keyed import apply_changes
from clipscribe.operators.payloads import select_stt_jobs, with_master
from clipscribe.operators.queue import (
    prune_to_backlog,
    build_validated_queue,
    select_queue,
)
from clipscribe.operators.recording import (
    validate_fail_requests,
    failure_changes,
    with_updated_datetime,
)
from clipscribe.operators.standing import jobs_with_added_history
from clipscribe.settings import Settings, get_settings
from clipscribe.sources.output import Draft, begin_run


def fail_jobs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Fail the jobs and masters listed in ``fail_requests``, regardless of process or state.

    Requests that would collide with a history id go to the table ``refused_requests``. Returns
    all jobs after the update; ``fail_id`` identifies the added history row, if any.
    """
    settings = settings or get_settings()
    run = begin_run(spark, "fail_jobs", source, target, settings)
    tables = run.base.read_all(
        "fail_requests", "job_subs", "job_masters", "job_sub_histories"
    )
    accepted, written = _apply_failure_requests(
        run, tables, tables["fail_requests"], settings
    )
    return jobs_with_added_history(written, accepted.filter("job_exists"), "fail_id")


def fail_rejected_jobs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Fail pending jobs with an unreadable manifest or unknown language to surface the problem.

    Returns the added history rows, with each job's rejection reason and previous states.
    """
    settings = settings or get_settings()
    run = begin_run(spark, "fail_rejected_jobs", source, target, settings)
    tables = run.base.read_all(*QUEUE_TABLES)
    jobs = build_validated_queue(tables, settings).filter(
        "reject_reason IN ('MANIFEST', 'LANGUAGE')"
    )
    jobs = with_master(
        jobs, tables, "current_state AS old_master_state", how="inner"
    ).selectExpr(
        *JOB,
        "user_id",
        "process_code",
        "next_history_id",
        "true AS job_exists",
        "reject_reason",
        "state AS old_state",
        "old_master_state",
    )
    jobs = run.save("failed_jobs", with_updated_datetime(jobs, run.run_time(settings)))
    changes = failure_changes(jobs)
    run.finish_all(apply_changes(tables, changes))
    context_columns = ["reject_reason", "old_state", "old_master_state"]
    added_history = changes["job_sub_histories"].rows.join(
        jobs.selectExpr(*JOB, *context_columns), JOB
    )
    return added_history.selectExpr(
        *TABLE_SPECS["job_sub_histories"].columns, *context_columns
    )


def release_stale_claims(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
    *,
    stale_hours: int = 24,
) -> DataFrame:
    """Fail jobs left in progress by an interrupted run, which would otherwise never be retried.

    Returns the stale jobs; ``requeued`` indicates whether each is in the next cycle's queue.
    """
    settings = settings or get_settings()
    run = begin_run(
        spark, "release_stale_claims", source, target, settings, hours=stale_hours
    )
    tables = run.base.read_all(*QUEUE_TABLES)
    stale_cutoff = (
        f"{timestamp_literal(run.run_time(settings))} - INTERVAL {stale_hours} HOURS"
    )
    stale_claims = (
        select_stt_jobs(tables["job_subs"], "PROGRESS")
        .filter(f"updated_datetime IS NULL OR updated_datetime < {stale_cutoff}")
        .selectExpr(*JOB, "updated_datetime AS claimed_at")
    )
    stale_claims = run.save("stale_claims", stale_claims)
    accepted, written = _apply_failure_requests(run, tables, stale_claims, settings)
    queued = select_queue(prune_to_backlog(tables | written), settings).selectExpr(
        *JOB, "true AS queued"
    )
    return (
        stale_claims.join(
            accepted.selectExpr(*JOB, "next_history_id AS fail_id"), JOB, "left"
        )
        .join(queued, JOB, "left")
        .selectExpr(
            *JOB,
            "claimed_at",
            "fail_id",
            "IF(fail_id IS NULL, 'PROGRESS', 'FAIL') AS state",
            "queued IS NOT NULL AS requeued",
        )
    )


def _apply_failure_requests(
    run: Draft, tables: Tables, requests: DataFrame, settings: Settings
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Apply valid requests and publish; return the accepted requests and the written tables."""
    validated = run.save("checked_requests", validate_fail_requests(requests, tables))
    accepted = with_updated_datetime(
        validated.filter("NOT refused"), run.run_time(settings)
    )
    refused = validated.filter("refused").selectExpr(
        *JOB, "next_history_id AS taken_history_id"
    )
    updated = apply_changes(tables, failure_changes(accepted))
    return accepted, run.finish_all(updated | {"refused_requests": refused})
