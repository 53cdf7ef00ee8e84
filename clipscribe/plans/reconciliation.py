"""Conflict handling for jobs that are edited or deleted while a cycle is running."""

from pyspark.sql import DataFrame, SparkSession

from clipscribe.model import JOB
from clipscribe.operators.change_feed import merge_changes, unusable_changes
from clipscribe.operators.conflicts import HAS_NO_CONFLICT, with_conflict_verdict
from clipscribe.operators.queue import IS_PENDING
from clipscribe.operators.standing import with_standing
from clipscribe.plans.cycle import CYCLE_TABLES, publish_cycle
from clipscribe.plans.steps import with_audio_table, transcribe_queue
from clipscribe.settings import Settings, get_settings
from clipscribe.sources.output import begin_run


def reconcile_concurrent_edits(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Run a cycle, recording outcomes only for jobs that were not modified concurrently.

    The change feed is read after recognition and merged into the jobs. If a job was deleted or any
    of its columns changed, the feed takes precedence and the unapplied outcome is saved to
    ``conflicting_jobs``. Newly pending jobs wait for the next cycle. Roll-ups include the edits,
    and all tables are published together.

    Returns each transcribed job with its ``outcome``, conflict ``verdict`` and current status.
    """
    settings = settings or get_settings()
    run = begin_run(spark, "reconcile_concurrent_edits", source, target, settings)
    tables = run.base.read_all(*with_audio_table(CYCLE_TABLES, settings))
    jobs_snapshot = run.save("jobs_as_read", tables["job_subs"].filter(IS_PENDING))
    transcription = transcribe_queue(
        run, tables | {"job_subs": jobs_snapshot}, settings
    )

    jobs, change_feed = run.base.read_all("job_subs", "job_sub_changes").values()
    merged_jobs = merge_changes(jobs, change_feed).drop("merge_action")
    saved_tables = run.save_all(
        {"merged_jobs": merged_jobs, "unusable_changes": unusable_changes(change_feed)}
    )
    tables["job_subs"] = saved_tables["merged_jobs"]
    checked_outcomes = run.save(
        "verdicts",
        with_conflict_verdict(
            transcription.outcomes, jobs_snapshot, tables["job_subs"]
        ),
    )
    conflicts = run.save(
        "conflicting_jobs", checked_outcomes.filter(f"NOT {HAS_NO_CONFLICT}")
    )
    run.facts["conflict_cnt"] = conflicts.count()

    cycle = publish_cycle(
        run, tables, settings, transcription, checked_outcomes.filter(HAS_NO_CONFLICT)
    )
    return with_standing(
        checked_outcomes.selectExpr(*JOB, "state AS outcome", "verdict"), cycle.tables
    )
