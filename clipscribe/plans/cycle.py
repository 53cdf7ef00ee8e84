"""The full transcription cycle and its individual stages.

A cycle selects the pending jobs, transcribes their clips, records results, states and history, and
rolls completion up to segments, sections and assignees.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clipscribe.model import CONTENT_TABLES, JOB, QUEUE_TABLES, TABLE_SPECS, Tables
from clipscribe.operators.completion import cascade_promotions, promotion_changes
from clipscribe.operators.history import with_history_count
from clipscribe.operators.joins import matching
from clipscribe.operators.keyed import MergeSpecs, apply_changes
from clipscribe.operators.listing import list_rows, get_listing_columns
from clipscribe.operators.payloads import select_stt_jobs, with_master, with_job_result
from clipscribe.operators.queue import accepted_jobs, rejected, build_validated_queue
from clipscribe.operators.recording import (
    attempt_changes,
    claim_changes,
    with_updated_datetime,
)
from clipscribe.operators.standing import job_records, jobs_with_added_history
from clipscribe.plans.steps import (
    TranscriptionResult,
    with_audio_table,
    report_totals,
    build_step_reports,
    transcribe_queue,
)
from clipscribe.settings import Settings, get_settings
from clipscribe.sources.output import Draft, begin_run
from clipscribe.sources.tables import Snapshot

CYCLE_TABLES = [*QUEUE_TABLES, *CONTENT_TABLES]


class CycleResult(NamedTuple):
    """The published snapshot, written tables and applied changes of a completed cycle."""

    published: Snapshot
    tables: Tables
    changes: MergeSpecs


def run_cycle(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> CycleResult:
    """Run one cycle and publish its seven updated tables as a single snapshot.

    Rerunning with the same arguments resumes an interrupted run from its saved outcomes and
    leaves a completed run unchanged.
    """
    settings = settings or get_settings()
    run = begin_run(spark, "cycle", source, target, settings)
    return complete_cycle(
        run, run.base.read_all(*with_audio_table(CYCLE_TABLES, settings)), settings
    )


def complete_cycle(run: Draft, tables: Tables, settings: Settings) -> CycleResult:
    """Run a cycle on the given input tables. The roll-ups run even if no job was pending."""
    transcription = transcribe_queue(run, tables, settings)
    return publish_cycle(run, tables, settings, transcription, transcription.outcomes)


def publish_cycle(
    run: Draft,
    tables: Tables,
    settings: Settings,
    transcription: TranscriptionResult,
    outcomes: DataFrame,
) -> CycleResult:
    """Record the given outcomes, roll up completion, and publish the tables and step reports."""
    attempt_specs = attempt_changes(outcomes)
    history_table = "job_sub_histories"
    updated = apply_changes(tables, attempt_specs)
    updated[history_table] = partial(
        attempt_specs[history_table].appended_to,
        tables[history_table],
        TABLE_SPECS[history_table].key,
    )
    written = run.save_all(
        updated | build_step_reports(transcription, tables, settings)
    )
    promotions = with_updated_datetime(
        cascade_promotions({**tables, **written}), run.run_time(settings)
    )
    promotion_specs = promotion_changes(run.save("promotions", promotions))
    written |= run.save_all(apply_changes(tables, promotion_specs))
    published = run.publish(**report_totals(written["run_summary"]))
    return CycleResult(
        published, written | {"outcomes": outcomes}, attempt_specs | promotion_specs
    )


def transcription_cycle(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Run one cycle and return the final version of every inserted or updated row."""
    settings = settings or get_settings()
    cycle = run_cycle(spark, source, target, settings)
    return list_rows(
        {table_name: _changed_rows(cycle, table_name) for table_name in cycle.changes}
    )


def cycle_summary(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Run one cycle and count the jobs read, rejected, completed and failed per project type.

    A master belongs to one type, so all types share a single pass over the tables. ``settings``
    defaults to the configured settings with the project type filter removed.
    """
    settings = settings or get_settings().but(project_types=None)
    return run_cycle(spark, source, target, settings).tables["run_summary"]


def transcribe_all_siblings(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Run a cycle over every pending job, so a repeatedly failing job cannot starve its siblings.

    A master takes the outcome of its processed job with the highest id. Returns the processed jobs.
    """
    settings = settings or get_settings()
    tables = run_cycle(spark, source, target, settings.but(one_per_master=False)).tables
    jobs = with_master(
        job_records(tables["outcomes"].select(JOB), tables), tables, "current_state"
    )
    return jobs.selectExpr(
        *JOB, "state", "value", "history_cnt", "current_state AS master_state"
    )


def claim_jobs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Mark the jobs that a cycle would run, and their masters, as in progress and log the claims.

    Returns all jobs after the update; ``claim_id`` identifies the added history row, if any.
    """
    settings = settings or get_settings()
    run = begin_run(spark, "claim_jobs", source, target, settings)
    tables = run.base.read_all(*QUEUE_TABLES)
    jobs = accepted_jobs(build_validated_queue(tables, settings)).drop("clips")
    claims = run.save("claims", with_updated_datetime(jobs, run.run_time(settings)))
    written = run.finish_all(apply_changes(tables, claim_changes(claims)))
    return jobs_with_added_history(written, claims, "claim_id")


def transcribe_jobs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Transcribe each pending job's manifest, returning ``ERROR`` for a job if any clip fails.

    Does not modify the workflow tables.
    """
    settings = settings or get_settings()
    run = begin_run(spark, "transcribe_jobs", source, target, settings)
    transcription = transcribe_queue(
        run, run.base.read_all(*with_audio_table(QUEUE_TABLES, settings)), settings
    )
    run.finish("rejected_jobs", rejected(transcription.queue))
    return transcription.outcomes.selectExpr(*JOB, "state", "value")


def record_outcomes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Run a cycle without roll-ups and return the resulting state of every transcription job."""
    settings = settings or get_settings()
    run = begin_run(spark, "record_outcomes", source, target, settings)
    tables = run.base.read_all(*with_audio_table(QUEUE_TABLES, settings))
    transcription = transcribe_queue(run, tables, settings)
    updated = apply_changes(tables, attempt_changes(transcription.outcomes))
    written = run.finish_all(updated | {"rejected_jobs": rejected(transcription.queue)})

    jobs = with_master(
        select_stt_jobs(written["job_subs"]), written, "current_state AS master_state"
    )
    latest_history_expr = "max_by(struct(state, reject_state), id) AS last_row"
    return with_history_count(
        with_job_result(jobs, written), written, latest_history_expr
    ).selectExpr(
        *JOB,
        "state",
        "updated_datetime",
        "master_state",
        "value",
        "result_updated",
        "history_cnt",
        "last_row.state AS last_state",
        "last_row.reject_state AS last_reject_state",
    )


def _changed_rows(cycle: CycleResult, table_name: str) -> DataFrame:
    """Return a table's changed rows, reading the table only if the update omits a listing column."""
    merge_spec = cycle.changes[table_name]
    if set(get_listing_columns(table_name)) <= set(merge_spec.update):
        return merge_spec.rows
    return matching(
        cycle.tables[table_name], merge_spec.rows, TABLE_SPECS[table_name].key
    )
