"""Streaming cycle for jobs, masters and manifests that arrive independently and in any order."""

from pyspark.sql import DataFrame, SparkSession

from clipscribe.concurrency import run_concurrently
from clipscribe.functions import quoted
from clipscribe.model import JOB, JOB_TABLES, TABLE_SPECS, Tables
from clipscribe.operators.joins import with_shuffle_hint, union_all, without
from clipscribe.operators.keyed import latest_per_key
from clipscribe.operators.payloads import select_jobs
from clipscribe.operators.queue import IS_PENDING, rejected
from clipscribe.operators.standing import job_records
from clipscribe.plans.cycle import CYCLE_TABLES
from clipscribe.plans.steps import (
    with_audio_table,
    materialize_backlog,
    transcribe_queue,
)
from clipscribe.settings import Settings, get_settings
from clipscribe.sources.output import Draft, JobOutput
from clipscribe.sources.tables import Snapshot
from clipscribe.streaming.recording import (
    build_batch_changes,
    to_processed_jobs,
    upsert_tables,
    build_upsert_rows,
    roll_up_and_publish,
)
from clipscribe.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    foreach_batch_sink,
    read_stream,
    run_streams,
)

STREAMING_TABLES = ["job_subs", "job_masters", "job_sub_results"]

_STATIC_TABLES = [name for name in CYCLE_TABLES if name not in STREAMING_TABLES]


def transcribe_when_ready(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    *,
    arrivals: str | None = None,
) -> DataFrame:
    """Buffer each job until its master and manifest arrive, then transcribe and record it.

    Jobs, masters and results are streamed from the ``arrivals`` folder (default: the source) into
    initially empty tables. A master's results must arrive together. Previously seen keys are
    ignored, and a job's stale, late-arriving result does not overwrite its new one.

    Pending jobs stay in ``waiting_jobs`` with no timeout. Each job, including jobs that share a
    master, is rejected or processed once, in the first micro-batch that has its master and
    manifest. Only ingested results are used as manifests. Roll-ups run after each micro-batch, over
    the child records ingested so far.

    Returns every job that was pending on arrival, as ``PROCESSED``, ``REJECTED`` or ``UNMATCHED``.
    """
    settings = (settings or get_settings()).but(one_per_master=False)
    settings.required_recognizer()
    output = JobOutput(
        spark, "transcribe_when_ready", source, target, settings, arrivals=arrivals
    )
    input_snapshot = Snapshot.newest(spark, arrivals or source)
    stream_df = union_all(
        read_stream(input_snapshot, name, pace).selectExpr(f"struct(*) AS {name}")
        for name in STREAMING_TABLES
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        if not draft.is_published():
            _run_batch(draft, batch_df, output.source, settings)

    run_streams(
        spark, pace, foreach_batch_sink(stream_df, output, "deferred", process_batch)
    )
    return _get_job_statuses(output.newest())


def _run_batch(
    draft: Draft, batch_df: DataFrame, source: Snapshot, settings: Settings
) -> None:
    new_rows, ingested_tables = _append_new_rows(draft, batch_df)
    candidate_jobs = new_rows["job_subs"].filter(IS_PENDING)
    processed_jobs = None
    if draft.number > 1:
        candidate_jobs = union_all([candidate_jobs, draft.base.read("waiting_jobs")])
        processed_jobs = draft.base.read("processed_jobs")
    tables = draft.base.read_all(*with_audio_table(_STATIC_TABLES, settings))
    # Earlier batches only wrote history for jobs that are never candidates again.
    source_tables = source.read_all("job_sub_histories")
    backlog = materialize_backlog(
        {**tables, **source_tables, **ingested_tables, "job_subs": candidate_jobs}
    )
    step = transcribe_queue(draft, backlog, settings, narrowed=True)

    changes = build_batch_changes(step.outcomes, processed_jobs)
    upsert_tables(
        draft, build_upsert_rows(backlog, ingested_tables["job_sub_results"], changes)
    )
    appends = {
        "processed_jobs": to_processed_jobs(step.outcomes),
        "rejected_jobs": rejected(step.queue),
    }
    run_concurrently(
        draft.spark, appends, lambda name: draft.append(name, appends[name])
    )
    queued_keys = step.queue.selectExpr("job_master_id", "job_sub_id AS id")
    waiting_jobs = without(
        backlog["job_subs"], with_shuffle_hint(queued_keys), queued_keys.columns
    )
    roll_up_and_publish(draft, tables, settings, {"waiting_jobs": waiting_jobs})


def _append_new_rows(draft: Draft, batch_df: DataFrame) -> tuple[Tables, Tables]:
    """Append rows with unseen keys. Return those rows and all rows so far, as first ingested."""
    existing_tables = {
        name: draft.base.stored[name].read_unmerged(draft.spark)
        for name in (STREAMING_TABLES if draft.number > 1 else [])
    }

    def deduplicate_and_append(name: str) -> DataFrame:
        key_columns = TABLE_SPECS[name].key
        df = batch_df.filter(f"{name} IS NOT NULL").select(f"{name}.*")
        df = latest_per_key(df, key_columns, "struct(updated_datetime)")
        if existing_tables:
            # The batch is already partitioned and sorted by key, so only existing keys are shuffled.
            new_df = df.join(
                with_shuffle_hint(existing_tables[name].select(key_columns)),
                key_columns,
                "left_anti",
            )
            df = new_df.selectExpr(*map(quoted, df.columns))
        return draft.append(name, df)

    batch_df.persist()
    try:
        new_rows = run_concurrently(
            draft.spark, STREAMING_TABLES, deduplicate_and_append
        )
    finally:
        batch_df.unpersist()
    return new_rows, new_rows | {
        name: union_all([df, new_rows[name]]) for name, df in existing_tables.items()
    }


def _get_job_statuses(snapshot: Snapshot) -> DataFrame:
    jobs_by_status = {
        "PROCESSED": snapshot.read("processed_jobs"),
        "REJECTED": snapshot.read("rejected_jobs"),
        "UNMATCHED": select_jobs(snapshot.read("waiting_jobs")),
    }
    jobs = union_all(
        df.selectExpr(*JOB, f"'{status}' AS status")
        for status, df in jobs_by_status.items()
    )
    return job_records(jobs, snapshot.read_all(*JOB_TABLES)).select(
        *JOB, "status", "state", "updated_datetime", "value", "history_cnt"
    )
