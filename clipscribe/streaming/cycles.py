"""Streaming transcription cycle that processes jobs on arrival instead of polling for them."""

from pyspark.sql import DataFrame, SparkSession

from clipscribe.functions import quoted
from clipscribe.model import JOB, JOB_TABLES, TABLE_SPECS
from clipscribe.operators.joins import with_shuffle_hint, union_all
from clipscribe.operators.keyed import latest_per_key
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

_JOB_KEY = TABLE_SPECS["job_subs"].key


def transcribe_arriving_jobs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    *,
    arrivals: str | None = None,
) -> DataFrame:
    """Transcribe, record and roll up jobs as they arrive, and return the processed jobs.

    Rows are streamed from ``job_subs.parquet`` in the ``arrivals`` folder (default: the source).
    All new jobs are inserted; existing jobs are not overwritten. Each job that is then pending is
    processed once, including jobs that share a master. Failures are left to a later batch cycle.
    Jobs that are rejected or lack a master or manifest stay in ``waiting_jobs`` and are retried in
    every later micro-batch. New master or result files in the source also trigger a micro-batch.

    Each micro-batch rereads the source and atomically publishes only the affected rows. Replays
    are idempotent. Pass ``EVERY_TEN_MINUTES`` to keep the stream running.
    """
    settings = settings or get_settings()
    settings.required_recognizer()
    settings = settings.but(one_per_master=False)
    output = JobOutput(
        spark, "transcribe_arriving_jobs", source, target, settings, arrivals=arrivals
    )
    jobs = read_stream(Snapshot.newest(spark, arrivals or source), "job_subs", pace)
    for name in ("job_masters", "job_sub_results"):
        jobs = jobs.unionByName(
            _read_trigger_stream(output.source, name), allowMissingColumns=True
        )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        if not draft.is_published():
            _run_batch(draft, batch_df, output.source, settings)

    run_streams(spark, pace, foreach_batch_sink(jobs, output, "cycles", process_batch))
    final_tables = output.newest().read_all("processed_jobs", *JOB_TABLES)
    return job_records(
        final_tables["processed_jobs"].select(JOB), final_tables
    ).selectExpr(*JOB, "state", "value", "history_cnt", "updated_datetime")


def _read_trigger_stream(source: Snapshot, table_name: str) -> DataFrame:
    """Return a stream with no rows or columns that triggers a batch when a table has new files."""
    origin = Snapshot(source.spark, source.origin)
    unlimited_trigger = TriggerConfig(files_per_batch=2**31 - 1)
    return read_stream(origin, table_name, unlimited_trigger).select().filter("false")


def _run_batch(
    draft: Draft, batch_df: DataFrame, source: Snapshot, settings: Settings
) -> None:
    tables = draft.base.read_all(*with_audio_table(CYCLE_TABLES, settings))
    processed_jobs = draft.base.read("processed_jobs") if draft.number > 1 else None

    incoming_jobs = latest_per_key(batch_df, _JOB_KEY, "struct(updated_datetime)")
    if processed_jobs is not None:
        processed_keys = processed_jobs.selectExpr("job_master_id", "job_sub_id AS id")
        incoming_jobs = _filter_jobs_by_key(incoming_jobs, processed_keys, "left_anti")
    incoming_jobs = draft.save("arrived_jobs", incoming_jobs)
    candidate_keys = union_all(
        [
            incoming_jobs,
            *([draft.base.read("waiting_jobs")] if draft.number > 1 else []),
        ]
    )
    existing_jobs = tables["job_subs"]
    new_jobs = _filter_jobs_by_key(
        incoming_jobs, existing_jobs, "left_anti"
    ).selectExpr("*", "true AS _is_new")
    pending_jobs = _filter_jobs_by_key(
        existing_jobs.filter(IS_PENDING), candidate_keys, "left_semi"
    )
    candidate_jobs = draft.save("offered_jobs", union_all([pending_jobs, new_jobs]))
    # Earlier batches only wrote results and history for jobs that are never candidates again.
    source_tables = source.read_all("job_sub_results", "job_sub_histories")
    backlog = materialize_backlog(
        tables | source_tables | {"job_subs": candidate_jobs.drop("_is_new")}
    )
    step = transcribe_queue(draft, backlog, settings, narrowed=True)

    changes = build_batch_changes(step.outcomes, processed_jobs)
    upserts = build_upsert_rows(backlog, source_tables["job_sub_results"], changes)
    unprocessed_jobs = _filter_jobs_by_key(
        candidate_jobs, changes["job_subs"].rows, "left_anti"
    )
    job_upserts = union_all(
        [upserts["job_subs"], unprocessed_jobs.filter("_is_new").drop("_is_new")]
    )
    upsert_tables(
        draft,
        upserts
        | {"job_subs": job_upserts, "processed_jobs": to_processed_jobs(step.outcomes)},
    )

    waiting_keys = unprocessed_jobs.filter(IS_PENDING).select(_JOB_KEY)
    reports = {"waiting_jobs": waiting_keys, "rejected_jobs": rejected(step.queue)}
    roll_up_and_publish(draft, tables, settings, reports)


def _filter_jobs_by_key(jobs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join jobs with ``keys_df``, shuffling because both sides may be table-sized."""
    joined_df = jobs.join(with_shuffle_hint(keys_df.select(_JOB_KEY)), _JOB_KEY, how)
    return joined_df.selectExpr(*map(quoted, jobs.columns))
