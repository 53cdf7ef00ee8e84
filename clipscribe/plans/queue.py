"""Reports on the next cycle's pending jobs, blocked jobs and expected workload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clipscribe.functions import exprs
from clipscribe.functions.wav import HEADER_BYTES
from clipscribe.model import JOB, QUEUE_TABLES
from clipscribe.operators.audio import with_file_metadata
from clipscribe.operators.history import with_history_count
from clipscribe.operators.ordered import (
    SPARSE_BLOCK_BITS,
    with_group_totals,
    with_preceding_aggregate,
)
from clipscribe.operators.payloads import with_manifest_text, with_project
from clipscribe.operators.queue import (
    accepted_jobs,
    prune_to_backlog,
    has_project_type,
    open_jobs,
    rejected,
    build_validated_queue,
    select_queue,
    take_next_jobs,
    with_reject_reason,
)
from clipscribe.recognizers.protocol import SAMPLE_BITS, SAMPLE_RATE_HZ
from clipscribe.settings import Settings, get_settings
from clipscribe.sources.output import begin_run
from clipscribe.sources.scratch import pin
from clipscribe.sources.tables import read_tables

_BYTES_PER_SECOND = SAMPLE_RATE_HZ * SAMPLE_BITS // 8


def pending_jobs(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Return the queue of waiting or failed jobs with their manifest, language and history count."""
    settings = settings or get_settings()
    return select_queue(
        prune_to_backlog(read_tables(spark, source, *QUEUE_TABLES)), settings
    ).selectExpr(
        *JOB,
        "process_code",
        "user_id",
        "pre_job_id",
        "state",
        "reject_state",
        "reject_comment",
        "project_id",
        "section_id",
        "segment_id",
        "created_datetime",
        "updated_datetime",
        "manifest_text AS value",
        "to_lang",
        "project_type_code",
        "history_cnt",
    )


def rejected_jobs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Quarantine the pending jobs that fail validation, each with its rejection reason."""
    settings = settings or get_settings()
    run = begin_run(spark, "rejected_jobs", source, target, settings)
    queue = build_validated_queue(run.base.read_all(*QUEUE_TABLES), settings)
    return run.finish("rejected_jobs", rejected(queue))


def next_job_pages(
    spark: SparkSession,
    source: str,
    settings: Settings | None = None,
    *,
    page_size: int = 100,
    pages: int = 3,
    after_master_id: int | None = None,
    after_sub_id: int | None = None,
) -> DataFrame:
    """Return the next pages of the queue after the given job key, using keyset pagination.

    If ``after_sub_id`` is omitted, pagination resumes after all jobs of ``after_master_id``.
    """
    settings = settings or get_settings()
    queue = select_queue(
        prune_to_backlog(read_tables(spark, source, *QUEUE_TABLES)), settings
    )
    jobs = queue.select(*JOB, "state", "to_lang", "history_cnt")
    next_jobs = take_next_jobs(jobs, page_size * pages, after_master_id, after_sub_id)
    row_index_expr = (
        "row_number() OVER (ORDER BY job_master_id, job_sub_id) - 1 AS place"
    )
    return next_jobs.selectExpr("*", row_index_expr).selectExpr(
        f"int(place div {page_size}) + 1 AS page_no",
        f"place % {page_size} + 1 AS page_pos",
        *jobs.columns,
    )


def queue_blockers(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Label each waiting or failed job with ``READY`` or the first reason a cycle would skip it."""
    settings = settings or get_settings()
    tables = prune_to_backlog(read_tables(spark, source, *QUEUE_TABLES))
    jobs = with_group_totals(
        open_jobs(tables["job_subs"]),
        ["job_master_id"],
        "min(job_sub_id) AS first_sub_id",
    )
    jobs = with_manifest_text(with_project(jobs, tables), tables)
    reason_expr = f"""CASE
        WHEN has_master IS NULL THEN 'NO_MASTER'
        WHEN has_project IS NULL THEN 'NO_PROJECT'
        WHEN has_type IS NOT TRUE THEN 'OTHER_TYPE'
        WHEN pre_job_id IS NULL THEN 'NO_PREDECESSOR'
        WHEN pre_sub_id IS NULL THEN 'NO_MANIFEST'
        WHEN {settings.one_per_master} AND first_sub_id < job_sub_id THEN 'SIBLING_FIRST'
        ELSE coalesce(reject_reason, 'READY')
        END"""
    return (
        with_reject_reason(with_history_count(jobs, tables), tables)
        .withColumn("has_type", has_project_type(settings))
        .selectExpr(*JOB, "state", f"{reason_expr} AS reason", "first_sub_id")
        .withColumn(
            "first_sub_id", expr("IF(reason = 'SIBLING_FIRST', first_sub_id, NULL)")
        )
    )


def pending_audio_volume(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Estimate the next cycle's clip count and audio seconds per project, without transcribing."""
    settings = settings or get_settings()
    tables = read_tables(spark, source, *QUEUE_TABLES, "audio_files")
    url_counts = pin(
        accepted_jobs(build_validated_queue(tables, settings))
        .selectExpr(
            "master_project_id AS project_id",
            "language_code",
            "posexplode_outer(clips.url) AS (pos, url)",
        )
        .groupBy("project_id", "language_code", "url")
        .agg(
            *exprs(
                "count_if(coalesce(pos, 0) = 0) AS job_cnt", "count(pos) AS clip_cnt"
            )
        )
    )
    sample_bytes = f"clip_cnt * greatest(audio_bytes - {HEADER_BYTES}, 0)"
    return (
        with_file_metadata(url_counts, tables["audio_files"])
        .groupBy("project_id", "language_code")
        .agg(
            *exprs(
                "sum(job_cnt) AS job_cnt",
                "sum(clip_cnt) AS clip_cnt",
                "sum(IF(error_code IS NULL, 0, clip_cnt)) AS missing_cnt",
                "count_if(error_code IS NULL) AS file_cnt",
                f"sum({sample_bytes}) / {_BYTES_PER_SECOND} AS audio_seconds",
            )
        )
    )


def plan_cycle_batches(
    spark: SparkSession,
    source: str,
    settings: Settings | None = None,
    *,
    clips_per_batch: int = 500,
) -> DataFrame:
    """Split the queue (one job per master, in key order) into batches of similar clip count.

    Jobs are never split, so a batch's last job may push it over ``clips_per_batch``.
    """
    settings = settings or get_settings()
    tables = read_tables(spark, source, *QUEUE_TABLES)
    jobs = accepted_jobs(
        build_validated_queue(tables, settings.but(one_per_master=True))
    )
    clip_counts = pin(
        jobs.selectExpr(*JOB, "bigint(coalesce(array_size(clips), 0)) AS clip_cnt")
    )
    return with_preceding_aggregate(
        clip_counts,
        "before",
        "sum",
        "clip_cnt",
        group=[],
        order="job_master_id",
        block_bits=SPARSE_BLOCK_BITS,
    ).selectExpr(
        *JOB,
        "clip_cnt",
        "coalesce(before, 0) AS clips_before",
        f"coalesce(before, 0) div {clips_per_batch} + 1 AS batch_no",
    )
