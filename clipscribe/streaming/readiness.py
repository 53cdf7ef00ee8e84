"""Track job readiness and section completion as manifests, uploads and masters arrive."""

from pyspark.sql import DataFrame, SparkSession

from clipscribe.functions import exprs
from clipscribe.functions.times import timestamp_diff
from clipscribe.model import JOB, QUEUE_TABLES, SECTION_KEY, SEGMENT_KEY
from clipscribe.operators.audio import AUDIO_SIZE_EXPR
from clipscribe.operators.queue import IS_PENDING, accepted_jobs, build_validated_queue
from clipscribe.settings import Settings, get_settings
from clipscribe.sources.output import Draft, JobOutput
from clipscribe.sources.scratch import pin
from clipscribe.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    append_sink,
    salted_stream_static_join,
    upsert_sink,
    read_stream,
    get_replaced_rows,
    run_streams,
    salt_expr,
    update_totals,
)

_SECTION_COUNTS = {
    "master_cnt": "master_cnt",
    "seen_cnt": "1",
    "done_cnt": "int(is_done)",
}


def stream_late_manifests(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Join pending jobs to their predecessors' results, appending each pair once both arrive.

    Each result is replicated only to the salt buckets of the masters that consume it, so results
    with no consumer use no state. Masters are read once, when the stream starts.
    """
    output = JobOutput(spark, "stream_late_manifests", source, target)
    masters = output.source.read("job_masters")
    masters = masters.selectExpr("id AS job_master_id", "pre_job_id", salt_expr("id"))
    masters = pin(masters.filter("pre_job_id IS NOT NULL"))
    consumer_salts = pin(
        masters.selectExpr("pre_job_id AS job_master_id", "salt").distinct()
    )

    def read_joined_stream(
        table_name: str, static_df: DataFrame, salt_by: str
    ) -> DataFrame:
        stream_df = read_stream(output.source, table_name, pace)
        snapshot_df = output.source.read(table_name)
        return salted_stream_static_join(
            stream_df, static_df, "job_master_id", salt_by, snapshot_df
        )

    jobs = (
        read_joined_stream("job_subs", masters, "id")
        .filter(IS_PENDING)
        .withColumnRenamed("id", "job_sub_id")
    )
    results = read_joined_stream(
        "job_sub_results", consumer_salts, "job_sub_id"
    ).selectExpr(
        "job_master_id AS pre_job_id",
        "job_sub_id AS pre_sub_id",
        "salt",
        "updated_datetime",
    )
    ready_at = """IF(created_datetime IS NULL OR updated_datetime IS NULL,
        NULL, greatest(created_datetime, updated_datetime))"""
    ready_jobs = (
        jobs.select(*JOB, "pre_job_id", "salt", "created_datetime")
        .join(results, ["pre_job_id", "salt"])
        .selectExpr(
            *JOB,
            "pre_job_id",
            "pre_sub_id",
            f"{ready_at} AS ready_at",
            f"{timestamp_diff('created_datetime', ready_at, 'SECOND')} AS wait_seconds",
        )
    )
    run_streams(spark, pace, append_sink(ready_jobs, output, "ready_jobs"))
    return output.newest().read("ready_jobs")


def stream_audio_readiness(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track each pending job's audio upload progress in ``audio_readiness``."""
    settings = settings or get_settings()
    output = JobOutput(spark, "stream_audio_readiness", source, target, settings)
    required_audio = pin(
        accepted_jobs(
            build_validated_queue(output.source.read_all(*QUEUE_TABLES), settings)
        )
        .selectExpr(*JOB, "array_distinct(array_compact(clips.url)) AS urls")
        .selectExpr(
            *JOB,
            salt_expr(*JOB),
            "bigint(array_size(urls)) AS needed_cnt",
            "explode(urls) AS url",
        )
    )
    readiness = (
        read_stream(output.source, "audio_files", pace)
        .filter("content IS NOT NULL")
        .selectExpr("url", "uploaded_at", AUDIO_SIZE_EXPR)
        .join(required_audio.select("url", "salt").distinct(), "url")
        .dropDuplicates(["url", "salt"])
        .join(required_audio, ["url", "salt"])
        .groupBy(*JOB, "needed_cnt")
        .agg(
            *exprs(
                "count(*) AS arrived_cnt",
                "sum(audio_bytes) AS arrived_bytes",
                "IF(count(*) = needed_cnt, max(uploaded_at), NULL) AS ready_at",
            )
        )
    )
    run_streams(spark, pace, upsert_sink(readiness, output, "audio_readiness", JOB))
    return output.newest().read("audio_readiness")


def stream_section_progress(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track each section's completion in ``section_progress`` as masters arrive.

    A segment is done if all its masters seen so far are complete, so a later master can reopen it.
    """
    output = JobOutput(spark, "stream_section_progress", source, target)
    sections = output.source.read("sections")
    sections = sections.selectExpr(
        "project_id", "document_id", "id AS section_id", "segment_count"
    )
    segments = (
        read_stream(output.source, "job_masters", pace)
        .filter("process_code = 'STT'")
        .dropna(subset=SEGMENT_KEY)
        .groupBy(*SEGMENT_KEY)
        .agg(
            *exprs(
                "count(*) AS master_cnt",
                "bool_and(current_state <=> 'COMPLETE') AS is_done",
            )
        )
    )

    def add_completion_flag(totals: DataFrame) -> DataFrame:
        return totals.join(sections, SECTION_KEY).selectExpr(
            *totals.columns,
            "done_cnt > 0 AND done_cnt <=> segment_count AS is_complete",
        )

    def update_sections(draft: Draft, changed_df: DataFrame) -> None:
        previous_df = get_replaced_rows(
            draft, "segment_progress", changed_df, SEGMENT_KEY
        )
        update_totals(
            draft,
            "section_progress",
            SECTION_KEY,
            _SECTION_COUNTS,
            changed_df,
            previous_df,
            add_completion_flag,
        )

    sink = upsert_sink(
        segments, output, "segment_progress", SEGMENT_KEY, update_sections
    )
    run_streams(spark, pace, sink)
    return output.newest().read("section_progress")
