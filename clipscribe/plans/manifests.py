"""Parse and analyze all stored recording manifests, regardless of job state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from clipscribe.functions import explode_matching_labels, exprs
from clipscribe.functions.manifests import CLIP_FIELDS
from clipscribe.model import JOB
from clipscribe.operators.chains import connected_components
from clipscribe.operators.joins import lookup_join
from clipscribe.operators.ordered import with_group_totals
from clipscribe.operators.payloads import (
    RECORDING_TABLES,
    recording_clips,
    parse_recordings,
)
from clipscribe.sources.output import begin_run
from clipscribe.sources.scratch import pin
from clipscribe.sources.tables import read_tables


def parse_manifests(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Report each manifest's parse status and quarantine unreadable ones with their raw text."""
    run = begin_run(spark, "parse_manifests", source, target)
    manifests = parse_recordings(run.base.read_all(*RECORDING_TABLES)).selectExpr(
        *JOB,
        """CASE
            WHEN manifest IS NULL THEN 'UNREADABLE'
            WHEN manifest.clips IS NULL THEN 'NO_LIST'
            WHEN array_size(manifest.clips) = 0 THEN 'EMPTY'
            ELSE 'OK'
            END AS status""",
        "bigint(array_size(manifest.clips)) AS clip_cnt",
        "manifest.record_time",
        "manifest.recording_url",
        "raw_text",
    )
    manifests = run.save("manifests", manifests)
    unreadable = manifests.filter("status = 'UNREADABLE'").selectExpr(*JOB, "raw_text")
    run.finish("unreadable_manifests", unreadable)
    return manifests.drop("raw_text")


def manifest_clips(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write a table with one row per clip of every readable manifest."""
    run = begin_run(spark, "manifest_clips", source, target)
    return run.finish(
        "clips", recording_clips(run.base.read_all(*RECORDING_TABLES), CLIP_FIELDS)
    )


def unsafe_clip_entries(spark: SparkSession, source: str) -> DataFrame:
    """Flag non-HTTPS clip URLs and file names that are missing, collide or risk path traversal."""
    tables = read_tables(spark, source, *RECORDING_TABLES)
    clips = pin(recording_clips(tables, ["url", "file_name"]).filter("url IS NOT NULL"))
    colliding_names = (
        clips.filter("file_name != ''")
        .groupBy("file_name")
        .agg(expr("min(url) != max(url) AS collides"))
        .filter("collides")
    )
    violation_conditions = {
        "SCHEME": "url NOT RLIKE '^(?i)https://'",
        "FILE_NAME": r"coalesce(file_name, '') = '' OR file_name RLIKE r'[/\\]|\.\.'",
        "COLLISION": "collides",
    }
    return lookup_join(clips, colliding_names, ["file_name"]).selectExpr(
        *JOB,
        "pos",
        f"{explode_matching_labels(violation_conditions)} AS problem",
        "url",
        "file_name",
    )


def approx_frequent_clips(
    spark: SparkSession, source: str, *, share: float = 0.002
) -> DataFrame:
    """Estimate which URLs make up at least ``share`` of all clips, as candidates for caching.

    URLs below half that share never appear. Tasks summarize their clips in fixed-size
    frequent-item sketches, which are merged in two stages to avoid shuffling the full URL list.
    """
    max_items_tracked = round(20 / share)
    top_k = round(2 / share)
    return (
        recording_clips(read_tables(spark, source, *RECORDING_TABLES))
        .filter("url IS NOT NULL")
        .selectExpr("url", "spark_partition_id() div 256 AS task_group")
        .groupBy("task_group")
        .agg(
            *exprs(
                f"approx_top_k_accumulate(url, {max_items_tracked}) AS sketch",
                "count(*) AS clip_cnt",
            )
        )
        # Spark cannot merge zero sketches; a dummy grouping key makes empty input yield no groups.
        .groupBy(expr("clip_cnt > 0"))
        .agg(
            *exprs(
                f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch",
                "sum(clip_cnt) AS total_clips",
            )
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (url, clip_estimate)",
            "total_clips",
        )
        .filter(col("clip_estimate") >= col("total_clips") * share * 0.75)
    )


def shared_audio_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group recordings that share audio, directly or transitively, so they can be archived together.

    Each recording is linked only to the lowest-id recording that references the same URL, so the
    edge count grows linearly rather than quadratically with the number of manifests per URL.
    """
    clips = recording_clips(read_tables(spark, source, *RECORDING_TABLES))
    recording_urls = pin(
        clips.filter("url IS NOT NULL").selectExpr("job_master_id AS a", "url")
    )
    edges = pin(
        with_group_totals(recording_urls.distinct(), ["url"], "min(a) AS b")
        .groupBy("a", "b")
        .agg(expr("count_if(a = b) AS own_url_cnt"))
    )
    members = (
        edges.groupBy(expr("a AS id"))
        .agg(expr("sum(own_url_cnt) AS own_url_cnt"))
        .join(connected_components(edges), "id", "left")
        .selectExpr(
            "id AS job_master_id", "coalesce(group_id, id) AS group_id", "own_url_cnt"
        )
    )
    agg_exprs = ("count(*) AS recording_cnt", "sum(own_url_cnt) AS url_cnt")
    return with_group_totals(members, ["group_id"], *agg_exprs).selectExpr(
        "job_master_id", "group_id", "recording_cnt", "url_cnt"
    )
