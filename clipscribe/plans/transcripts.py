"""Flatten, validate, sample and export stored transcripts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clipscribe.functions import exprs
from clipscribe.functions.wav import duration_ms
from clipscribe.model import JOB, SECTION_KEY, SEGMENT_KEY
from clipscribe.operators.joins import lookup_join
from clipscribe.operators.keyed import latest_per_key
from clipscribe.operators.payloads import (
    TRANSCRIPT_TABLES,
    explode_clips,
    stored_transcripts,
    with_manifest,
    with_master,
    with_job_result,
)
from clipscribe.sources.scratch import new_output_path, pin
from clipscribe.sources.tables import read_tables


def transcript_entries(spark: SparkSession, source: str) -> DataFrame:
    """Explode stored transcripts into one row per clip entry."""
    return (
        stored_transcripts(read_tables(spark, source, *TRANSCRIPT_TABLES))
        .selectExpr(*JOB, "posexplode(entries) AS (pos, entry)")
        .selectExpr(
            *JOB, "pos", "entry.*", "bigint(length(entry.stt_text)) AS char_cnt"
        )
    )


def transcript_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Check that each stored transcript has exactly its manifest's clips, in the same order."""
    tables = read_tables(spark, source, *TRANSCRIPT_TABLES, "job_masters")
    transcripts = stored_transcripts(tables).selectExpr(
        *JOB,
        "entries.clip_index AS stored",
        "bigint(array_size(filter(entries.stt_text, text -> text = ''))) AS blank_cnt",
    )
    return (
        with_manifest(
            with_master(transcripts, tables, "pre_job_id", how="inner"), tables, "inner"
        )
        .selectExpr("*", "manifest.clips.clip_index AS listed")
        .filter("listed IS NOT NULL")
        .selectExpr(
            "*", f"{_multiset_intersection_size_expr('listed', 'stored')} AS shared_cnt"
        )
        .selectExpr(
            *JOB,
            "bigint(array_size(listed)) AS clip_cnt",
            "bigint(array_size(stored)) AS entry_cnt",
            "array_size(listed) - shared_cnt AS missing_cnt",
            "array_size(stored) - shared_cnt AS surplus_cnt",
            "listed = stored AS same_order",
            "blank_cnt",
        )
    )


def transcript_timings(spark: SparkSession, source: str) -> DataFrame:
    """Compute subtitle start and end times, assuming each job's clips play in order.

    Returns one row per stored transcript entry. If the times are null, ``untimed`` gives the
    reason: ``NO_MANIFEST``, ``OTHER_CLIPS`` if the clip sequence differs from the manifest, or
    ``AUDIO`` if this clip or an earlier one has missing audio or an unsupported format.
    """
    tables = read_tables(
        spark, source, *TRANSCRIPT_TABLES, "job_masters", "audio_files"
    )
    transcripts = stored_transcripts(tables).selectExpr(*JOB, "entries")
    mismatch_expr = """CASE
        WHEN manifest.clips IS NULL THEN 'NO_MANIFEST'
        WHEN entries.clip_index != manifest.clips.clip_index THEN 'OTHER_CLIPS'
        END AS mismatch"""
    urls_expr = "IF(mismatch IS NULL, manifest.clips.url, array()) AS url"
    clips = (
        with_manifest(with_master(transcripts, tables, "pre_job_id"), tables)
        .selectExpr(*JOB, "entries", "manifest", mismatch_expr)
        .selectExpr(*JOB, "mismatch", "entries.stt_text AS stt_text", urls_expr)
        .selectExpr(*JOB, "mismatch", "arrays_zip(stt_text, url) AS clips")
    )
    durations = tables["audio_files"].selectExpr(
        "url", f"{duration_ms('content')} AS ms"
    )
    window = "OVER (PARTITION BY job_master_id, job_sub_id ORDER BY pos)"
    untimed_expr = "IF(end_ms IS NULL, coalesce(mismatch, 'AUDIO'), NULL) AS untimed"
    return (
        lookup_join(explode_clips(clips, "mismatch"), durations, ["url"])
        .selectExpr(
            "*", f"IF(count(ms) {window} = pos + 1, sum(ms) {window}, NULL) AS end_ms"
        )
        .selectExpr(
            *JOB, "pos", "end_ms - ms AS start_ms", "end_ms", "stt_text", untimed_expr
        )
    )


def export_document_transcripts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export each document as plain text, one line per segment from its latest transcript.

    Writes JSON Lines partitioned by project. Dynamic partition overwrite replaces only the
    exported projects. Each document must fit in a single column value. Text is aggregated in two
    stages, by section and then by document, rather than collecting all segments at once.
    """
    lines = (
        stored_transcripts(read_tables(spark, source, *TRANSCRIPT_TABLES))
        .dropna(subset=SEGMENT_KEY)
        .selectExpr(
            *SEGMENT_KEY,
            *JOB,
            "array_join(array_remove(entries.stt_text, ''), ' ') AS text",
        )
    )
    segments = latest_per_key(lines, SEGMENT_KEY, "struct(job_master_id, job_sub_id)")
    sections = segments.groupBy(*SECTION_KEY).agg(
        *exprs("count(*) AS segment_cnt", f"{_concat_lines_expr('segment_id')} AS text")
    )
    documents = pin(
        sections.groupBy("project_id", "document_id")
        .agg(
            *exprs(
                "sum(segment_cnt) AS segment_cnt",
                f"{_concat_lines_expr('section_id')} AS text",
            )
        )
        .selectExpr(
            "* EXCEPT (text)",
            "bigint(length(text)) AS char_cnt",
            "text AS document_text",
        )
    )
    (
        documents.hint("rebalance", "project_id")
        .write.partitionBy("project_id")
        .option("partitionOverwriteMode", "dynamic")
        .json(target or new_output_path(spark, "documents"), mode="overwrite")
    )
    return documents


def review_sample(
    spark: SparkSession, source: str, *, per_project: int = 20
) -> DataFrame:
    """Return a deterministic sample of each project's non-empty transcripts for spot checks.

    Jobs are ranked by a hash of their key. Each task keeps only its local top N per project, and
    transcript text is joined only for the sampled jobs.
    """
    tables = read_tables(spark, source, *TRANSCRIPT_TABLES)
    population = pin(
        stored_transcripts(tables)
        .filter("project_id IS NOT NULL AND array_size(entries) > 0")
        .selectExpr("project_id", *JOB)
    )
    sampled = (
        population.selectExpr(
            "*", "sha2(concat(job_master_id, '/', job_sub_id), 256) AS ticket"
        )
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY project_id ORDER BY ticket) AS draw_no",
        )
        .filter(f"draw_no <= {per_project}")
    )
    counts = population.groupBy("project_id").agg(expr("count(*) AS population_cnt"))
    return with_job_result(
        pin(sampled.join(counts, "project_id")), tables, "inner"
    ).selectExpr(
        "project_id",
        *JOB,
        "draw_no",
        "population_cnt",
        f"population_cnt / least(population_cnt, {per_project}) AS weight",
        "value",
    )


def _concat_lines_expr(order_by: str) -> str:
    return rf"array_join(sort_array(collect_list(struct({order_by}, text))).text, '\n')"


def _multiset_intersection_size_expr(left: str, right: str) -> str:
    """Build a SQL expression for the size of the multiset intersection of two integer arrays.

    The arrays are concatenated and sorted so that each value's left occurrences directly precede
    its right occurrences. Each right occurrence then matches at most one unmatched left one.
    """
    sorted_items = f"""sort_array(concat(
        transform({left}, n -> named_struct('number', n, 'is_right', false)),
        transform({right}, n -> named_struct('number', n, 'is_right', true))))"""
    unmatched_count = "IF(item.number = seen.number, seen.waiting, 0)"
    return f"""IF({left} = {right}, bigint(array_size({left})), aggregate(
        {sorted_items},
        named_struct('number', 0, 'waiting', 0, 'paired', 0L),
        (seen, item) -> named_struct(
            'number', item.number,
            'waiting', {unmatched_count} + IF(item.is_right, -1, 1),
            'paired', seen.paired + IF(item.is_right AND {unmatched_count} > 0, 1, 0))).paired)"""
