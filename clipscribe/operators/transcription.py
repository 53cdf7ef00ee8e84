"""Explode accepted jobs into clips, join their transcripts and aggregate one outcome per job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clipscribe.functions import exprs
from clipscribe.functions.transcripts import collect_transcript
from clipscribe.model import JOB
from clipscribe.operators.joins import lookup_join

REQUEST_KEY = ["url", "language_code"]


def clip_requests(jobs: DataFrame) -> DataFrame:
    """Return the distinct URL and language pairs referenced by the jobs' clips."""
    clips = jobs.selectExpr("explode(clips.url) AS url", "language_code")
    return clips.filter("url IS NOT NULL").distinct()


def with_stt_text(clips: DataFrame, stt_results: DataFrame) -> DataFrame:
    """Add each clip's ``stt_text``, or an ``error_code`` explaining why it is missing."""
    error_code = """CASE
        WHEN url IS NULL THEN 'NO_URL'
        WHEN stt_text IS NULL THEN coalesce(error_code, 'NOT_FOUND')
        END"""
    return lookup_join(clips, stt_results, REQUEST_KEY).withColumn(
        "error_code", expr(error_code)
    )


def explode_job_entries(jobs: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per clip, or a single row with a null ``pos`` for a job without clips.

    ``has_list`` distinguishes an empty list, which yields an empty transcript, from a null one.
    """
    return jobs.selectExpr(
        *keep_cols,
        "clips IS NOT NULL AS has_list",
        "posexplode_outer(clips) AS (pos, clip)",
    ).selectExpr(*keep_cols, "has_list", "pos", "clip.*")


def job_outcomes(jobs: DataFrame, stt_results: DataFrame, *keep_cols: str) -> DataFrame:
    """Return each job's ``state`` and ``value`` (the transcript, or ``ERROR`` if a clip failed)."""
    return (
        lookup_join(
            explode_job_entries(jobs, *JOB, *keep_cols, "language_code"),
            stt_results,
            REQUEST_KEY,
        )
        .groupBy(*JOB, *keep_cols)
        .agg(
            *exprs(
                "bool_and(IF(pos IS NULL, has_list, stt_text IS NOT NULL)) AS heard_all",
                f"{collect_transcript('pos', 'clip_index', 'stt_text')} AS transcript",
            )
        )
        .selectExpr(
            *JOB,
            *keep_cols,
            "IF(heard_all, 'COMPLETE', 'FAIL') AS state",
            "IF(heard_all, transcript, 'ERROR') AS value",
        )
    )
