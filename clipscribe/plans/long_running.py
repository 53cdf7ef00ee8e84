"""Process the logged responses of the long-running recognizer."""

from pyspark.sql import DataFrame, SparkSession

from clipscribe.model import JOB, QUEUE_TABLES
from clipscribe.operators.history import with_history_count
from clipscribe.operators.joins import lookup_join, matching
from clipscribe.operators.keyed import apply_changes
from clipscribe.operators.operations import (
    RUNNING_JOB_TABLES,
    answers,
    assemble_running_jobs,
    reduce_operations,
    running_entries,
)
from clipscribe.operators.payloads import (
    stored_transcripts,
    select_stt_jobs,
    with_manifest,
    with_project,
)
from clipscribe.operators.recording import outcome_changes, with_updated_datetime
from clipscribe.operators.transcription import REQUEST_KEY
from clipscribe.settings import Settings, get_settings
from clipscribe.sources.output import begin_run
from clipscribe.sources.tables import read_table, read_tables


def operation_results(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate recognition events into one outcome per operation."""
    return reduce_operations(read_table(spark, source, "recognition_events")).drop(
        "results"
    )


def finish_long_running_jobs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Finalize in-progress jobs whose logged responses determine an outcome; leave the rest open.

    Each new history id exceeds the job's highest existing id, so no history row is overwritten.
    Returns every job that was in progress, with its new state and value.
    """
    settings = settings or get_settings()
    run = begin_run(spark, "finish_long_running_jobs", source, target, settings)
    tables = run.base.read_all(*QUEUE_TABLES, "recognition_events")
    operations = reduce_operations(tables["recognition_events"])
    outcomes = assemble_running_jobs(running_entries(tables), operations).filter(
        "state != 'PROGRESS'"
    )
    running_jobs = select_stt_jobs(tables["job_subs"], "PROGRESS").selectExpr(*JOB)
    history_tables = {
        "job_sub_histories": matching(tables["job_sub_histories"], running_jobs, JOB)
    }
    outcomes = with_history_count(
        outcomes, history_tables, "max(id) AS last_history_id"
    ).selectExpr("*", "greatest(history_cnt, last_history_id) + 1 AS next_history_id")
    outcomes = run.save(
        "outcomes", with_updated_datetime(outcomes, run.run_time(settings))
    )
    run.finish_all(apply_changes(tables, outcome_changes(outcomes)))
    return running_jobs.join(outcomes, JOB, "left").selectExpr(
        *JOB, "coalesce(state, 'PROGRESS') AS state", "value"
    )


def low_confidence_passages(
    spark: SparkSession, source: str, *, below: float = 0.6
) -> DataFrame:
    """List passages below the confidence threshold, with their second-best alternative."""
    passages = (
        reduce_operations(read_table(spark, source, "recognition_events"))
        .filter("status = 'COMPLETE'")
        .selectExpr("*", "posexplode(results.alternatives) AS (result_pos, guesses)")
        .selectExpr(
            "operation_id",
            "result_pos",
            "url",
            "language_code",
            "get(guesses, 0).transcript AS best_text",
            "get(guesses, 0).confidence AS confidence",
            "get(guesses, 1).transcript AS second_text",
            "get(guesses, 1).confidence AS second_confidence",
        )
    )
    return passages.filter(passages.confidence < below)


def recognizer_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Compute per-clip edit distance between stored and long-running recognizer transcripts."""
    tables = read_tables(spark, source, *RUNNING_JOB_TABLES, "recognition_events")
    transcripts = stored_transcripts(tables).selectExpr(
        *JOB, "entries.stt_text AS texts"
    )
    clips = (
        with_manifest(with_project(transcripts, tables, "inner"), tables, "inner")
        .selectExpr("*", "manifest.clips.url AS urls")
        .selectExpr(
            *JOB, "language_code", "posexplode(arrays_zip(texts, urls)) AS (pos, pair)"
        )
        .selectExpr(
            *JOB, "language_code", "pos", "pair.texts AS stored", "pair.urls AS url"
        )
        .filter("stored IS NOT NULL")
    )
    recognition_results = answers(
        reduce_operations(tables["recognition_events"])
    ).filter("answer IS NOT NULL")
    distance_expr = (
        "IF(stored = answer.stt_text, 0, levenshtein(stored, answer.stt_text))"
    )
    return (
        lookup_join(clips, recognition_results, REQUEST_KEY, "inner")
        .selectExpr(
            *JOB,
            "pos",
            "answer.operation_id",
            "bigint(length(stored)) AS stored_chars",
            "bigint(length(answer.stt_text)) AS heard_chars",
            f"bigint({distance_expr}) AS edit_distance",
        )
        .selectExpr("*", "try_divide(edit_distance, stored_chars) AS error_rate")
    )
