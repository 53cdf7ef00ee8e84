"""Event log processing for the long-running recognizer. An *operation* is one call for one file."""

from pyspark.sql import DataFrame

from clipscribe.functions import exprs
from clipscribe.functions.languages import DEFAULT_LANGUAGE_CODE
from clipscribe.functions.transcripts import collect_transcript, extract_response_text
from clipscribe.model import JOB, Tables
from clipscribe.operators.joins import lookup_join
from clipscribe.operators.payloads import (
    select_jobs,
    prune_to_jobs,
    with_manifest,
    with_project,
)
from clipscribe.operators.transcription import REQUEST_KEY, explode_job_entries

RUNNING_JOB_TABLES = ["job_subs", "job_masters", "job_sub_results", "projects"]

_PASSTHROUGH_COLUMNS = [*JOB, "user_id", "process_code", "reject_state"]


def reduce_operations(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per operation, with ``status``, ``stt_text`` and raw ``results``.

    Only the earliest event of each kind is used, so duplicates and out-of-order delivery do not
    affect the result. ``events`` may be a streaming DataFrame.
    """
    order_by = "struct(event_time, event_id)"
    submit_filter = "FILTER (WHERE kind = 'SUBMIT')"
    done_filter = "FILTER (WHERE kind = 'DONE')"
    text_expr = f"IF(done_at IS NOT NULL AND error_code IS NULL, {extract_response_text('results')}, NULL)"
    return (
        events.groupBy("operation_id")
        .agg(
            *exprs(
                f"min_by(url, {order_by}) AS url",
                f"nvl(min_by(language_code, {order_by}), '{DEFAULT_LANGUAGE_CODE}') AS language_code",
                f"min(event_time) {submit_filter} AS submitted_at",
                f"min_by(audio_bytes, {order_by}) {submit_filter} AS audio_bytes",
                f"min(event_time) {done_filter} AS done_at",
                f"min_by(error_code, {order_by}) {done_filter} AS error_code",
                f"min_by(results, {order_by}) {done_filter} AS results",
            )
        )
        .selectExpr("* EXCEPT (error_code)", f"{text_expr} AS stt_text")
        .selectExpr(
            "* EXCEPT (stt_text)",
            """CASE
                WHEN done_at IS NULL THEN 'OPEN'
                WHEN stt_text IS NULL THEN 'FAIL'
                ELSE 'COMPLETE'
                END AS status""",
            "stt_text",
        )
    )


def answers(operations: DataFrame) -> DataFrame:
    """Return the first successful operation (``answer``) and ``has_failed`` by URL and language."""
    return (
        operations.filter("url IS NOT NULL AND done_at IS NOT NULL")
        .groupBy(*REQUEST_KEY)
        .agg(
            *exprs(
                """min(struct(done_at, operation_id, stt_text))
                    FILTER (WHERE status = 'COMPLETE') AS answer""",
                "bool_or(status = 'FAIL') AS has_failed",
            )
        )
    )


def running_entries(tables: Tables) -> DataFrame:
    """Apply ``explode_job_entries`` to running jobs with a parseable manifest and a language."""
    tables = prune_to_jobs(tables, "process_code = 'STT' AND state = 'PROGRESS'")
    jobs = with_project(select_jobs(tables["job_subs"]), tables, "inner")
    jobs = with_manifest(jobs.filter("language_code IS NOT NULL"), tables, "inner")
    jobs = jobs.filter("manifest IS NOT NULL").selectExpr(
        "*", "manifest.clips AS clips"
    )
    return explode_job_entries(jobs, *_PASSTHROUGH_COLUMNS, "language_code")


def assemble_running_jobs(entries: DataFrame, operations: DataFrame) -> DataFrame:
    """Derive each running job's ``state`` and ``value`` from the operations logged so far.

    A failed operation fails a clip only if no other operation has succeeded for it. A job stays in
    ``PROGRESS`` while it has no failed clips and some responses are still pending.
    """
    clip_failed = "answer IS NULL AND (url IS NULL OR has_failed IS TRUE)"
    return (
        lookup_join(entries, answers(operations), REQUEST_KEY)
        .groupBy(*_PASSTHROUGH_COLUMNS)
        .agg(
            *exprs(
                f"bool_or(IF(pos IS NULL, NOT has_list, {clip_failed})) AS failed",
                "count(pos) AS clip_cnt",
                "count(pos) = count(answer) AS answered",
                "max(answer.done_at) AS completed_at",
                f"{collect_transcript('pos', 'clip_index', 'answer.stt_text')} AS transcript",
            )
        )
        .selectExpr(
            *_PASSTHROUGH_COLUMNS,
            "clip_cnt",
            "completed_at",
            "IF(failed, 'FAIL', IF(answered, 'COMPLETE', 'PROGRESS')) AS state",
            "IF(failed, 'ERROR', IF(answered, transcript, NULL)) AS value",
        )
    )
