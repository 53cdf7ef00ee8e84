"""The transcription step shared by batch, database and streaming cycles."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from clipscribe.concurrency import run_concurrently
from clipscribe.functions import exprs
from clipscribe.model import Tables
from clipscribe.operators.audio import (
    CONTENT_KEY,
    AUDIO_DIGEST_EXPR,
    with_content_columns,
    recognize_contents,
    recognize_files,
)
from clipscribe.operators.joins import lookup_join, union_all
from clipscribe.operators.payloads import prune_to_jobs
from clipscribe.operators.queue import (
    IS_PENDING,
    accepted_jobs,
    rejected,
    build_validated_queue,
)
from clipscribe.operators.recognition import download_and_recognize
from clipscribe.operators.recording import with_updated_datetime
from clipscribe.operators.transcription import REQUEST_KEY, clip_requests, job_outcomes
from clipscribe.settings import Settings
from clipscribe.sources.output import Draft
from clipscribe.sources.scratch import pin
from clipscribe.sources.tables import read_table
from clipscribe.sources.waves import process_in_waves_with_counts

log = logging.getLogger(__name__)

COUNT_COLUMNS = ["read_cnt", "rejected_cnt", "complete_cnt", "fail_cnt"]

# Job columns required to record and aggregate outcomes.
_OUTCOME_COLUMNS = [
    "user_id",
    "process_code",
    "reject_state",
    "next_history_id",
    "project_type_code",
]


class TranscriptionResult(NamedTuple):
    """The saved results of a transcription step."""

    queue: DataFrame
    texts: DataFrame
    outcomes: DataFrame


def with_audio_table(table_names: Sequence[str], settings: Settings) -> list[str]:
    """Return the table names, adding ``audio_files`` unless audio is downloaded."""
    return [*table_names] if settings.download else [*table_names, "audio_files"]


def recognize_requests(
    run: Draft, requests: DataFrame, tables: Tables, settings: Settings
) -> DataFrame:
    """Transcribe (URL, language) requests in batches, saving each text or error to ``clip_texts``.

    The settings determine the audio source. Stored audio is located using the ``clip_places``
    table, if present.
    """
    folder = run.folder_for("clip_texts")
    if settings.download:
        recognizer = settings.required_recognizer()
        concurrency = settings.concurrency()

        def transcribe_batch(batch: DataFrame, clip_count: int) -> DataFrame:
            return download_and_recognize(
                batch, settings.download, recognizer, concurrency, clip_count
            )

        batch_size = concurrency.wave_size(run.spark)
        return run.keep(
            "clip_texts",
            process_in_waves_with_counts(
                folder, requests, REQUEST_KEY, batch_size, transcribe_batch
            ),
        )
    audio_files = tables["audio_files"]
    if not settings.known_texts:
        transcripts = recognize_files(
            folder, audio_files, requests, settings, tables.get("clip_places")
        )
        return run.keep("clip_texts", transcripts)
    cached = read_table(run.spark, settings.known_texts, "audio_texts")
    digests = run.save(
        "audio_digests",
        lambda: with_content_columns(audio_files, requests, AUDIO_DIGEST_EXPR),
    )
    transcripts = recognize_contents(folder, audio_files, digests, cached, settings)
    return run.save(
        "clip_texts",
        lookup_join(digests, transcripts, CONTENT_KEY, "inner").drop("audio_sha256"),
    )


def materialize_backlog(tables: Tables) -> dict[str, DataFrame]:
    """Prune each table to the backlog in one pass and materialize it for repeated reads."""
    backlog = prune_to_jobs(tables, IS_PENDING, pin)
    table_names = ["job_sub_results", "job_sub_histories"]
    return backlog | run_concurrently(
        backlog["job_subs"].sparkSession, table_names, lambda name: pin(backlog[name])
    )


def get_or_create_queue(
    run: Draft, tables: Tables, settings: Settings, narrowed: bool = False
) -> DataFrame:
    """Return the run's validated queue, building and saving it on first use."""
    settings.required_recognizer()
    return run.save("queue", lambda: build_validated_queue(tables, settings, narrowed))


def transcribe_queue(
    run: Draft,
    tables: Tables,
    settings: Settings,
    heard: DataFrame | None = None,
    narrowed: bool = False,
) -> TranscriptionResult:
    """Select, validate and transcribe the pending jobs, checkpointing each stage.

    Recognition costs money and is non-deterministic, so all downstream tables and restarts use
    the saved rows. Cached transcripts in ``heard`` are not requested again. Set ``narrowed`` if
    the tables are already pruned to the backlog.
    """
    queue = get_or_create_queue(run, tables, settings, narrowed)
    jobs = accepted_jobs(queue)
    transcripts = transcribe_missing_clips(run, jobs, tables, settings, heard)
    outcomes = job_outcomes(jobs, transcripts, *_OUTCOME_COLUMNS)
    outcomes = run.save(
        "outcomes", with_updated_datetime(outcomes, run.run_time(settings))
    )
    return TranscriptionResult(queue, transcripts, outcomes)


def transcribe_missing_clips(
    run: Draft,
    jobs: DataFrame,
    tables: Tables,
    settings: Settings,
    heard: DataFrame | None,
) -> DataFrame:
    """Transcribe the jobs' clips not cached in ``heard``; return both new and cached results."""
    if heard is None:
        return recognize_requests(run, clip_requests(jobs), tables, settings)
    requests = clip_requests(jobs).join(heard, REQUEST_KEY, "left_anti")
    return union_all([recognize_requests(run, requests, tables, settings), heard])


def build_step_reports(
    transcription: TranscriptionResult, tables: Tables, settings: Settings
) -> dict[str, DataFrame]:
    """Build the ``rejected_jobs`` and ``run_summary`` (one row per project type) tables."""
    if settings.project_types is None:
        project_types = tables["projects"].filter("project_type_code IS NOT NULL")
    else:
        configured_types = lit(list(settings.project_types)).cast("array<string>")
        project_types = transcription.queue.sparkSession.tvf.explode(
            configured_types
        ).toDF("project_type_code")
    final_states = union_all(
        [
            project_types.selectExpr("project_type_code", "string(NULL) AS state"),
            transcription.outcomes.selectExpr("project_type_code", "state"),
            transcription.queue.filter("reject_reason IS NOT NULL").selectExpr(
                "project_type_code", "'REJECTED' AS state"
            ),
        ]
    )
    summary = final_states.groupBy("project_type_code").agg(
        *exprs(
            "count(state) AS read_cnt",
            "count_if(state = 'REJECTED') AS rejected_cnt",
            "count_if(state = 'COMPLETE') AS complete_cnt",
            "count_if(state = 'FAIL') AS fail_cnt",
            "count(state) = 0 AS no_work",
        )
    )
    return {"rejected_jobs": rejected(transcription.queue), "run_summary": summary}


def report_totals(run_summary: DataFrame) -> dict[str, int | bool]:
    """Log and return a saved summary's totals across project types, with a ``no_work`` flag."""
    summary_rows = run_summary.collect()
    totals = {name: sum(row[name] for row in summary_rows) for name in COUNT_COLUMNS}
    log.info("jobs read %d, rejected %d, completed %d, failed %d", *totals.values())
    return totals | {"no_work": totals["read_cnt"] == 0}
