"""Recovery of a cycle interrupted during recognition, with a report of the reused results."""

from pyspark.sql import DataFrame, SparkSession

from clipscribe.model import JOB
from clipscribe.operators.audio import CONTENT_KEY
from clipscribe.operators.joins import matching
from clipscribe.operators.payloads import explode_clips
from clipscribe.operators.queue import accepted_jobs
from clipscribe.operators.standing import job_records
from clipscribe.operators.transcription import REQUEST_KEY, with_stt_text
from clipscribe.plans.cycle import CYCLE_TABLES, complete_cycle
from clipscribe.plans.steps import with_audio_table
from clipscribe.settings import Settings, get_settings
from clipscribe.sources.output import begin_run
from clipscribe.sources.waves import load_saved_waves


def resume_recognition(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Resume the interrupted cycle in ``target`` and report which clip results were reused.

    Returns every clip in the cycle with its saved transcript or error, plus its job's final state
    and history row count. ``reused`` flags results saved before this call; clips without audio
    have no such result. With a new target, the full cycle runs and nothing is reused.
    """
    settings = settings or get_settings()
    run = begin_run(spark, "cycle", source, target, settings)
    saved_batches = load_saved_waves(run.folder_for("clip_texts"))
    cycle = complete_cycle(
        run, run.base.read_all(*with_audio_table(CYCLE_TABLES, settings)), settings
    )

    queue, transcripts = cycle.published.read_all("queue", "clip_texts").values()
    reused = saved_batches.read(spark) if saved_batches else transcripts.limit(0)
    if saved_batches and settings.known_texts:
        # Audio was deduplicated by digest, so map each result back to all URLs that share it.
        reused = matching(cycle.published.read("audio_digests"), reused, CONTENT_KEY)
    transcripts = transcripts.join(
        reused.selectExpr(*REQUEST_KEY, "true AS reused"), REQUEST_KEY, "left"
    )
    jobs = job_records(
        accepted_jobs(queue).select(*JOB, "language_code", "clips"), cycle.tables
    )
    return with_stt_text(
        explode_clips(jobs, "language_code", "state", "history_cnt"), transcripts
    ).selectExpr(
        *JOB,
        "pos",
        "clip_index",
        "stt_text",
        "error_code",
        "state AS job_state",
        "history_cnt",
        "reused IS NOT NULL AS reused",
    )
