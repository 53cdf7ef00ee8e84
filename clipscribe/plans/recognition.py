"""Clip-level audio retrieval and speech recognition that leave the workflow tables unchanged."""

from pyspark.sql import DataFrame, SparkSession

from clipscribe.functions import exprs
from clipscribe.functions.languages import DEFAULT_LANGUAGE_CODE
from clipscribe.model import JOB, QUEUE_TABLES, Tables
from clipscribe.operators.audio import (
    CONTENT_KEY,
    AUDIO_DIGEST_EXPR,
    AUDIO_SIZE_EXPR,
    locate_clips,
    with_content_columns,
    process_in_batches,
    recognize_contents,
    with_file_metadata,
)
from clipscribe.operators.payloads import explode_clips
from clipscribe.operators.queue import accepted_jobs, build_validated_queue
from clipscribe.operators.recognition import (
    Concurrency,
    with_language_code,
    recognize,
    recognize_by_polling,
)
from clipscribe.operators.transcription import (
    REQUEST_KEY,
    explode_job_entries,
    clip_requests,
    with_stt_text,
)
from clipscribe.plans.steps import (
    with_audio_table,
    get_or_create_queue,
    transcribe_missing_clips,
)
from clipscribe.settings import Settings, get_settings
from clipscribe.sources.audio_folder import (
    INDEX_FOLDER,
    INDEX_TABLE,
    list_audio_folder,
    read_audio_files,
    read_audio_index,
    write_audio_files,
)
from clipscribe.sources.output import Draft, begin_run
from clipscribe.sources.scratch import new_output_path, pin
from clipscribe.sources.tables import Snapshot, read_table, read_tables
from clipscribe.sources.waves import process_in_waves


def fetch_clip_audio(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Return the size and digest of each pending clip's stored audio, or an error code."""
    settings = settings or get_settings()
    tables = read_tables(spark, source, *QUEUE_TABLES, "audio_files")
    clips = with_file_metadata(
        explode_clips(_get_runnable_jobs(tables, settings)), tables["audio_files"]
    )
    return clips.selectExpr(
        *JOB, "pos", "url", "error_code", "audio_bytes", "audio_sha256"
    )


def recognize_clips(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Transcribe every pending clip in its project's language, isolating errors per clip."""
    settings = settings or get_settings()
    run = begin_run(spark, "recognize_clips", source, target, settings)
    jobs, transcripts = _recognize_pending(run, settings, None)
    return with_stt_text(explode_clips(jobs, "language_code"), transcripts).selectExpr(
        *JOB, "pos", "clip_index", "language_code", "stt_text", "error_code"
    )


def failure_causes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Report why pending jobs would fail and how many transcribed clips each would discard.

    If the source is a cycle's output, its transcripts and errors are reused to avoid paying for
    the same recognizer calls twice.
    """
    settings = settings or get_settings()
    run = begin_run(spark, "failure_causes", source, target, settings)
    jobs, transcripts = _recognize_pending(
        run, settings, _read_previous_clip_texts(spark, source)
    )
    has_error = "pos IS NOT NULL AND error_code IS NOT NULL"
    return (
        with_stt_text(explode_job_entries(jobs, *JOB, "language_code"), transcripts)
        .groupBy(*JOB, "has_list")
        .agg(
            *exprs(
                f"min(struct(pos, error_code, url)) FILTER (WHERE {has_error}) AS first_error",
                f"count_if({has_error}) AS failed_clip_cnt",
                "count(stt_text) AS discarded_clip_cnt",
            )
        )
        .filter("NOT has_list OR failed_clip_cnt > 0")
        .selectExpr(
            *JOB,
            "coalesce(first_error.error_code, 'NO_LIST') AS cause",
            "first_error.pos",
            "first_error.url",
            "failed_clip_cnt",
            "discarded_clip_cnt",
        )
    )


def failing_audio_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """List the missing or unusable files that fail pending jobs, to prioritize replacements.

    ``only_cause_cnt`` counts the jobs blocked solely by that file. If the source is a cycle's
    output, its transcripts and errors are reused to avoid paying for the same recognizer calls
    twice.
    """
    settings = settings or get_settings()
    run = begin_run(spark, "failing_audio_files", source, target, settings)
    jobs, transcripts = _recognize_pending(
        run, settings, _read_previous_clip_texts(spark, source)
    )
    return (
        with_stt_text(explode_clips(jobs, "language_code"), transcripts)
        .filter("error_code IS NOT NULL")
        .selectExpr(*JOB, "url", "error_code")
        .distinct()
        .selectExpr(
            "*", "count(*) OVER (PARTITION BY job_master_id, job_sub_id) AS cause_cnt"
        )
        .filter("url IS NOT NULL")
        .groupBy("url", "error_code")
        .agg(*exprs("count(*) AS job_cnt", "count_if(cause_cnt = 1) AS only_cause_cnt"))
    )


def recognize_distinct_audio(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Deduplicate pending clips by audio digest and transcribe each once per language.

    Transcripts are written to ``audio_texts``, along with those from ``settings.known_texts``.
    Pass the target as ``known_texts`` in a later run to reuse them at no recognition cost.
    """
    settings = settings or get_settings()
    run = begin_run(spark, "recognize_distinct_audio", source, target, settings)
    tables = run.base.read_all(*QUEUE_TABLES, "audio_files")
    audio_files = tables["audio_files"]
    clips = explode_clips(_get_runnable_jobs(tables, settings), "language_code")
    clip_counts = clips.groupBy(*REQUEST_KEY).agg(*exprs("count(*) AS clip_cnt"))
    digests = run.save(
        "audio_digests",
        lambda: with_content_columns(audio_files, clip_counts, AUDIO_DIGEST_EXPR),
    )

    cached = (
        read_table(spark, settings.known_texts, "audio_texts")
        if settings.known_texts
        else None
    )
    transcripts = recognize_contents(
        run.folder_for("audio_texts"), audio_files, digests, cached, settings
    )
    transcripts = run.finish("audio_texts", transcripts)
    return (
        digests.groupBy(*CONTENT_KEY)
        .agg(*exprs("sum(clip_cnt) AS clip_cnt", "count(*) AS url_cnt"))
        .join(transcripts, CONTENT_KEY)
        .selectExpr(
            *CONTENT_KEY,
            "clip_cnt",
            "url_cnt",
            "stt_text IS NULL AS failed",
            "stt_text",
        )
    )


def recognize_long_running(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
    *,
    language_code: str = DEFAULT_LANGUAGE_CODE,
    deadline_seconds: float = 600.0,
    poll_seconds: float = 10.0,
    operations_per_task: int = 256,
) -> DataFrame:
    """Transcribe the whole audio store by submitting and polling long-running operations.

    ``settings.recognizer`` must create a ``LongRunningRecognizer``.
    """
    settings = settings or get_settings()
    run = begin_run(
        spark, "recognize_long_running", source, target, language=language_code
    )
    recognizer = settings.required_recognizer()
    concurrency = settings.but(calls_per_task=operations_per_task).concurrency()

    def transcribe_batch(audio: DataFrame, clip_count: int) -> DataFrame:
        return recognize_by_polling(
            with_language_code(
                audio.selectExpr("url", AUDIO_SIZE_EXPR, "content"), language_code
            ),
            recognizer,
            concurrency,
            deadline_seconds=deadline_seconds,
            poll_seconds=poll_seconds,
        )

    audio_files = run.base.read("audio_files")
    batch_size = concurrency.wave_size(spark)
    batches = process_in_batches(
        run.folder_for("file_texts"),
        audio_files,
        locate_clips(audio_files),
        batch_size,
        transcribe_batch,
    )
    transcripts = run.keep("file_texts", batches)
    run.publish()
    return transcripts.selectExpr(
        "url", "audio_bytes", "stt_text IS NULL AS failed", "stt_text"
    )


def save_pending_audio(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Export the audio of pending clips as files, for tools that cannot read tables.

    Returns each file's name in the folder, its URL and its size. Like other jobs, it resumes an
    interrupted run and leaves a completed run unchanged.
    """
    settings = settings or get_settings()
    target = target or new_output_path(spark, "pending_audio")
    run = begin_run(
        spark, "save_pending_audio", source, f"{target}/{INDEX_FOLDER}", settings
    )
    tables = run.base.read_all(*QUEUE_TABLES, "audio_files")
    audio_files = tables["audio_files"]
    urls = (
        clip_requests(accepted_jobs(build_validated_queue(tables, settings)))
        .select("url")
        .distinct()
    )

    def write_batch(audio: DataFrame, clip_count: int) -> DataFrame:
        return write_audio_files(audio.filter("content IS NOT NULL"), target)

    folder = run.folder_for(INDEX_TABLE)
    clip_locations = urls.join(locate_clips(audio_files), "url")
    index = run.keep(
        INDEX_TABLE,
        process_in_batches(
            folder, audio_files, clip_locations, settings.wave_clips, write_batch
        ),
    )
    run.publish()
    return index


def transcribe_folder(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
    *,
    language_code: str = DEFAULT_LANGUAGE_CODE,
) -> DataFrame:
    """Transcribe every audio file in the ``source`` folder.

    Files written by ``save_pending_audio`` are identified by URL, all others by file name.
    """
    settings = settings or get_settings()
    run = begin_run(spark, "transcribe_folder", source, target, language=language_code)
    recognizer = settings.required_recognizer()
    concurrency = settings.concurrency()

    def transcribe_batch(batch: DataFrame) -> DataFrame:
        # Repartition the file names to avoid shuffling audio; each task reads its own files.
        audio = read_audio_files(concurrency.spread(batch, batch.count()), source)
        audio = with_language_code(
            audio.selectExpr(
                "file_name", AUDIO_SIZE_EXPR, AUDIO_DIGEST_EXPR, "content"
            ),
            language_code,
        )
        return recognize(
            audio, recognizer, Concurrency(per_task=concurrency.shared_out(spark)[1])
        )

    file_names = list_audio_folder(spark, source)
    batch_size = concurrency.wave_size(spark)
    batches = process_in_waves(
        run.folder_for("file_texts"),
        file_names,
        ["file_name"],
        batch_size,
        transcribe_batch,
    )
    transcripts = run.keep("file_texts", batches)
    run.publish()
    urls = read_audio_index(spark, source).drop("audio_bytes")
    return transcripts.join(urls, "file_name", "left").selectExpr(
        "coalesce(url, file_name) AS url",
        "audio_bytes",
        "audio_sha256",
        "stt_text IS NULL AS failed",
        "stt_text",
    )


def _get_runnable_jobs(tables: Tables, settings: Settings) -> DataFrame:
    jobs = accepted_jobs(build_validated_queue(tables, settings))
    return pin(jobs.selectExpr(*JOB, "language_code", "clips"))


def _read_previous_clip_texts(spark: SparkSession, source: str) -> DataFrame | None:
    snapshot = Snapshot.newest(spark, source)
    return snapshot.read("clip_texts") if snapshot.has_stored("clip_texts") else None


def _recognize_pending(
    run: Draft, settings: Settings, cached_transcripts: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    tables = run.base.read_all(*with_audio_table(QUEUE_TABLES, settings))
    jobs = accepted_jobs(get_or_create_queue(run, tables, settings)).select(
        *JOB, "language_code", "clips"
    )
    transcripts = transcribe_missing_clips(
        run, jobs, tables, settings, cached_transcripts
    )
    run.publish()
    return jobs, transcripts
