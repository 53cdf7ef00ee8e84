"""Read the audio store, which is larger than all other tables, with minimal data movement.

Requested clips are first located using only the store's URLs. Their content is then read in batches,
each scanning only the files that contain its clips. Other clips' bytes never leave the scan task.
"""

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit, xxhash64

from clipscribe.operators.joins import lookup_join, union_all
from clipscribe.operators.recognition import Concurrency, recognize
from clipscribe.settings import Settings
from clipscribe.sources.files import Folder
from clipscribe.sources.scratch import new_scratch_path
from clipscribe.sources.tables import StoredTable
from clipscribe.sources.waves import process_in_waves

CONTENT_KEY = ["audio_sha256", "language_code"]
AUDIO_SIZE_EXPR = "bigint(length(content)) AS audio_bytes"
AUDIO_DIGEST_EXPR = "sha2(content, 256) AS audio_sha256"

# A batch's join keys are broadcast only if it has at most this many clips.
_MAX_BROADCAST_CLIPS = 1_000_000


def locate_clips(audio_files: DataFrame) -> DataFrame:
    """Return each ``url`` with its source ``_file`` and ``_row`` index, without reading content."""
    file_path, row_index = _location_columns(audio_files)
    return audio_files.select("url", file_path.alias("_file"), row_index.alias("_row"))


def process_in_batches(
    folder: Folder,
    audio_files: DataFrame,
    located_clips: DataFrame,
    batch_size: int,
    transform: Callable[[DataFrame, int], DataFrame],
) -> StoredTable:
    """Call ``transform`` on each batch of clips, passing the rows with ``content`` and their count.

    ``located_clips`` must have the columns from ``locate_clips`` and at most a few rows per URL.
    """

    def process_batch(batch: DataFrame) -> DataFrame:
        clips_per_file = dict(batch.groupBy("_file").count().collect())
        batch_files = audio_files.filter(
            _location_columns(audio_files)[0].isin(list(clips_per_file))
        )
        num_clips = sum(clips_per_file.values())
        batch = batch.drop("_file", "_row")
        batch = broadcast(batch) if num_clips <= _MAX_BROADCAST_CLIPS else batch
        return transform(
            batch_files.select("url", "content").join(batch, "url"), num_clips
        )

    return process_in_waves(
        folder, located_clips, ["_file", "_row"], batch_size, process_batch
    )


def with_content_columns(
    audio_files: DataFrame,
    requests: DataFrame,
    *exprs: str,
    places: DataFrame | None = None,
) -> DataFrame:
    """Add columns computed from ``content``, keeping only rows whose ``url`` has stored content.

    The expressions are evaluated in the scan tasks, so no audio is shuffled.

    Args:
        places: Optional precomputed ``locate_clips`` output covering at least these URLs.
    """

    def compute_columns(audio: DataFrame, num_clips: int) -> DataFrame:
        return audio.filter("content IS NOT NULL").selectExpr(*requests.columns, *exprs)

    spark = requests.sparkSession
    located_clips = requests.join(
        locate_clips(audio_files) if places is None else places, "url"
    )
    folder = Folder(spark, new_scratch_path(spark))
    batch_size = Concurrency().wave_clips
    return process_in_batches(
        folder, audio_files, located_clips, batch_size, compute_columns
    ).read(spark)


def recognize_files(
    folder: Folder,
    audio_files: DataFrame,
    requests: DataFrame,
    settings: Settings,
    places: DataFrame | None = None,
) -> StoredTable:
    """Transcribe each requested ``url`` in its ``language_code``. Missing files produce no row.

    Args:
        places: Optional precomputed ``locate_clips`` output covering at least these URLs.
    """
    recognizer = settings.required_recognizer()
    concurrency = settings.concurrency()

    def recognize_batch(audio: DataFrame, num_clips: int) -> DataFrame:
        return recognize(
            audio.filter("content IS NOT NULL"), recognizer, concurrency, num_clips
        )

    located_clips = requests.join(
        locate_clips(audio_files) if places is None else places, "url"
    )
    batch_size = concurrency.wave_size(requests.sparkSession)
    return process_in_batches(
        folder, audio_files, located_clips, batch_size, recognize_batch
    )


def recognize_contents(
    folder: Folder,
    audio_files: DataFrame,
    files: DataFrame,
    previous_results: DataFrame | None,
    settings: Settings,
) -> DataFrame:
    """Transcribe each distinct (``audio_sha256``, ``language_code``) pair in ``files`` once.

    Successful transcripts in ``previous_results``, an earlier output of this function, are reused.
    Failures are retried because they may have been transient.
    """
    requests = files.groupBy(*CONTENT_KEY).agg(expr("min(url) AS url"))
    reused_results = (
        []
        if previous_results is None
        else [previous_results.filter("error_code IS NULL")]
    )
    for transcripts in reused_results:
        requests = requests.join(transcripts, CONTENT_KEY, "left_anti")
    new_results = recognize_files(folder, audio_files, requests, settings).read(
        files.sparkSession
    )
    return union_all([new_results.drop("url"), *reused_results])


def with_file_metadata(clips: DataFrame, audio_files: DataFrame) -> DataFrame:
    """Add ``audio_bytes`` and ``audio_sha256`` of each clip's file, or an ``error_code``."""
    urls = clips.filter("url IS NOT NULL").select("url").distinct()
    return lookup_join(
        clips,
        with_content_columns(audio_files, urls, AUDIO_SIZE_EXPR, AUDIO_DIGEST_EXPR),
        ["url"],
    ).selectExpr(
        "*",
        """CASE
            WHEN url IS NULL THEN 'NO_URL'
            WHEN audio_bytes IS NULL THEN 'NOT_FOUND'
            END AS error_code""",
    )


def _location_columns(audio_files: DataFrame) -> tuple[Column, Column]:
    """Return the file path and row index columns. Non-file sources are treated as a single file."""
    try:
        metadata = audio_files.metadataColumn("_metadata")
    except AnalysisException:
        return lit(""), xxhash64("url")
    return metadata["file_path"], metadata["row_index"]
