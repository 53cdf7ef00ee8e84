"""List, read and write audio files directly from Spark tasks.

Spark's ``binaryFile`` source is avoided because it skips empty files and names that start with a
dot or an underscore, and holds the entire file listing on the driver.
"""

import os
from collections.abc import Iterator
from functools import cache, partial
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from clipscribe.errors import SetupError
from clipscribe.operators.joins import union_all
from clipscribe.sources.files import Folder
from clipscribe.sources.scratch import materialize_and_count
from clipscribe.sources.tables import Snapshot

# Output subfolder of the run that wrote the audio files, and the table that indexes them.
INDEX_FOLDER, INDEX_TABLE = "_index", "files"

_INDEX_SCHEMA = "file_name STRING, url STRING, audio_bytes BIGINT"
_LISTING_SCHEMA = "file_name STRING, is_file BOOLEAN"
_MAX_BATCH_BYTES = 32 << 20
_LISTING_BATCH_SIZE = 10_000

Batches = Iterator[pa.RecordBatch]


def write_audio_files(audio: DataFrame, path: str) -> DataFrame:
    """Lazily write each ``content`` to a file; return ``file_name``, ``url`` and ``audio_bytes``.

    Files are written when the rows are evaluated and are named by the hash of their ``url``. This
    prevents path traversal and name collisions from manifests, and makes task retries idempotent.
    """
    audio_files = audio.selectExpr(
        "concat(left(sha2(url, 256), 2), '/', sha2(url, 256), '.wav') AS file_name",
        "url",
        "bigint(length(content)) AS audio_bytes",
        "content",
    )
    folder = Folder(audio.sparkSession, path)
    return audio_files.mapInArrow(partial(_write_files, folder.uri), _INDEX_SCHEMA)


def read_audio_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index of ``file_name``, ``url`` and ``audio_bytes``; empty if there is no index."""
    index = Snapshot.newest(spark, Folder(spark, path) / INDEX_FOLDER)
    if index.has_stored(INDEX_TABLE):
        return index.read(INDEX_TABLE)
    return spark.read.schema(_INDEX_SCHEMA).parquet()


def list_audio_folder(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the relative ``file_name`` of every file in the folder.

    The folders at each level are distributed across tasks. Local or mounted folders are listed in
    batches; on object stores, Arrow loads each folder's full listing at once.
    """
    folder = Folder(spark, path)
    if not folder.exists(""):
        raise SetupError(f"there is no folder {folder.uri}")
    level = spark.range(1, numPartitions=1).selectExpr(
        "'' AS file_name", "false AS is_file"
    )
    levels, folder_count = [], 1
    while folder_count:
        num_partitions = min(folder_count, spark.sparkContext.defaultParallelism)
        entries = (
            level.filter("NOT is_file")
            .repartition(num_partitions, "file_name")
            .mapInArrow(partial(_list_folders, folder.uri), _LISTING_SCHEMA)
            .filter(f"file_name != '{INDEX_FOLDER}'")
        )
        level, folder_count = materialize_and_count(entries, "NOT is_file")
        levels.append(level)
    return union_all(levels).filter("is_file").select("file_name")


def read_audio_files(file_names: DataFrame, path: str) -> DataFrame:
    """Read the ``content`` of each ``file_name`` from the folder."""
    read_batches = partial(_read_files, Folder(file_names.sparkSession, path).uri)
    return file_names.mapInArrow(read_batches, "file_name STRING, content BINARY")


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style folder URI to an Arrow file system and path."""
    return FileSystem.from_uri(uri.removeprefix("file:").replace("s3a://", "s3://", 1))


def _write_files(uri: str, batches: Batches) -> Batches:
    fs, root = resolve_filesystem(uri)
    ensure_dir = cache(fs.create_dir)
    for batch in batches:
        for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
            ensure_dir(f"{root}/{name.partition('/')[0]}")
            with fs.open_output_stream(f"{root}/{name}") as file:
                file.write(content.as_py())
        yield batch.drop_columns("content")


def _list_folders(uri: str, batches: Batches) -> Batches:
    fs, root = resolve_filesystem(uri)
    entries = (
        {"file_name": f"{folder}/{name}".lstrip("/"), "is_file": is_file}
        for batch in batches
        for folder in batch["file_name"].to_pylist()
        for name, is_file in _list_entries(fs, f"{root}/{folder}")
    )
    while chunk := list(islice(entries, _LISTING_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(chunk)


def _list_entries(fs: FileSystem, folder: str) -> Iterator[tuple[str, bool]]:
    if isinstance(fs, LocalFileSystem):
        with os.scandir(folder) as entries:
            yield from (
                (e.name, e.is_file()) for e in entries if e.is_file() or e.is_dir()
            )
    else:
        yield from (
            (e.base_name, e.is_file) for e in fs.get_file_info(FileSelector(folder))
        )


def _read_files(uri: str, batches: Batches) -> Batches:
    fs, root = resolve_filesystem(uri)
    rows, batch_bytes = [], 0
    for name in (name for batch in batches for name in batch["file_name"].to_pylist()):
        with fs.open_input_stream(f"{root}/{name}", compression=None) as file:
            rows.append({"file_name": name, "content": file.read()})
        batch_bytes += len(name) + len(rows[-1]["content"])
        if batch_bytes >= _MAX_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)
