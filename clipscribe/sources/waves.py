"""Run expensive transformations in bounded waves, persisting each wave before the next starts."""

import math
from collections.abc import Callable
from dataclasses import replace
from functools import partial
from itertools import accumulate, chain

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit

from clipscribe.sources.files import Folder
from clipscribe.sources.output import write_once
from clipscribe.sources.tables import StoredTable

_WAVE_PREFIX = "wave-"


def process_in_waves(
    folder: Folder,
    df: DataFrame,
    order: list[str],
    size: int,
    transform: Callable[[DataFrame], DataFrame],
) -> StoredTable:
    """Apply ``transform`` in waves of at most ``size`` rows and return the results as one table.

    Each wave is a contiguous range of rows sorted by ``order``. A rerun on the same folder reuses
    the first run's input and wave boundaries, and resumes from the first unsaved wave.
    """
    return process_in_waves_with_counts(
        folder, df, order, size, lambda wave_df, _: transform(wave_df)
    )


def process_in_waves_with_counts(
    folder: Folder,
    df: DataFrame,
    order: list[str],
    size: int,
    transform: Callable[[DataFrame, int], DataFrame],
) -> StoredTable:
    """Like ``process_in_waves``, but also pass each wave's row count to ``transform``."""
    spark = df.sparkSession
    df = write_once(folder, "plan", df).read(spark)
    size, row_count = folder.write_json_once("size.json", size), df.count()
    if row_count <= size:
        return write_once(folder, f"{_WAVE_PREFIX}0", partial(transform, df, row_count))

    # Each wave scans whole files, so file size must not grow with the number of waves.
    num_partitions = max(
        math.ceil(row_count / size), spark.sparkContext.defaultParallelism
    )
    sorted_df = df.repartitionByRange(num_partitions, *order).sortWithinPartitions(
        *order
    )
    df = write_once(folder, "ordered", sorted_df).read(spark)
    rows_per_file = dict(sorted(df.groupBy("_metadata.file_name").count().collect()))

    def process_wave(start: int) -> DataFrame:
        return transform(
            _slice_rows(df, rows_per_file, start, start + size),
            min(size, row_count - start),
        )

    wave_offsets = enumerate(range(0, row_count, size))
    return _combine_waves(
        [
            write_once(folder, f"{_WAVE_PREFIX}{i}", partial(process_wave, offset))
            for i, offset in wave_offsets
        ]
    )


def load_saved_waves(folder: Folder) -> StoredTable | None:
    """Return the results ``process_in_waves`` has saved in a folder so far, or ``None``."""
    names = [name for name in folder.json_names(".") if name.startswith(_WAVE_PREFIX)]
    waves = [StoredTable(**folder.read_json(f"{name}.json")) for name in names]
    return _combine_waves(waves) if waves else None


def _slice_rows(
    df: DataFrame, rows_per_file: dict[str, int], start: int, end: int
) -> DataFrame:
    """Return rows with a global index in ``[start, end)``, pruning files outside that range."""
    offsets = zip(rows_per_file, accumulate(rows_per_file.values(), initial=0))
    offsets = {
        name: offset
        for name, offset in offsets
        if offset < end and offset + rows_per_file[name] > start
    }
    file_name = col("_metadata.file_name")
    global_index = create_map(*map(lit, chain(*offsets.items())))[file_name] + col(
        "_metadata.row_index"
    )
    return df.filter(file_name.isin(*offsets) & global_index.between(start, end - 1))


def _combine_waves(waves: list[StoredTable]) -> StoredTable:
    return replace(waves[0], paths=[path for wave in waves for path in wave.paths])
