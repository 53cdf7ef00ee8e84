"""Pack document pieces into training sequences with best-two-fit bin packing.

Pieces of equal length are interchangeable, so packing is planned for the whole corpus from a length
histogram, whose size is bounded by the capacity rather than the number of pieces. Each piece is
then assigned a slot based on its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from clipscribe.errors import SetupError
from clipscribe.sources.scratch import pin

# Target rows per salt group, and minimum number of groups, for ranking pieces of the same length.
_GROUP_ROWS, _MIN_GROUPS = 20_000, 1024

_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "per_bin",
    "first_sequence",
    "first_offset",
]


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within it, without gaps.

    ``pieces`` must have a ``length`` from 1 to ``capacity``, as produced by
    ``tokenize_into_pieces``. Every row gets its own slot, including duplicates. The result does not
    depend on how the input is partitioned.
    """
    pieces = pieces.drop("sequence_id", "offset")
    hashed_pieces = pin(
        pieces.select(struct("*").alias("piece"), "length", xxhash64("*").alias("lot"))
    )
    histogram = dict(
        hashed_pieces.groupBy("length").count().limit(capacity + 1).collect()
    )
    if not all(length and 0 < length <= capacity for length in histogram):
        raise SetupError(f"every piece needs a length from 1 to {capacity}")

    num_groups = max(_MIN_GROUPS, max(histogram.values(), default=0) // _GROUP_ROWS)
    slots = hashed_pieces.sparkSession.createDataFrame(
        _build_slots(histogram, capacity)
    )
    return (
        _with_rank(hashed_pieces, num_groups)
        .join(broadcast(slots), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV per_bin AS sequence_id",
            "first_offset + (rank - first_rank) % per_bin * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with ``token_ids`` and per-piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.token_ids, X'', (head, ids) -> concat(head, ids)) AS token_ids",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
    )


def best_two_fit(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (piece counts by length) and the number of bins that use it.

    Each bin is filled greedily with the longest piece that fits. Its shortest piece is then swapped
    for the best-fitting pair of unpacked pieces, if that wastes less space. A pattern is reused
    until one of its lengths has too few pieces left, so the pattern count depends on the capacity.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    while remaining.any():
        available, pattern, free_space = remaining.copy(), Counter(), capacity
        while len(candidate_lengths := np.flatnonzero(available[: free_space + 1])):
            length = int(candidate_lengths[-1])
            pattern[length] = min(int(available[length]), free_space // length)
            available[length] -= pattern[length]
            free_space -= length * pattern[length]
        shortest = min(pattern)
        if (
            pattern.total() > 1
            and sum(pair := _best_pair(available, free_space + shortest)) > shortest
        ):
            pattern = pattern - Counter([shortest]) + Counter(pair)
        num_bins = min(
            int(remaining[length]) // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= num_bins * count
        yield pattern, num_bins


def _best_pair(available: np.ndarray, free_space: int) -> tuple[int, ...]:
    """Return the two lengths that best fill ``free_space``, or an empty tuple if no pair fits.

    Ties go to the most balanced pair, which saves short pieces for filling later gaps.
    """
    lengths = np.flatnonzero(available[:free_space])
    shorter = lengths[2 * lengths <= free_space]
    longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
    totals = np.where(
        (longer > shorter) | (available[shorter] > 1), shorter + longer, 0
    )
    if not totals.any():
        return ()
    best_idx = np.flatnonzero(totals == totals.max())[-1]
    return int(longer[best_idx]), int(shorter[best_idx])


def _build_slots(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a lookup table of the rank range assigned to each packing pattern and piece length."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for pattern, num_bins in best_two_fit(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            end_rank = next_rank[length] + num_bins * count
            slots.append(
                (length, next_rank[length], end_rank, count, sequence_id, offset)
            )
            next_rank[length] = end_rank
            offset += length * count
        sequence_id += num_bins
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(list(columns), _SLOT_COLUMNS)


def _with_rank(df: DataFrame, num_groups: int) -> DataFrame:
    """Add a zero-based ``rank`` per length, salting the window to avoid skew on common lengths."""
    df = df.withColumn("group", pmod("lot", lit(num_groups)))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("group"))
    group_offsets = (
        df.groupBy("length", "group")
        .count()
        .withColumn("before", running_total - col("count"))
    )
    local_rank = (
        row_number().over(Window.partitionBy("length", "group").orderBy("lot")) - 1
    )
    return df.join(group_offsets, ["length", "group"]).withColumn(
        "rank", col("before") + local_rank
    )
