"""Vectorized hashing of words and word shingles for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clipscribe.llm.arrays import (
    GOLDEN_RATIO_64,
    get_bytes_and_offsets,
    is_space,
    mix64,
    sizes_to_offsets,
    parent_indices,
    positions_in_runs,
    concat_ranges,
    run_start_mask,
)

_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


class HashedWords(NamedTuple):
    """The 32-bit hash and byte length of each word, with per-text offsets."""

    hashes: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray


def words_of(texts: pa.Array) -> HashedWords:
    """Lowercase the texts, split them on ASCII whitespace and hash each word."""
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    in_word = ~is_space(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(in_word[:-1] & in_word[1:])
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:]) + 1

    prefix_hashes = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        np.cumprod(np.broadcast_to(GOLDEN_RATIO_64, len(data))) * data,
        out=prefix_hashes[1:],
    )
    inverse_powers = np.cumprod(np.broadcast_to(_GOLDEN_RATIO_INVERSE, len(data)))[
        starts
    ]
    sizes = ends - starts
    hashes = mix64(
        (prefix_hashes[ends] - prefix_hashes[starts]) * inverse_powers + mix64(sizes)
    )
    return HashedWords(
        hashes.astype(np.uint32), sizes, np.searchsorted(starts, offsets)
    )


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a 64-bit hash of each ``size``-word shingle. Shorter texts yield one shingle."""
    counts = np.diff(offsets)
    padded_offsets = sizes_to_offsets(np.maximum(counts, size))
    padded = np.zeros(padded_offsets[-1] + size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], counts)] = word_hashes
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(size):
        hashes = hashes * GOLDEN_RATIO_64 + padded[shift : shift + len(hashes)]
    counts = np.diff(padded_offsets) - size + 1
    return mix64(hashes[concat_ranges(padded_offsets[:-1], counts)]), sizes_to_offsets(
        counts
    )


def occurrence_numbers(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each value within the same text."""
    keys = values + mix64(parent_indices(offsets))
    order = np.argsort(keys)
    is_first = run_start_mask(keys[order])
    # Only the few duplicate values need the slower stable sort.
    duplicate_indices = np.sort(order[~(is_first & np.roll(is_first, -1))])
    duplicate_indices = duplicate_indices[
        np.argsort(keys[duplicate_indices], kind="stable")
    ]
    prior_counts = np.zeros(len(values), np.uint64)
    prior_counts[duplicate_indices] = positions_in_runs(
        run_start_mask(keys[duplicate_indices])
    )
    return prior_counts
