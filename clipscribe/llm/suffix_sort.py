"""Hash-based suffix sorting for a few megabytes of excerpts.

Polynomial prefix hashes test substring equality in constant time, so a binary search finds the
longest common prefix (LCP) of two suffixes and the next byte determines their order. A merge sort
vectorizes the comparisons of each step. The result is verified against the raw bytes, and the sort
is retried with a different base after a hash collision.
"""

from collections.abc import Callable
from itertools import count

import numpy as np

from clipscribe.llm.arrays import (
    merge_spans,
    mix64,
    parent_indices_at,
    positions_in_runs,
    concat_ranges,
    run_start_mask,
    segment_sums,
)

# The largest prime whose square fits in 64 bits.
MODULUS = (1 << 32) - 5

_LEVEL_FACTORS = mix64(np.arange(1, 33)) | 1


def rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. The combined halves may overlap."""
    for level in range((width - 1).bit_length()):
        step = min(1 << level, width - (1 << level))
        values = combine(values[:-step], values[step:], level)
    return values


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a fast hash of each ``width``-byte window. Only the high bits are well distributed."""
    return rolling_reduce(
        data * _LEVEL_FACTORS[-1],
        width,
        lambda a, b, level: a * _LEVEL_FACTORS[level] + b,
    )


def find_earlier_matches(
    data: np.ndarray,
    offsets: np.ndarray,
    doc_ids: np.ndarray,
    width: int,
    modulus: int = MODULUS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return starts and lengths of substrings also found in an excerpt with a lower document id.

    Each match has at least ``width`` bytes, and every matching ``width``-byte window lies in one.
    """
    starts, bucket_positions = _branching_suffixes(data, offsets, width)
    excerpt_indices = parent_indices_at(starts, offsets)
    non_first_indices = np.flatnonzero(bucket_positions)
    for seed in count():
        suffixes = Suffixes(
            data, starts, offsets[excerpt_indices + 1] - starts, seed, modulus
        )
        order = merge_sort(bucket_positions, suffixes.precede)
        adjacent_pairs = order[non_first_indices - 1], order[non_first_indices]
        lcp = np.zeros(len(order) + 1, np.int64)
        lcp[non_first_indices] = suffixes.common_extensions(*adjacent_pairs)
        if suffixes.confirm(*adjacent_pairs, lcp[non_first_indices]):
            break
    suffix_doc_ids = doc_ids[excerpt_indices[order]]
    lengths = np.maximum(
        _lcp_with_lower_doc(suffix_doc_ids, lcp[:-1]),
        _lcp_with_lower_doc(suffix_doc_ids[::-1], lcp[:0:-1])[::-1],
    )
    return starts[order][lengths >= width], lengths[lengths >= width]


class Suffixes:
    """Suffixes of a byte buffer, defined by start and size. Methods take arrays of suffix indices."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        seed: int,
        modulus: int,
    ):
        self._data = data
        self._starts = starts
        self._sizes = sizes
        self._modulus = modulus
        base = int(np.random.default_rng(seed).integers(2, modulus))
        self._powers = np.ones(len(data), np.uint64)
        for num_computed in (1 << level for level in range(len(data).bit_length())):
            next_powers = self._powers[num_computed : 2 * num_computed]
            next_powers[:] = (
                self._powers[: len(next_powers)]
                * pow(base, num_computed, modulus)
                % modulus
            )
        self._prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._powers * data % modulus, out=self._prefixes[1:])

    def common_extensions(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP length of each suffix pair, based on hash comparisons."""
        low = np.zeros(len(a), np.int64)
        high = np.minimum(self._sizes[a], self._sizes[b])
        a, b = self._starts[a], self._starts[b]
        # Exact duplicates match to the end, so try the full length first.
        pending, size = np.arange(len(a)), high.copy()
        while len(pending):
            starts_a, starts_b = a[pending], b[pending]
            equal = self._hash(starts_a, size, starts_b) == self._hash(
                starts_b, size, starts_a
            )
            low[pending[equal]], high[pending[~equal]] = size[equal], size[~equal] - 1
            pending = pending[low[pending] < high[pending]]
            size = (low[pending] + high[pending] + 1) // 2
        return low

    def precede(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        lcp = self.common_extensions(a, b)
        return self._byte_at(a, lcp) < self._byte_at(b, lcp)

    def confirm(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> bool:
        """Check on the raw bytes that each pair shares ``lcp`` leading bytes and ``a <= b``."""
        if (self._byte_at(a, lcp) > self._byte_at(b, lcp)).any():
            return False
        # Matches with the same distance between suffixes overlap, so merge them and verify once.
        text = self._data.tobytes()
        stride = len(self._data) + 1
        match_keys = (self._starts[b] - self._starts[a]) * stride + self._starts[a]
        span_starts, span_ends = merge_spans(match_keys, match_keys + lcp)
        distances, starts = np.divmod(span_starts, stride)
        return all(
            text[start : start + size] == text[other_start : other_start + size]
            for start, other_start, size in zip(
                starts.data, (starts + distances).data, (span_ends - span_starts).data
            )
        )

    def _hash(
        self, start: np.ndarray, size: np.ndarray, other_start: np.ndarray
    ) -> np.ndarray:
        """Return the substring's hash, scaled to be comparable with the one at ``other_start``."""
        range_hash = (
            self._prefixes[start + size] - self._prefixes[start]
        ) % self._modulus
        return range_hash * self._powers[other_start] % self._modulus

    def _byte_at(self, suffixes: np.ndarray, index: np.ndarray) -> np.ndarray:
        byte_values = self._data.take(
            self._starts[suffixes] + index, mode="clip"
        ).astype(np.int16)
        return np.where(index < self._sizes[suffixes], byte_values, -1)


def merge_sort(
    bucket_positions: np.ndarray,
    less_than: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Stably argsort many contiguous buckets at once. ``bucket_positions`` restarts at 0 in each.

    Each merge inserts the items of the right half into the left half by binary search.
    """
    order = np.arange(len(bucket_positions))
    for half_size in (
        1 << level for level in range(int(bucket_positions.max(initial=0)).bit_length())
    ):
        right = np.flatnonzero(bucket_positions & half_size)
        offset_in_half = bucket_positions[right] & (half_size - 1)
        high = right - offset_in_half
        low = high - half_size
        pending = np.arange(len(right))
        while len(pending):
            middle = (low[pending] + high[pending]) // 2
            is_less = less_than(order[right[pending]], order[middle])
            high[pending[is_less]], low[pending[~is_less]] = (
                middle[is_less],
                middle[~is_less] + 1,
            )
            pending = pending[low[pending] < high[pending]]
        num_deleted_before = np.arange(len(right)) - offset_in_half
        order = np.insert(
            np.delete(order, right), low - num_deleted_before, order[right]
        )
    return order


def _branching_suffixes(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find suffixes that may start a duplicate, bucketed by the hash of their first ``width`` bytes.

    A bucket is skipped if all its suffixes are preceded by the same byte, because the suffixes
    starting one byte earlier already cover its matches.
    """
    starts = concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))
    offset_bits = len(data).bit_length()
    keys = np.sort(
        (
            window_hashes(data, width).view(np.int64)[starts]
            >> offset_bits
            << offset_bits
        )
        | starts
    )
    starts = keys & ((1 << offset_bits) - 1)
    is_bucket_start = run_start_mask(keys >> offset_bits)
    previous_bytes = np.append(-1, data).astype(np.int16)
    previous_bytes[offsets] = -1
    previous_bytes = previous_bytes[starts]
    bucket_offsets = np.append(np.flatnonzero(is_bucket_start), len(starts))
    is_branching = ~is_bucket_start & (
        run_start_mask(previous_bytes) | (previous_bytes < 0)
    )
    is_candidate = np.repeat(
        segment_sums(is_branching, bucket_offsets) > 0, np.diff(bucket_offsets)
    )
    return starts[is_candidate], positions_in_runs(is_bucket_start[is_candidate])


def _lcp_with_lower_doc(doc_ids: np.ndarray, adjacent_lcp: np.ndarray) -> np.ndarray:
    """Return each sorted suffix's LCP with the nearest preceding suffix of a lower document id."""
    lcp = adjacent_lcp.copy()
    nearest = np.arange(len(doc_ids)) - 1
    pending = np.flatnonzero(lcp)
    while len(pending := pending[doc_ids[nearest[pending]] >= doc_ids[pending]]):
        skipped = nearest[pending]
        lcp[pending] = np.minimum(lcp[pending], lcp[skipped])
        nearest[pending] = nearest[skipped]
        pending = pending[lcp[pending] > 0]
    return lcp
