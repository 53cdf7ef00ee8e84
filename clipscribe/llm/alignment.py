"""Bounded edit distance checks using banded sequence alignment."""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# A band for this many edits is enough for near-duplicates; it is widened for other pairs.
_INITIAL_BAND_WIDTH = 256
_MAX_CELLS_PER_BATCH = 1 << 22


def within_edits(a: np.ndarray, b: np.ndarray, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between ``a`` and ``b`` is at most ``max_edits``."""
    shorter, longer = sorted((a, b), key=len)
    edit_limit = min(_INITIAL_BAND_WIDTH, max_edits)
    while not _is_within_edit_distance(longer, shorter, edit_limit):
        if edit_limit == max_edits:
            return False
        edit_limit = min(8 * edit_limit, max_edits)
    return True


def _is_within_edit_distance(
    longer: np.ndarray, shorter: np.ndarray, max_edits: int
) -> bool:
    """Run Hyyrö's bit-parallel edit distance (2003), with one bit per diagonal of the band.

    The bit vectors ``vp`` and ``vn`` mark vertical deltas of +1 and -1 in a column, ``hp`` marks
    horizontal deltas of +1, and ``d0`` marks diagonal deltas of 0. The distance is tracked along
    the diagonal that ends in the last cell. It never decreases, which allows an early exit.
    """
    distance = len(longer) - len(shorter)
    if distance > max_edits:
        return False
    margin = (max_edits - distance) // 2
    width = distance + 2 * margin + 1
    band_mask = (1 << width) - 1
    last_diagonal = 1 << (distance + margin)
    vp, vn = band_mask >> margin << margin, 0
    for match_mask in _iter_match_masks(longer, shorter, margin, width):
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
        if not d0 & last_diagonal:
            distance += 1
            if distance > max_edits:
                return False
        hp = vn | (band_mask ^ (d0 | vp))
        d0_shifted = d0 >> 1
        vp = (d0 & vp) | (band_mask ^ (d0_shifted | hp))
        vn = d0_shifted & hp
    return True


def _iter_match_masks(
    longer: np.ndarray, shorter: np.ndarray, margin: int, width: int
) -> Iterator[int]:
    """Yield one bitmask per item of ``shorter``, marking its in-band matches in ``longer``."""
    padded = np.zeros(len(shorter) + width, longer.dtype)
    is_valid = np.zeros(len(padded), bool)
    padded[margin : margin + len(longer)], is_valid[margin : margin + len(longer)] = (
        longer,
        True,
    )
    bands, is_valid = (
        sliding_window_view(items, width)[:-1] for items in (padded, is_valid)
    )
    batch_size = max(1, _MAX_CELLS_PER_BATCH // width)
    mask_bytes = (width + 7) // 8
    for batch_start in range(0, len(shorter), batch_size):
        batch = slice(batch_start, batch_start + batch_size)
        matches = (bands[batch] == shorter[batch, None]) & is_valid[batch]
        packed = np.packbits(matches, axis=1, bitorder="little").tobytes()
        for start in range(0, len(packed), mask_bytes):
            yield int.from_bytes(packed[start : start + mask_bytes], "little")
