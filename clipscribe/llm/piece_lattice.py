"""Segment words into vocabulary pieces using a lattice built from a suffix array.

The words are concatenated and their suffixes sorted. Two binary searches per piece find the range
of suffixes that start with it, and each occurrence becomes an edge from its start to its end.
Relaxing the edges in position order (Viterbi) gives the best path through every word.
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from clipscribe.llm.arrays import sizes_to_offsets, concat_ranges, run_start_mask

# A unigram model scores an unknown character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 1 << 18


@dataclass(frozen=True)
class Vocabulary:
    """The pieces that can be matched in a text, with their token IDs and scores.

    Attributes:
        by_merges: Whether the scores are BPE merge priorities rather than log probabilities. If so,
            the best path is the unique one in which every adjacent pair of pieces is itself a valid
            BPE tokenization. This is equivalent to running BPE on the whole word (Berglund and van
            der Merwe, 2023).
        byte_ids: Byte-fallback token IDs for unknown characters. If omitted, each run of unknown
            characters is encoded as a single ``unknown_id``.
    """

    pieces: list[str]
    ids: list[int]
    scores: list[float]
    by_merges: bool
    unknown_id: int
    byte_ids: list[int] | None = None


class Lattice:
    """Word encoder for one vocabulary. Pieces are identified by their index in the vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._unknown = len(vocabulary.pieces)
        self._lengths = np.array([*map(len, vocabulary.pieces), 1])
        self._depth = int(self._lengths.max())
        self._lowest, self._highest = (
            self._padded_pieces(pad_value) for pad_value in (0, 0xFFFFFFFF)
        )
        self._score_of = dict(zip(vocabulary.pieces, vocabulary.scores))
        self._scores = [*vocabulary.scores, min(vocabulary.scores) - _UNKNOWN_PENALTY]
        weight_fn = self._merge_weight if vocabulary.by_merges else self._unigram_weight
        self._weight = lru_cache(_PAIR_CACHE_SIZE)(weight_fn)

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs of each word's best path. Ties go to the longer final piece."""
        words = words.to_pylist()
        # Each word ends with a separator that appears in no piece and sorts before any character.
        text = " ".join([*words, ""])
        offsets = sizes_to_offsets([len(word) + 1 for word in words])
        symbols = _text_to_symbols(text)
        symbols[offsets[1:] - 1] = 0
        backpointers = self._relax(self._edges(symbols), offsets)
        paths = (
            self._path(text, backpointers, start, end - 1)
            for start, end in zip(offsets.data, offsets[1:].data)
        )
        return pa.array(paths, pa.list_(pa.int32()))

    def _edges(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each edge's start and piece, sorted by start. Unknown characters get edges too."""
        suffix_array = _build_suffix_array(symbols, self._depth)
        padded = np.append(symbols, np.zeros(self._depth, np.uint32)).astype(">u4")
        suffixes = np.ndarray(len(symbols), self._lowest.dtype, padded, strides=(4,))
        sorted_suffixes = suffixes[suffix_array]
        first_match = np.searchsorted(sorted_suffixes, self._lowest, "left")
        counts = np.searchsorted(sorted_suffixes, self._highest, "right") - first_match
        starts = suffix_array[concat_ranges(first_match, counts)]
        pieces = np.arange(len(counts)).repeat(counts)

        is_unknown = symbols > 0
        is_unknown[starts[self._lengths[pieces] == 1]] = False
        num_pieces = self._unknown + 1
        unknown_starts = np.flatnonzero(is_unknown)
        edges = np.append(
            starts * num_pieces + pieces, unknown_starts * num_pieces + self._unknown
        )
        return np.divmod(np.sort(edges), num_pieces)

    def _relax(
        self, edges: tuple[np.ndarray, np.ndarray], offsets: np.ndarray
    ) -> list[int]:
        """Return each position's backpointer: the last piece on the best path within its word."""
        starts, pieces = edges
        ends = starts + self._lengths[pieces]
        best_scores = np.full(offsets[-1], -math.inf)
        best_scores[offsets[:-1]] = 0
        best_scores, backpointers, weight_fn = (
            best_scores.tolist(),
            [self._unknown] * len(best_scores),
            self._weight,
        )
        for start, end, piece in zip(starts.data, ends.data, pieces.data):
            # Weights are never positive, so an edge can only help if its start outscores its end.
            if best_scores[start] > best_scores[end]:
                if (
                    score := best_scores[start] + weight_fn(backpointers[start], piece)
                ) > best_scores[end]:
                    best_scores[end], backpointers[end] = score, piece
        return backpointers

    def _path(
        self, text: str, backpointers: list[int], start: int, end: int
    ) -> list[int]:
        vocabulary, reversed_ids = self._vocabulary, []
        while end > start:
            if (piece := backpointers[end]) != self._unknown:
                reversed_ids.append(vocabulary.ids[piece])
                end -= len(vocabulary.pieces[piece])
                continue
            end -= 1
            if vocabulary.byte_ids:
                reversed_ids.extend(
                    vocabulary.byte_ids[byte] for byte in reversed(text[end].encode())
                )
            elif reversed_ids[-1:] != [vocabulary.unknown_id]:
                reversed_ids.append(vocabulary.unknown_id)
        return reversed_ids[::-1]

    def _unigram_weight(self, prev_piece: int, piece: int) -> float:
        return self._scores[piece]

    def _merge_weight(self, prev_piece: int, piece: int) -> float:
        """Return 0 if running BPE on the concatenated pieces reproduces them, otherwise -inf."""
        if piece == self._unknown:
            return 0.0
        expected = [
            self._vocabulary.pieces[i]
            for i in (prev_piece, piece)
            if i != self._unknown
        ]
        tokens = list("".join(expected))
        get_score = self._score_of.get
        scores = [get_score(a + b, -math.inf) for a, b in zip(tokens, tokens[1:])]
        while scores and (best_score := max(scores)) > -math.inf:
            idx = scores.index(best_score)
            tokens[idx] += tokens.pop(idx + 1)
            del scores[idx]
            if idx:
                scores[idx - 1] = get_score(tokens[idx - 1] + tokens[idx], -math.inf)
            if idx < len(scores):
                scores[idx] = get_score(tokens[idx] + tokens[idx + 1], -math.inf)
        return 0.0 if tokens == expected else -math.inf

    def _padded_pieces(self, pad_value: int) -> np.ndarray:
        """Return the pieces as fixed-width byte strings that sort in code point order."""
        table = np.full((self._unknown, self._depth), pad_value, ">u4")
        char_mask = np.arange(self._depth) < self._lengths[:-1, None]
        table[char_mask] = _text_to_symbols("".join(self._vocabulary.pieces))
        return table.view(f"S{4 * self._depth}").ravel()


def _build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array sorted by the first ``depth`` symbols, the maximum piece length.

    Each pass packs as many ranks as fit into one integer key, multiplying the sorted prefix length.
    """
    ranks = np.cumsum(np.bincount(symbols) > 0)[symbols]
    prefix_length = 1
    while True:
        rank_bits = int(ranks.max()).bit_length()
        keys = np.zeros(len(ranks), np.int64)
        for offset in (offsets := range(0, depth, prefix_length)[: 63 // rank_bits]):
            keys <<= rank_bits
            keys[: len(ranks[offset:])] |= ranks[offset:]
        order = np.argsort(keys)
        prefix_length = prefix_length * len(offsets)
        if prefix_length >= depth:
            return order
        ranks[order] = np.cumsum(run_start_mask(keys[order]))


def _text_to_symbols(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4") + 1
