"""Cache token ids so each distinct word is tokenized once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clipscribe.llm.arrays import to_binary_array, get_bytes_and_offsets, iter_slices

_NEW_BYTES_PER_BATCH = 1 << 18


class WordCache:
    """Encodes texts word by word, for tokenizers whose tokens never cross known boundaries.

    Args:
        find_boundaries: Returns a mask of possible word starts, covering every byte but the first.
            If None, each text is treated as a single word.
        encode_words: Returns the token ids of each word in a string array.
        max_bytes: The cache is cleared once its words and token ids exceed this size.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray] | None,
        encode_words: Callable[[pa.Array], pa.ListArray],
        max_bytes: int = 32 << 20,
    ):
        self._find_cuts = find_boundaries
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and their per-text offsets."""
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._find_cuts:
            is_boundary[1:-1] = self._find_cuts(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        cache_indices = self._learn(words.dictionary.cast(pa.string()))
        ids = self._ids.take(cache_indices[words.indices.to_numpy()])
        token_offsets = ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        return ids.values.to_numpy(), token_offsets.astype(np.int64)

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and adding any cache misses."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        missing = np.flatnonzero(cache_indices < 0)
        cache_indices[missing] = len(self._words) + np.arange(len(missing))
        new_words = words.take(missing)
        encoded = map(self._encode_words, iter_slices(new_words, _NEW_BYTES_PER_BATCH))
        self._ids = pa.concat_arrays([self._ids, *encoded])
        self._words = pa.concat_arrays([self._words, new_words])
        return cache_indices

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
