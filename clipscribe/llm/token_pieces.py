"""Tokenize documents and split the token ids into pieces that each fit one training sequence."""

import json
import os
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from clipscribe.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    is_space,
    to_list_array,
    sizes_to_offsets,
    parent_indices,
)
from clipscribe.llm.frames import Kernel, with_kernel_columns
from clipscribe.llm.word_cache import WordCache

_PIECES_SCHEMA = (
    "pieces array<struct<piece int, start long, length long, token_ids binary>>"
)
_WORDS_PER_CALL = 128


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_length: int
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split it only if it exceeds ``max_length``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and
    ``token_ids`` (little-endian uint32). All pieces except a row's first are full. Null or empty
    text yields only the EOS id. Rows with a null or duplicate ``doc_id`` are processed normally.

    Args:
        tokenizer_path: A ``tokenizers`` JSON file, loaded on the driver and broadcast to executors.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(tokenizer.to_str())
    find_boundaries, encode = None, _encode
    if _is_plain_byte_level(config):
        find_boundaries, encode = _word_starts, partial(
            _encode_words, _token_sizes(config)
        )
    # Each tokenizer leaves a cache in every thread that used it, so share one instance per worker.
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def make_kernel() -> Kernel:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if find_boundaries and hasattr(
            model := broadcast_tokenizer.value.model, "_resize_cache"
        ):
            # WordCache handles caching. Disable the model's cache, which would persist across jobs.
            model._resize_cache(0)
        cache = WordCache(find_boundaries, partial(encode, broadcast_tokenizer.value))
        return lambda texts: {
            "pieces": _split_token_ids(*cache.encode(texts), eos_id, max_length)
        }

    tokenized = with_kernel_columns(
        docs.select("doc_id", "text"), _PIECES_SCHEMA, make_kernel, slice_bytes=4 << 20
    )
    return tokenized.select("doc_id", inline("pieces"))


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether this is a plain byte-level BPE tokenizer, for which ``_word_starts`` is exact."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and model["type"] == "BPE"
        and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \t\n\v\f\r.,")
            for token in config["added_tokens"]
        )
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Mark positions where the byte-level pre-tokenizer always splits, regardless of context."""
    is_non_space = (data > ord(" ")) & (data <= ord("~"))
    # No character with one of these UTF-8 lead bytes is whitespace.
    is_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_non_space[2:] |= (data[:-2] >= 0xE4) & (data[:-2] <= 0xEF)
    is_lowercase = (data >= ord("a")) & (data <= ord("z"))
    is_boundary = is_non_space[:-1] & is_space(data[1:])
    is_boundary |= is_lowercase[:-1] & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    return is_boundary


def _token_sizes(config: dict) -> np.ndarray:
    """Return the byte length of each token by id. Byte-level tokens use one character per byte."""
    sizes = {id_: len(token) for token, id_ in config["model"]["vocab"].items()}
    sizes |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.array([sizes.get(id_, 0) for id_ in range(max(sizes) + 1)], np.int32)


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def _encode_words(
    token_sizes: np.ndarray, tokenizer: Tokenizer, words: pa.Array
) -> pa.ListArray:
    """Like ``_encode``, but concatenate words the tokenizer would split anyway into one input."""
    data, offsets = get_bytes_and_offsets(words)
    must_split = ~np.pad(_word_starts(data), 1)[offsets]
    must_split[::_WORDS_PER_CALL] = True
    ids = _encode(
        tokenizer, to_binary_array(data, offsets[must_split]).cast(pa.string())
    ).values
    return to_list_array(
        ids, np.searchsorted(sizes_to_offsets(token_sizes[ids.to_numpy()]), offsets)
    )


def _split_token_ids(
    ids: np.ndarray, offsets: np.ndarray, eos_id: int, max_length: int
) -> pa.ListArray:
    ids = np.insert(ids, offsets[1:], eos_id).astype("<u4")
    token_counts = np.diff(offsets) + 1
    piece_offsets = sizes_to_offsets(-(-token_counts // max_length))
    doc_indices = parent_indices(piece_offsets)
    piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
    ends = (token_counts[doc_indices] - 1) % max_length + 1 + piece_indices * max_length
    lengths = np.minimum(ends, max_length)
    pieces = pa.StructArray.from_arrays(
        [
            piece_indices.astype(np.int32),
            ends - lengths,
            lengths,
            to_binary_array(ids, sizes_to_offsets(lengths)),
        ],
        ["piece", "start", "length", "token_ids"],
    )
    return to_list_array(pieces, piece_offsets)
