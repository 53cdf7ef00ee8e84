"""Encode and decode documents with a SentencePiece model, without a shuffle.

The ``sentencepiece`` package is only used to load the model and normalize text. Segmentation is
done by ``piece_lattice``.
"""

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce
from sentencepiece import SentencePieceProcessor

from clipscribe.llm.arrays import to_list_array
from clipscribe.llm.frames import Kernel, with_kernel_columns
from clipscribe.llm.piece_lattice import Lattice, Vocabulary
from clipscribe.llm.word_cache import WordCache

# SentencePiece's whitespace marker and its placeholder for unknown pieces.
_SPACE, _UNKNOWN = "▁", " ⁇ "


def encode_pieces(docs: DataFrame, model_path: str, verify: bool = False) -> DataFrame:
    """Add ``token_ids``, without BOS or EOS tokens. Null or empty text produces no tokens.

    Rows are encoded independently, regardless of their IDs. For models with user-defined pieces,
    segmentation may differ from the ``sentencepiece`` package, which matches those pieces first.

    Args:
        verify: Also add ``is_lossless``, which is true if decoding reproduces the original text. It
            is false if normalization changes the text or the text contains the whitespace marker.
    """
    broadcast_model = _broadcast_model(docs, model_path)

    def make_kernel() -> Kernel:
        processor = SentencePieceProcessor(model_proto=broadcast_model.value)
        vocabulary = _vocabulary(processor)
        decoder = _Decoder(processor)
        cache = WordCache(
            _make_boundary_finder(vocabulary.pieces), Lattice(vocabulary).encode
        )

        def encode(texts: pa.Array) -> dict[str, pa.Array]:
            normalized = pa.array(
                map(processor.normalize, texts.to_pylist()), pa.string()
            )
            columns = {"token_ids": to_list_array(*cache.encode(normalized))}
            if verify:
                columns["is_lossless"] = pc.equal(decoder(columns["token_ids"]), texts)
            return columns

        return encode

    output_schema = "token_ids array<int>" + (", is_lossless boolean" if verify else "")
    return with_kernel_columns(docs, output_schema, make_kernel, slice_bytes=4 << 20)


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column. A null array decodes to an empty string.

    Control tokens are skipped, null and unknown IDs decode to the unknown-piece placeholder, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """
    broadcast_model = _broadcast_model(df, model_path)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            _Decoder(SentencePieceProcessor(model_proto=broadcast_model.value)), batches
        )

    return df.withColumn("text", decode(coalesce("token_ids", array())))


class _Decoder:
    """Decodes arrays of token IDs to text with a vectorized ID-to-bytes lookup."""

    def __init__(self, processor: SentencePieceProcessor):
        token_bytes = [
            self._spell(processor, token_id) for token_id in range(len(processor))
        ]
        self._spellings = pa.array(token_bytes, pa.binary())
        self._unknown_id = processor.unk_id()
        self._prefix = b" " if processor.normalize("a").startswith(_SPACE) else b""

    def __call__(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown_id)
        offsets = token_ids.offsets.to_numpy()
        text_bytes = pc.binary_join(
            to_list_array(self._spellings.take(ids), offsets - offsets[0]), b""
        )
        texts = (text.removeprefix(self._prefix) for text in text_bytes.to_pylist())
        return pa.array((text.decode(errors="replace") for text in texts), pa.string())

    @staticmethod
    def _spell(processor: SentencePieceProcessor, token_id: int) -> bytes:
        if processor.is_control(token_id):
            return b""
        if processor.is_byte(token_id):
            return bytes([int(processor.id_to_piece(token_id).strip("<>"), 16)])
        piece = (
            _UNKNOWN
            if processor.is_unknown(token_id)
            else processor.id_to_piece(token_id)
        )
        return piece.replace(_SPACE, " ").encode()


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())


def _vocabulary(processor: SentencePieceProcessor) -> Vocabulary:
    special_token_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_byte,
        processor.is_unused,
    )
    ids = [
        token_id
        for token_id in range(len(processor))
        if not any(check(token_id) for check in special_token_checks)
    ]
    scores = processor.get_score(ids)
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    return Vocabulary(
        pieces=processor.id_to_piece(ids),
        ids=ids,
        scores=scores,
        # BPE models store negated merge ranks as scores.
        by_merges=all(score.is_integer() for score in scores),
        unknown_id=processor.unk_id(),
        byte_ids=byte_ids if processor.is_byte(byte_ids[0]) else None,
    )


def _make_boundary_finder(pieces: list[str]) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that finds character boundaries that no vocabulary piece can span."""
    has_multiword_pieces = any(_SPACE in piece.lstrip(_SPACE) for piece in pieces)
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    piece_bytes = np.frombuffer(b"\xff".join(map(str.encode, pieces)), np.uint8)
    can_split[piece_bytes[:-1], piece_bytes[1:]] = False

    def find_boundaries(data: np.ndarray) -> np.ndarray:
        is_boundary = can_split.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        return is_boundary if has_multiword_pieces else is_boundary | _word_starts(data)

    return find_boundaries


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where a whitespace marker follows any other character."""
    marker = _SPACE.encode()
    padded = np.pad(data, (0, len(marker)))
    is_marker = np.ones(len(data), bool)
    for i, byte in enumerate(marker):
        is_marker &= padded[i : i + len(data)] == byte
    is_marker[len(marker) :] &= ~is_marker[: -len(marker)]
    return is_marker[1:]
