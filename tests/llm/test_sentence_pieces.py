"""Test the lattice tokenizer against the sentencepiece package and brute-force segmentation."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from clipscribe.llm.frames import get_tokenizer_path
from clipscribe.llm.piece_lattice import Lattice, Vocabulary
from clipscribe.llm.queries import encoded_documents
from clipscribe.llm.sentence_pieces import decode_pieces, encode_pieces
from clipscribe.llm.word_cache import WordCache
from tests.llm.corpus import preserves_extra_columns, make_docs_df, make_edge_case_docs
from tests.support import collect_rows

SCORES = {
    "a": -2.0,
    "b": -2.5,
    "ab": -3.1,
    "ba": -5.2,
    "aab": -4.7,
    "bbb": -3.9,
    "abab": -6.9,
}
UNIGRAM = Vocabulary(
    list(SCORES), list(range(7)), list(SCORES.values()), False, unknown_id=99
)


@pytest.fixture(scope="module")
def model():
    return get_tokenizer_path("piece_bpe_32k.model")


def best_score(word):
    prefixes = (piece for piece in SCORES if word.startswith(piece))
    return max(
        (SCORES[piece] + best_score(word[len(piece) :]) for piece in prefixes),
        default=0,
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=12), min_size=1, max_size=5))
def test_unigram_segmentation_is_optimal(words):
    for word, ids in zip(words, Lattice(UNIGRAM).encode(pa.array(words)).to_pylist()):
        pieces = [UNIGRAM.pieces[id_] for id_ in ids]
        assert "".join(pieces) == word
        assert sum(map(SCORES.get, pieces)) == pytest.approx(best_score(word))


def test_consecutive_unknowns_map_to_one_id_and_full_cache_resets():
    cache = WordCache(None, Lattice(UNIGRAM).encode, max_bytes=40)
    for _ in range(3):
        ids, offsets = cache.encode(pa.array(["axyb", "", "aab", "axyb"]))
        assert (list(ids), list(offsets)) == ([0, 99, 1, 4, 0, 99, 1], [0, 3, 3, 4, 7])


def test_encode_and_decode_match_sentencepiece(spark, model):
    processor = SentencePieceProcessor(model)
    rng = random.Random(0)
    pieces = [
        processor.id_to_piece(id_).replace("▁", " ")
        for id_ in range(259, len(processor))
    ]
    fragments = [*"aaeeln=-*.   \n\0🙂\U0010ffff▁", " " * 9]
    docs = [
        (n, "".join(rng.choices(pieces if n % 2 else fragments, k=40)))
        for n in range(600)
    ]
    docs += [(1000 + n, " " * n + "a" * n) for n in range(40)] + [
        (7, "a" * 20_000),
        *make_edge_case_docs(),
    ]
    encoded_df = encode_pieces(make_docs_df(spark, docs), model, verify=True)
    rows = collect_rows(
        decode_pieces(encoded_df.withColumnRenamed("text", "given"), model)
    )
    assert len(rows) == len(docs) and preserves_extra_columns(rows)
    for row in rows:
        input_text = row["given"] or ""
        assert row["token_ids"] == processor.encode(input_text)
        assert (
            row["text"]
            == processor.decode(row["token_ids"])
            == input_text.replace("▁", " ")
        )
        assert row["is_lossless"] == ("▁" not in input_text)


def test_decodes_edge_case_token_ids(spark, model):
    ids = [None, [], [1, 22557, 2], [22557, None, 10**6], [3 + 0xE2]]
    tokens_df = spark.createDataFrame([(row,) for row in ids], "token_ids array<int>")
    texts = [row["text"] for row in collect_rows(decode_pieces(tokens_df, model))]
    assert texts == ["", "", "Hello", "Hello ⁇  ⁇ ", "\ufffd"]


def test_sample_corpus_encoding_matches_sentencepiece(spark, data_dir, model):
    table = pq.read_table(data_dir / "sf0.001" / "documents.parquet").to_pydict()
    expected = dict(
        zip(table["doc_id"], SentencePieceProcessor(model).encode(table["text"]))
    )
    rows = collect_rows(encoded_documents(spark, str(data_dir / "sf0.001")))
    assert {row["doc_id"]: row["token_ids"] for row in rows} == expected
    assert all(row["is_lossless"] for row in rows)


def test_empty_input_returns_no_rows(spark, model):
    assert decode_pieces(encode_pieces(make_docs_df(spark, []), model), model).isEmpty()
