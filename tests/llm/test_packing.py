"""Test token pieces against the reference tokenizer, and check sequence packing invariants."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clipscribe.errors import SetupError
from clipscribe.llm.frames import get_tokenizer_path
from clipscribe.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from clipscribe.llm.queries import packed_pieces
from clipscribe.llm.token_pieces import tokenize_into_pieces
from tests.llm.corpus import make_docs_df, make_edge_case_docs
from tests.support import assert_same_rows, collect_rows


def expected_pieces(docs, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            metadata = {
                "doc_id": doc_id,
                "piece": piece,
                "start": start,
                "length": end - start,
            }
            yield metadata | {"token_ids": np.array(ids[start:end], "<u4").tobytes()}


def assert_gapless(rows, capacity):
    seq_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == seq_lengths[row["sequence_id"]]
        seq_lengths[row["sequence_id"]] += row["length"]
    assert max(seq_lengths.values()) <= capacity and sorted(seq_lengths) == list(
        range(len(seq_lengths))
    )
    return len(seq_lengths)


def test_replaces_smallest_piece_with_better_fitting_pair():
    bins = [
        (dict(pattern), count)
        for pattern, count in best_two_fit({6: 2, 4: 2, 3: 2, 2: 2}, 11)
    ]
    assert bins == [({6: 1, 3: 1, 2: 1}, 2), ({4: 2}, 1)]


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_packs_each_piece_once_with_bounded_pattern_count(histogram):
    plan = list(best_two_fit(histogram, 40))
    packed_counts = Counter()
    for pattern, n_bins in plan:
        assert sum(pattern.elements()) <= 40
        packed_counts.update(
            {length: count * n_bins for length, count in pattern.items()}
        )
    assert packed_counts == histogram and len(plan) <= 4 * 40


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    fragments = [*"ab.,'s  \n\t1é音\xa0\u3000", "'ll", "<|endoftext|>"]
    rng = np.random.default_rng(0)
    docs = [
        (n, "".join(rng.choice(fragments, n % 60))) for n in range(600)
    ] + make_edge_case_docs()
    pieces_df = tokenize_into_pieces(
        make_docs_df(spark, docs), get_tokenizer_path(name), 2, 16
    )
    assert_same_rows(collect_rows(pieces_df), expected_pieces(docs, name, 16))


@pytest.mark.usefixtures("both_plans")
def test_sequences_contain_all_pieces_of_edge_case_docs(spark):
    docs = make_edge_case_docs() + [(7, "same")] * 50
    pieces_df = tokenize_into_pieces(
        make_docs_df(spark, docs), get_tokenizer_path("byte_bpe_50k.json"), 2, 64
    )
    packed_df = pack_pieces(pieces_df, 64)
    rows = collect_rows(packed_df)
    sequences = {
        row["sequence_id"]: row for row in collect_rows(assemble_sequences(packed_df))
    }
    assert assert_gapless(rows, 64) == len(sequences)
    for row in rows:
        ids = sequences[row.pop("sequence_id")]["token_ids"]
        assert ids[4 * row.pop("offset") :].startswith(row["token_ids"])
    assert_same_rows(rows, expected_pieces(docs, "byte_bpe_50k.json", 64))


def test_sample_corpus_packing_is_near_optimal(spark, data_dir):
    rows = collect_rows(packed_pieces(spark, str(data_dir / "sf0.01")))
    assert (
        assert_gapless(rows, 1024) <= 1.01 * sum(row["length"] for row in rows) / 1024
    )
    table = pq.read_table(data_dir / "sf0.01" / "documents.parquet").to_pydict()
    expected = list(
        expected_pieces(zip(table["doc_id"], table["text"]), "byte_bpe_50k.json", 1024)
    )
    for row in expected:
        row["ids_crc32"] = zlib.crc32(row.pop("token_ids"))
    assert_same_rows(
        ({name: row[name] for name in expected[0]} for row in rows), expected
    )


def test_empty_input_returns_no_rows_and_oversized_pieces_raise(spark):
    pieces_df = tokenize_into_pieces(
        make_docs_df(spark, []), get_tokenizer_path("byte_bpe_50k.json"), 2, 8
    )
    assert pack_pieces(pieces_df, 8).isEmpty()
    with pytest.raises(SetupError, match="length from 1 to 8"):
        pack_pieces(spark.range(8, 10).toDF("length"), 8)
