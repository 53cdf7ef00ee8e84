"""Test substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clipscribe.llm.arrays import sizes_to_offsets, concat_ranges
from clipscribe.llm.queries import repeated_passages
from clipscribe.llm.suffix_dedup import ShardingConfig, remove_duplicate_substrings
from clipscribe.llm.suffix_sort import Suffixes, find_earlier_matches
from tests.llm.corpus import (
    preserves_extra_columns,
    make_docs_df,
    make_edge_case_docs,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows

EXCERPTS = st.lists(
    st.tuples(st.integers(0, 4), st.text("ab", max_size=30).map(str.encode))
)


def duplicate_byte_masks(docs, width):
    """Yield a mask per document marking bytes in windows that also occur under a lower ID."""
    min_id_by_window = {}
    for doc_id, text in sorted(doc for doc in docs if doc[0] is not None):
        for pos in range(len(text) - width + 1):
            min_id_by_window.setdefault(text[pos : pos + width], doc_id)
    for doc_id, text in docs:
        mask = np.zeros(len(text), bool)
        for pos in range(len(text) - width + 1):
            if (
                doc_id is not None
                and min_id_by_window[text[pos : pos + width]] < doc_id
            ):
                mask[pos : pos + width] = True
        yield mask


def expected_rows(docs, width):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    for (doc_id, text), mask in zip(encoded, duplicate_byte_masks(encoded, width)):
        spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        yield {
            "doc_id": doc_id,
            "n_bytes": len(text),
            "removed": [{"start": start, "end": end} for start, end in spans.tolist()],
            "kept_bytes": np.frombuffer(text, np.uint8)[~mask].tobytes(),
        }


def assert_matches_are_exact(excerpts, **options):
    data = np.frombuffer(b"".join(text for _, text in excerpts), np.uint8)
    offsets = sizes_to_offsets([len(text) for _, text in excerpts])
    actual = find_earlier_matches(
        data, offsets, np.array([n for n, _ in excerpts], int), 5, **options
    )
    expected = np.concatenate([[], *duplicate_byte_masks(excerpts, 5)])
    assert set(concat_ranges(*actual)) == set(np.flatnonzero(expected))


@settings(deadline=None, database=None)
@given(EXCERPTS)
def test_suffix_sort_matches_brute_force(excerpts):
    assert_matches_are_exact(excerpts)


def test_hash_collisions_are_detected_and_do_not_affect_results(monkeypatch):
    original_confirm = Suffixes.confirm
    confirm_results = []

    def spy_on_confirm(*args):
        confirm_results.append(original_confirm(*args))
        return confirm_results[-1]

    monkeypatch.setattr(Suffixes, "confirm", spy_on_confirm)
    rng = random.Random(0)
    for _ in range(30):
        excerpts = [(n, bytes(rng.choices(b"ab", k=16))) for n in range(4)]
        assert_matches_are_exact(excerpts, modulus=101)
    assert not all(confirm_results)


@pytest.mark.parametrize(
    ("width", "sharding"),
    [
        (50, ShardingConfig()),
        (50, ShardingConfig(9_000, crowded=3, hot=12)),
        (11, ShardingConfig(crowded=1, hot=1)),
    ],
)
def test_deduplication_is_exact_for_each_sharding_config(spark, width, sharding):
    rng = random.Random(0)
    source_text = generate_text("pool", 300) + " la" * 80 + "é" * 70

    def concat_random_substrings():
        starts = (rng.randrange(len(source_text)) for _ in range(rng.randrange(5)))
        return "".join(
            source_text[pos : pos + rng.randrange(20, 200)] for pos in starts
        )

    docs = [
        (rng.randrange(100), concat_random_substrings()) for _ in range(150)
    ] + make_edge_case_docs()
    docs += [(200, "x" * 49), (201, "x" * 50), (202, "x" * 49), (203, "x" * 5000)]
    docs += [(9007, "before " + make_edge_case_docs()[-1][1][777:])]
    cleaned_df = remove_duplicate_substrings(make_docs_df(spark, docs), width, sharding)
    rows = collect_rows(cleaned_df.select("doc_id", "n_bytes", "removed", "kept_bytes"))
    assert_same_rows(rows, expected_rows(docs, width))


def test_preserves_valid_utf8_and_columns_and_shuffles_text_once(spark, capsys):
    passage = generate_text(1, 20)
    docs_df = make_docs_df(
        spark, [(1, f"{passage}é"), (2, f"new {passage}è end"), (3, None)]
    )
    cleaned_df = remove_duplicate_substrings(docs_df, details=False)
    rows = [row.asDict() for row in cleaned_df.collect()]
    texts = {row["doc_id"]: row["text"] for row in rows}
    assert texts == {1: f"{passage}é", 2: "new  end", 3: None}
    assert cleaned_df.columns == docs_df.columns and preserves_extra_columns(rows)
    cleaned_df.explain()
    assert capsys.readouterr().out.count("ReusedExchange") >= 2


def test_sample_corpus_report_matches_brute_force(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.001" / "documents.parquet").to_pydict()
    expected = list(expected_rows(zip(table["doc_id"], table["text"]), 50))
    for row in expected:
        kept_bytes, row["n_spans"] = row.pop("kept_bytes"), len(row.pop("removed"))
        row["n_removed"] = row["n_bytes"] - len(kept_bytes)
        row["kept_sha256"] = hashlib.sha256(kept_bytes).hexdigest()
    assert_same_rows(
        collect_rows(repeated_passages(spark, str(data_dir / "sf0.001"))), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_docs_df(spark, [])).isEmpty()
