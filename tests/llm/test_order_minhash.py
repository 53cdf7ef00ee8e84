"""Test near-duplicate clustering against brute-force pairwise edit distances."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clipscribe.llm.alignment import within_edits
from clipscribe.llm.order_minhash import (
    OrderMinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    preserves_extra_columns,
    make_docs_df,
    make_edge_case_docs,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows

SEQUENCES = st.lists(st.integers(0, 2), max_size=25).map(
    lambda items: np.array(items, np.uint64)
)


def edit_distance(a, b):
    insertion_costs = row = np.arange(len(b) + 1)
    for n, item in enumerate(a, 1):
        row = np.append(n, np.minimum(row[:-1] + (b != item), row[1:] + 1))
        row = np.minimum.accumulate(row - insertion_costs) + insertion_costs
    return int(row[-1])


def expected_classes(docs):
    def hash_shingles(text):
        words = (text or "").lower().encode().split()
        return np.array(
            [hash(tuple(words[n : n + 5])) for n in range(max(len(words) - 4, 1))]
        )

    shingled = [
        (doc_id, hash_shingles(text)) for doc_id, text in docs if doc_id is not None
    ]
    clusters = [{n} for n in range(len(shingled))]
    for (i, (_, a)), (j, (_, b)) in combinations(enumerate(shingled), 2):
        if np.isin(a, b).any() and 5 * edit_distance(a, b) <= max(len(a), len(b)):
            for member in (merged := clusters[i] | clusters[j]):
                clusters[member] = merged
    assignments = [
        (doc_id, min(shingled[n][0] for n in cluster))
        for (doc_id, _), cluster in zip(shingled, clusters)
    ]
    assignments += [(None, None)] * (len(docs) - len(shingled))
    return [
        {"doc_id": doc_id, "class_id": class_id} for doc_id, class_id in assignments
    ]


def edited(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        new_word = generate_text(rng.random(), 1)
        words[pos : pos + rng.randrange(2)] = rng.choice([[], ["the"], [new_word]])
    return " ".join(words)


@settings(deadline=None, database=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(0, 25))
def test_banded_alignment_matches_full_edit_distance(a, b, max_edits):
    assert within_edits(a, b, max_edits) == (edit_distance(a, b) <= max_edits)


def test_band_widens_to_exact_edit_limit():
    a, b = np.random.default_rng(0).integers(0, 3, (2, 3000))
    distance = edit_distance(a, b[:2900])
    assert within_edits(a, b[:2900], distance) and not within_edits(
        a, b[:2900], distance - 1
    )


def test_sketches_depend_on_order_and_repetition_but_not_batching():
    parts = [generate_text(n, 200) for n in range(12)]
    texts = [
        " ".join(parts),
        " ".join(reversed(parts)),
        "a " * 10,
        "a " * 400,
        "",
        "a b",
    ]
    minhash = OrderMinHash()
    sketches = minhash.sketch(pa.array(texts))
    assert (sketches[0] == sketches[1]).sum() <= 1 and (
        sketches[2] == sketches[3]
    ).sum() == 0
    assert np.array_equal(
        sketches, np.concatenate([minhash.sketch(pa.array([t])) for t in texts])
    )


@pytest.mark.usefixtures("both_plans")
def test_clusters_match_all_pairs_comparison(spark):
    rng, texts = random.Random(0), []
    for group_id in range(4):
        variants = [generate_text(group_id, 60 + 20 * group_id)]
        for _ in range(24):
            variants.append(edited(rng.choice(variants), rng.randrange(8), rng))
        texts += variants
    texts += [
        f"{generate_text('shared', 50)} {generate_text(('own', n), n)}"
        for n in range(5, 25)
    ]
    texts += ["la " * size for size in (30, 35, 41, 90)] + ["Two words", "two  WORDS"]
    rng.shuffle(texts)
    docs = [*enumerate(texts), *make_edge_case_docs()]
    expected = expected_classes(docs)
    assert 20 < len({row["class_id"] for row in expected}) < 80
    assert_same_rows(
        collect_rows(cluster_near_duplicates(make_docs_df(spark, docs))), expected
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_text = make_edge_case_docs()[-1][1]
    rng = random.Random(1)
    duplicates = [
        (n, edited(generate_text("hot", 200), n % 3, rng)) for n in range(10, 400)
    ]
    docs_df = make_docs_df(
        spark,
        [*make_edge_case_docs(), *duplicates, (9007, edited(long_text, 300, rng))],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    rows = collect_rows(deduplicated_df)
    expected_ids = [-(2**63), 10, 9001, 9004, 9005, 9005, 9006, 2**63 - 1, None, None]
    assert sorted(map(str, expected_ids)) == sorted(str(row["doc_id"]) for row in rows)
    assert deduplicated_df.columns == docs_df.columns and preserves_extra_columns(rows)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_docs_df(spark, [])).isEmpty()
