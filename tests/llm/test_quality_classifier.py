"""Test the boosted-tree quality classifier, its input features and its held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clipscribe.llm.boosted_trees import fit_forest
from clipscribe.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    compute_text_statistics,
)
from clipscribe.llm.queries import quality_scores
from tests.llm.corpus import make_docs_df, make_edge_case_docs, generate_text
from tests.support import assert_same_rows, collect_rows


def test_forest_learns_feature_interaction_and_matches_tree_traversal():
    rows = np.random.default_rng(0).random((4000, 5))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 3] > 0.6)).astype(float)
    forest = fit_forest(rows[:3000], labels[:3000])
    scores = forest.probabilities(rows[3000:])
    assert np.mean((scores > 0.5) == labels[3000:]) > 0.97

    for row, score in zip(rows[3000:3020], scores):
        log_odds = forest.prior_log_odds
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            log_odds += leaves[node - len(features)]
        assert score == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_text_statistics_are_independent_of_batching():
    texts = [text or "" for _, text in make_edge_case_docs()] + ["a a a a", "a"]
    unbatched_stats = np.concatenate(
        [compute_text_statistics(pa.array([text])) for text in texts]
    )
    assert np.array_equal(compute_text_statistics(pa.array(texts)), unbatched_stats)
    assert np.isfinite(unbatched_stats).all() and not unbatched_stats[0].any()


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    labels = pq.read_table(data_dir / "sf0.01" / "labels.parquet").to_pylist()
    rows = collect_rows(quality_scores(spark, str(data_dir / "sf0.01")))
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    held_out = [label for label in labels if rows_by_id[label["doc_id"]]["held_out"]]
    assert (
        np.mean(
            [
                rows_by_id[row["doc_id"]]["predicted"] == row["quality"]
                for row in held_out
            ]
        )
        > 0.97
    )

    for label in held_out:
        label["quality"] = 1 - label["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        data_dir / "sf0.01" / "documents.parquet"
    )
    assert_same_rows(collect_rows(quality_scores(spark, str(tmp_path))), rows)


def test_scoring_handles_edge_case_docs_and_labels(spark):
    texts = [
        (n, generate_text(n, 50) if n % 2 else f"word{n} " * 50) for n in range(60)
    ]
    labels = [(n, n % 2) for n in range(40)] + [
        (1, 0),
        (None, 1),
        (3, None),
        (5, 7),
        (9001, 1),
    ]
    docs_df = make_docs_df(spark, texts + make_edge_case_docs())
    model = fit_quality_model(
        docs_df, spark.createDataFrame(labels, "doc_id long, quality int"), 30
    )
    rows = collect_rows(score_quality(docs_df, model))
    assert len(rows) == docs_df.count() and all(0 < row["score"] < 1 for row in rows)
    held_out = [row for row in rows if row["doc_id"] in range(40, 60)]
    assert all((row["score"] > 0.5) == row["doc_id"] % 2 for row in held_out)


def test_score_defaults_to_one_half_without_labels(spark):
    empty_df = make_docs_df(spark, [])
    model = fit_quality_model(
        empty_df, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert score_quality(empty_df, model).isEmpty()
    assert score_quality(make_docs_df(spark, [(1, "a")]), model).first().score == 0.5
