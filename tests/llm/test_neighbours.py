"""Test approximate nearest neighbour search against brute-force search."""

import math
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clipscribe.llm import dimension_scan
from clipscribe.llm.dimension_scan import DimensionScan
from clipscribe.llm.neighbours import IndexConfig, VectorIndex, find_nearest_neighbours
from clipscribe.llm.queries import similar_embeddings
from tests.support import collect_rows

SCHEMA = "vec_id long, embedding array<float>, list string"


def validate_and_compute_recall(rows, vectors, query_ids, k=5):
    """Validate ranks and cosine similarity scores, and return recall@k."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = sorted(rows, key=lambda row: (row["query_id"], -row["score"], row["vec_id"]))
    expected_ranks = [
        (query_id, rank) for query_id in query_ids for rank in range(1, k + 1)
    ]
    assert [(row["query_id"], row["rank"]) for row in rows] == expected_ranks
    n_hits = 0
    for row in rows:
        scores = unit_vectors @ unit_vectors[row["query_id"]]
        scores[row["query_id"]] = -2
        assert row["score"] == pytest.approx(scores[row["vec_id"]], abs=1e-12)
        n_hits += row["score"] >= np.sort(scores)[-k] - 1e-12
    return n_hits / len(rows)


def test_scan_prunes_most_candidates_but_keeps_nearest_neighbours(monkeypatch):
    distances_spy = Mock(wraps=dimension_scan._distances)
    monkeypatch.setattr(dimension_scan, "_distances", distances_spy)
    queries, candidates = np.split(
        np.random.default_rng(0).normal(size=(2100, 70)), [100]
    )
    scan = DimensionScan.draw(70, 16, 0.002)
    blocks = scan.column_blocks(queries), scan.column_blocks(candidates)
    retained_pairs = set(zip(*scan.survivors(*blocks, np.full(100, 4.0), 5)))
    nearest = np.argsort(-scan.rotate(queries) @ scan.rotate(candidates).T)[:, :5]
    hits = [
        (query_id, n) in retained_pairs
        for query_id, row in enumerate(nearest)
        for n in row
    ]
    assert np.mean(hits) > 0.99
    last_block_counts = [
        len(call.args[1])
        for call in distances_spy.mock_calls
        if call.args[0].shape[1] == 6
    ]
    assert len(retained_pairs) <= sum(last_block_counts) < 0.25 * 100 * 2000


def test_recall_on_sample_vectors(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.1" / "embeddings.parquet").sort_by("vec_id")
    rows = collect_rows(similar_embeddings(spark, str(data_dir / "sf0.1")))
    vectors = np.array(table["embedding"].to_pylist())
    assert validate_and_compute_recall(rows, vectors, range(0, len(vectors), 50)) >= 0.9


def test_recall_beyond_tuning_queries_with_small_sample_and_skewed_list(spark):
    vectors = np.random.default_rng(1).normal(size=(3000, 24))
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(3000), "embedding": list(vectors)})
    )
    config = IndexConfig(
        sample_values=24 * 500, block_dimensions=8, tile_rows=100, trial_queries=60
    )
    index = VectorIndex.build(vectors_df, config)
    tile_sizes = [len(tile["vec_ids"]) for tile in collect_rows(index.tiles)]
    assert sum(tile_sizes) == 3000 and max(tile_sizes) < 140
    rows = collect_rows(index.search(vectors_df.filter("vec_id % 10 = 0"), 5))
    assert sorted(row["vec_id"] for row in rows if row["query_id"] == 30) == [
        0,
        3,
        6,
        9,
        12,
    ]
    non_duplicate_rows = [row for row in rows if row["query_id"] % 3]
    assert (
        validate_and_compute_recall(
            non_duplicate_rows, vectors, [n for n in range(0, 3000, 10) if n % 3]
        )
        >= 0.9
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [3e38, 0.0]),
        (2, [-1e-40, 0.0]),
        (3, [0.0, 1.0]),
        (3, [0.0, 1.0]),
    ]
    rows += [(None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = spark.createDataFrame([(*row, "clash") for row in rows], SCHEMA)
    actual_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (1, 2, 3)"), 5
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        (0, 1, 1, 1.0),
        (0, 2, 3, 0.0),
        (0, 3, 2, -1.0),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert find_nearest_neighbours(empty_df, empty_df, 5).isEmpty()
