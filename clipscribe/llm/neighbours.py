"""Approximate cosine nearest-neighbour search using inverted lists and partial-distance pruning.

Input rows have a ``vec_id`` and an ``embedding``. Rows are ignored if the id is null, or if the
embedding is null, is all zeros, has non-finite values or does not match the index dimension.
Duplicate ids are resolved by keeping the lexicographically smallest embedding.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    mode,
    pmod,
    row_number,
    size,
    xxhash64,
)

from clipscribe.llm.arrays import to_list_array, positions_in_runs, run_start_mask
from clipscribe.llm.dimension_scan import (
    DimensionScan,
    cosine_similarities,
    l2_normalize,
)
from clipscribe.llm.frames import index_range
from clipscribe.operators.joins import lookup_join
from clipscribe.sources.scratch import pin, materialize_and_count

_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_MAX_CELLS_PER_BATCH = 1 << 21
_KMEANS_STEPS = 10
_SAMPLE_ROWS_PER_LIST = 16
_MAX_SQUARED_DISTANCE = 4.0


@dataclass(frozen=True)
class IndexConfig:
    """Parameters for building and searching a vector index.

    Attributes:
        sample_values: Maximum size (rows times dimensions) of the sample used to fit centroids.
            The number of lists is the square root of the vector count, if the sample allows.
        block_dimensions: Dimensions per column block. A pruning test runs after each block.
        significance: Maximum probability that a single test prunes a true neighbour.
        tile_rows: Approximate number of rows per list partition and per query batch.
        target_recall: Recall used to choose the number of lists to probe, measured against a
            brute-force search of ``trial_queries`` sampled queries.
        first_probes: Number of nearest lists scanned first to get distance bounds for the rest.
    """

    sample_values: int = 1 << 22
    block_dimensions: int = 16
    significance: float = 0.002
    tile_rows: int = 2048
    target_recall: float = 0.97
    trial_queries: int = 256
    first_probes: int = 8


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, config: IndexConfig = IndexConfig()
) -> DataFrame:
    """Build an index over ``vectors`` and query it with ``VectorIndex.search``."""
    return VectorIndex.build(vectors, config).search(queries, k)


@dataclass(frozen=True)
class VectorIndex:
    """An inverted file (IVF) index that assigns each vector to the list of its nearest centroid.

    Each row of ``tiles`` is one partition (``part``) of an inverted ``list``, with its ``vec_ids``,
    the rotated vectors as column ``blocks``, and the original ``embeddings``.
    """

    tiles: DataFrame
    centroids: np.ndarray
    scan: DimensionScan
    tuning: IndexConfig

    @classmethod
    def build(
        cls, vectors: DataFrame, config: IndexConfig = IndexConfig()
    ) -> "VectorIndex":
        """Build an index over the vectors with the most common dimension."""
        dimension_df = _filter_valid_vectors(vectors).agg(
            mode(size("embedding"), deterministic=True)
        )
        dimensions = dimension_df.first()[0] or 1
        vectors, num_vectors = materialize_and_count(
            _prepare_vectors(vectors, dimensions)
        )
        sample = _sample_vectors(vectors, config.sample_values // dimensions)
        num_lists = max(
            1, min(math.isqrt(num_vectors), len(sample) // _SAMPLE_ROWS_PER_LIST)
        )
        centroids = _spherical_kmeans(
            l2_normalize(_to_matrix(sample["embedding"], dimensions)), num_lists
        )
        scan = DimensionScan.draw(
            dimensions, config.block_dimensions, config.significance
        )

        def serialize_tile(group: pa.Table) -> pa.Table:
            embeddings = _to_matrix(group["embedding"], dimensions)
            tile = {
                "list": group["list"][:1],
                "part": group["part"][:1],
                "vec_ids": [group["vec_id"].to_numpy()],
                "blocks": [
                    [block.tobytes() for block in scan.column_blocks(embeddings)]
                ],
                "embeddings": [embeddings.tobytes()],
            }
            return pa.table(tile)

        assigned = pin(
            vectors.withColumn("list", _nearest_lists(vectors, centroids, 0, 1)[0])
        )
        tiles = _assign_list_partitions(
            assigned, _count_list_partitions(assigned, config)
        ).groupBy("list", "part")
        schema = "list int, part int, vec_ids array<long>, blocks array<binary>, embeddings binary"
        return cls(
            pin(tiles.applyInArrow(serialize_tile, schema)), centroids, scan, config
        )

    def search(
        self, queries: DataFrame, k: int, num_probes: int | None = None
    ) -> DataFrame:
        """Find each query's approximate ``k`` nearest neighbours, or all other vectors if fewer.

        Returns ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``, the double-precision
        cosine similarity of the original vectors. Ties are broken by lowest id. A query never
        matches its own id.

        Args:
            num_probes: Number of lists to scan per query. By default, estimated from the target
                recall.
        """
        queries = pin(_prepare_vectors(queries, self.centroids.shape[1]))
        sizes = self.tiles.groupBy("list").agg(F.sum(size("vec_ids"))).collect()
        sizes = sorted(
            dict(sizes).get(list_id, 0) for list_id in range(len(self.centroids))
        )
        min_probes = int(np.searchsorted(np.cumsum(sizes), k + 1)) + 1
        num_probes = max(num_probes or self._needed_probes(queries, k), min_probes)

        first_probes = min(num_probes, self.tuning.first_probes)
        unbounded = queries.withColumn("bound", lit(_MAX_SQUARED_DISTANCE))
        first_pass = pin(
            _top_k_per_query(self._scan_lists(unbounded, 0, first_probes, k), k)
        )
        bounds = first_pass.filter(f"rank = {k}").selectExpr(
            "query_id vec_id", "2 - 2 * score AS bound"
        )
        bounded = queries.join(bounds, "vec_id", "left").fillna(
            {"bound": _MAX_SQUARED_DISTANCE}
        )
        return _top_k_per_query(
            first_pass.drop("rank").union(
                self._scan_lists(bounded, first_probes, num_probes, k)
            ),
            k,
        )

    def _needed_probes(self, queries: DataFrame, k: int) -> int:
        """Estimate the probes needed for the target recall by brute-forcing a sample of queries."""
        dimensions = self.centroids.shape[1]
        sample_size = self.tuning.trial_queries
        sample = _sample_vectors(queries, sample_size)
        ids = sample["vec_id"].to_numpy()
        query_vectors = l2_normalize(_to_matrix(sample["embedding"], dimensions))
        list_ranks = np.argsort(
            np.argsort(-query_vectors @ self.centroids.T, axis=1), axis=1
        )

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tile in (
                batch[i : i + 1] for batch in batches for i in range(len(batch))
            ):
                vec_ids, embeddings, _ = _deserialize_tile(tile)
                scores = np.where(
                    ids[:, None] == vec_ids,
                    -np.inf,
                    query_vectors @ l2_normalize(embeddings).T,
                )
                vec_idx = np.argsort(-scores, axis=1)[:, :k]
                query_idx = np.arange(len(ids)).repeat(vec_idx.shape[1])
                vec_idx = vec_idx.ravel()
                list_rank = list_ranks[query_idx, tile["list"][0].as_py()]
                columns = [
                    ids[query_idx],
                    vec_ids[vec_idx],
                    scores[query_idx, vec_idx],
                    list_rank,
                ]
                yield pa.record_batch(columns, ["query_id", "vec_id", "score", "place"])

        exact = self.tiles.mapInArrow(
            brute_force_search, f"{_MATCH_SCHEMA}, place long"
        ).filter("score >= -2")
        probe_ranks = (
            _top_k_per_query(exact, k).select("place").toArrow()["place"].to_numpy()
        )
        # Add two standard errors to allow for sampling error in a small query sample.
        recall = self.tuning.target_recall
        recall += 2 * math.sqrt(recall * (1 - recall) / max(len(probe_ranks), 1))
        return (
            int(np.quantile(np.append(probe_ranks, 0), min(recall, 1), method="higher"))
            + 1
        )

    def _scan_lists(
        self, queries: DataFrame, start: int, end: int, k: int
    ) -> DataFrame:
        """Scan each query's nearest lists ranked in ``[start, end)``, one tile at a time."""
        list_ids = _nearest_lists(queries, self.centroids, start, end)
        scan = self.scan
        probes = pin(queries.withColumn("list", list_ids)).withColumn(
            "list", explode("list")
        )
        batch_counts = _count_list_partitions(probes, self.tuning)
        tiles = lookup_join(self.tiles, batch_counts, ["list"], "inner")
        tiles = tiles.withColumn("batch", explode(index_range(col("parts"))))
        query_batches = _assign_list_partitions(probes, batch_counts).withColumnRenamed(
            "part", "batch"
        )
        query_batches = lookup_join(
            query_batches,
            self.tiles.selectExpr("list", "part AS tile"),
            ["list"],
            "inner",
        )
        return (
            tiles.groupBy("list", "part", "batch")
            .cogroup(query_batches.groupBy("list", "tile", "batch"))
            .applyInArrow(
                lambda tile, batch: _search_tile(scan, tile, batch, k), _MATCH_SCHEMA
            )
        )


def _search_tile(
    scan: DimensionScan, tile: pa.Table, queries: pa.Table, k: int
) -> pa.Table:
    results = [
        pa.schema(
            {"query_id": "int64", "vec_id": "int64", "score": "double"}
        ).empty_table()
    ]
    if len(tile):
        vec_ids, embeddings, blocks = _deserialize_tile(tile)
        for batch in queries.to_batches(max(1, _MAX_CELLS_PER_BATCH // len(vec_ids))):
            ids = batch["vec_id"].to_numpy()
            bounds = batch["bound"].to_numpy()
            vectors = _to_matrix(batch["embedding"], embeddings.shape[1])
            # Request k + 1 candidates because a query may match itself.
            query_idx, vec_idx = scan.survivors(
                scan.column_blocks(vectors), blocks, bounds, k + 1
            )
            scores = cosine_similarities(vectors, query_idx, embeddings, vec_idx)
            results.append(_top_k_in_tile(ids[query_idx], vec_ids[vec_idx], scores, k))
    return pa.concat_tables(results)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding")
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    return vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)


def _prepare_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    vectors = _filter_valid_vectors(vectors).filter(size("embedding") == dimensions)
    return vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _sample_vectors(vectors: DataFrame, max_rows: int) -> pa.Table:
    """Sample up to ``max_rows`` vectors by id hash. Only the sampled ids are broadcast."""
    sort_keys = xxhash64("vec_id"), "vec_id"
    sampled_ids = vectors.select("vec_id").orderBy(*sort_keys).limit(max_rows)
    return vectors.join(broadcast(sampled_ids), "vec_id").toArrow().sort_by("vec_id")


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, dimensions)
    )


def _deserialize_tile(
    tile: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    vec_ids = tile["vec_ids"][0].values.to_numpy()

    def decode_matrix(serialized: pa.Scalar, dtype: type) -> np.ndarray:
        return np.frombuffer(serialized.as_py(), dtype).reshape(len(vec_ids), -1)

    blocks = [decode_matrix(block, np.float32) for block in tile["blocks"][0]]
    return vec_ids, decode_matrix(tile["embeddings"][0], np.float64), blocks


def _spherical_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    if not len(points):
        return np.ones((1, points.shape[1]))
    centroids = np.random.default_rng(0).choice(points, num_clusters, replace=False)
    for _ in range(_KMEANS_STEPS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_centroids(points, centroids, 1)[:, 0], points)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = l2_normalize(sums[is_nonzero])
    return centroids


def _nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    """Return the indices of each point's ``count`` nearest centroids, nearest first."""
    batches = np.array_split(
        points, len(points) * len(centroids) // _MAX_CELLS_PER_BATCH + 1
    )
    distances = (-batch @ centroids.T for batch in batches)
    if count == 1:
        return np.concatenate(
            [batch.argmin(axis=1, keepdims=True) for batch in distances]
        )
    return np.concatenate(
        [batch.argsort(kind="stable")[:, :count].copy() for batch in distances]
    )


def _nearest_lists(
    df: DataFrame, centroids: np.ndarray, start: int, end: int
) -> Column:
    centroids_bc = df.sparkSession.sparkContext.broadcast(centroids)

    @arrow_udf("array<int>")
    def find_nearest_lists(embeddings: pa.Array) -> pa.Array:
        points = l2_normalize(_to_matrix(embeddings, centroids_bc.value.shape[1]))
        list_ids = _nearest_centroids(points, centroids_bc.value, end)[
            :, start:
        ].astype(np.int32)
        return to_list_array(
            list_ids.ravel(), np.arange(len(list_ids) + 1) * list_ids.shape[1]
        )

    return find_nearest_lists("embedding")


def _count_list_partitions(df: DataFrame, config: IndexConfig) -> DataFrame:
    num_partitions = ceil(F.count("*") / config.tile_rows).cast("int")
    return df.groupBy("list").agg(num_partitions.alias("parts"))


def _assign_list_partitions(df: DataFrame, partition_counts: DataFrame) -> DataFrame:
    partition_id = pmod(F.hash("vec_id"), "parts")
    return (
        lookup_join(df, partition_counts, ["list"], "inner")
        .withColumn("part", partition_id)
        .drop("parts")
    )


def _top_k_in_tile(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[query_ids[order] != vec_ids[order]]
    top_k = order[positions_in_runs(run_start_mask(query_ids[order])) < k]
    return pa.table(
        {"query_id": query_ids[top_k], "vec_id": vec_ids[top_k], "score": scores[top_k]}
    )


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), *matches.columns[1:])
    return ranked.filter(col("rank") <= k)
