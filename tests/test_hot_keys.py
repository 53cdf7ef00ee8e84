"""Tests for operators that mitigate data skew by spreading hot keys across tasks."""

import pytest
from pyspark.sql.functions import expr

from clipscribe.operators.joins import lookup_join, matching, union_all, without
from clipscribe.operators.ordered import (
    SPARSE_BLOCK_BITS,
    explode_range,
    with_adjacent_value,
    with_preceding_aggregate,
)
from clipscribe.streaming.runner import salted_stream_static_join
from tests.support import assert_same_rows, collect_rows, session_settings

CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key",
        "IF(id % 2 = 0, id - 15000, xxhash64(id)) AS place",
        "nullif(id % 7, 3) - 2 AS value",
    )


@pytest.mark.parametrize("aggregate", ["sum", "max"])
@pytest.mark.parametrize("group", [[], ["key"]])
def test_preceding_aggregate_matches_builtin_window(rows, aggregate, group):
    frame = "ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    window_sql = f"{aggregate}(value) OVER ({'PARTITION BY key' if group else ''} {frame}) AS before"
    actual_df = with_preceding_aggregate(
        rows,
        "before",
        aggregate,
        "value",
        group=group,
        order="place",
        block_bits=SPARSE_BLOCK_BITS,
    )
    assert_same_rows(
        collect_rows(actual_df), collect_rows(rows.selectExpr("*", window_sql))
    )


@pytest.mark.parametrize("direction", ["lag", "lead"])
def test_adjacent_value_matches_builtin_window(rows, direction):
    window_sql = f"{direction}(value) OVER (PARTITION BY key ORDER BY place) AS next"
    actual_df = with_adjacent_value(
        rows,
        "next",
        direction,
        "value",
        group=["key"],
        order="place",
        block="shiftright(place, 8)",
    )
    assert_same_rows(
        collect_rows(actual_df), collect_rows(rows.selectExpr("*", window_sql))
    )


def test_explode_range_emits_every_value_of_large_range(spark):
    ranges_df = spark.createDataFrame(
        [(1, 200_000), (-3, -3)], "first bigint, last bigint"
    )
    numbers = explode_range(ranges_df, "n", "first", "last").toArrow()["n"].to_pylist()
    assert sorted(numbers) == [-3, *range(1, 200_001)]


def test_lookup_join_splits_skewed_partitions_unlike_plain_join(spark, rows, capsys):
    def uses_skew_join(joined_df):
        result_df = joined_df.groupBy("key").agg(expr("max(place - least(size, 0))"))
        result_df.collect()
        result_df.explain()
        return "skew=true" in capsys.readouterr().out

    counts_df = rows.groupBy("key").agg(expr("count(*) AS size"))
    with session_settings(spark, CLUSTER_CONF):
        assert not uses_skew_join(rows.join(counts_df, "key", "left"))
        assert uses_skew_join(lookup_join(rows, counts_df, ["key"]))


@pytest.mark.usefixtures("both_plans")
def test_semi_and_anti_joins_are_complementary(spark):
    df = spark.range(200_000).selectExpr("id", "concat('clip/', nullif(id, 7)) AS url")
    keys_df = df.filter("id % 100 = 0")
    semi_df, anti_df = (
        join(df, keys_df.union(keys_df), ["url"]) for join in (matching, without)
    )
    assert_same_rows(collect_rows(semi_df), collect_rows(keys_df))
    assert sorted(semi_df.union(anti_df).toArrow()["id"].to_pylist()) == list(
        range(200_000)
    )


def test_union_of_shuffled_dataframes_is_joinable_and_preserves_session_conf(
    spark, rows
):
    small_df, large_df = (
        rows.filter(f"key {op} 3").groupBy("key").count() for op in ("<", ">=")
    )
    with session_settings(spark, CLUSTER_CONF):
        original_conf = spark.conf.getAll
        assert union_all([small_df, large_df]).join(rows, "key").count() == 30_000
        assert spark.conf.getAll == original_conf


def test_salted_stream_static_join_matches_plain_join(spark, rows):
    static_df = spark.range(0, 1000, 2).selectExpr("id AS key", "-id AS partner")
    joined_df = salted_stream_static_join(rows, static_df, "key", "place", rows)
    assert_same_rows(collect_rows(joined_df), collect_rows(rows.join(static_df, "key")))
