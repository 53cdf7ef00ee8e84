"""Join helpers for skewed keys and for filtering a table by a small set of keys."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clipscribe.functions import quoted

_ALL_PARTITIONS = 2**31 - 1


def lookup_join(
    df: DataFrame, table: DataFrame, key: list[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per key.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle and no downstream step relies on the join's partitioning. Aggregating by the join
    key just before or after the join silently disables this. Adding one bit of the key's hash to
    the join key forces dedicated shuffles, so skewed partitions can always be split.
    Spark still broadcasts a side that it considers small enough.
    """
    key_bit = expr(f"xxhash64(string({key[0]})) < 0")
    df, table = (side.withColumn("_key_bit", key_bit) for side in (df, table))
    return df.join(table, [*key, "_key_bit"], how).drop("_key_bit")


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast when both sides grow at a similar rate.

    Spark estimates size from compressed files, so it could otherwise collect millions of rows on
    the driver to avoid a shuffle that is no more expensive.
    """
    return df.hint("merge")


def matching(table: DataFrame, wanted: DataFrame, key: list[str]) -> DataFrame:
    """Return the rows of ``table`` whose key is in ``wanted``, which may contain duplicates.

    The table is not shuffled if Spark considers the key set small enough to broadcast.
    """
    return _filter_by_keys(table, wanted, key, "left_semi")


def without(table: DataFrame, unwanted: DataFrame, key: list[str]) -> DataFrame:
    """Return the rows whose key is not in ``unwanted``; the complement of ``matching``."""
    return _filter_by_keys(table, unwanted, key, "left_anti")


def anti_join(df: DataFrame, table: DataFrame, key: list[str]) -> DataFrame:
    """Return the rows of ``df`` (unique by key) that have no match in a much larger table."""
    return df.join(_common_keys(df, table, key), key, "left_anti")


def semi_join(df: DataFrame, table: DataFrame, key: list[str]) -> DataFrame:
    """Return the rows of ``df`` that have a match in ``table``; the complement of ``anti_join``."""
    return df.join(_common_keys(df, table, key), key, "left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    first, *others = dfs
    # This coalesce merges no partitions, but hides the partitioning from the planner. Otherwise
    # Spark 4.1 may plan a join or aggregation on a partitioning that the union lacks at runtime.
    first = first.coalesce(_ALL_PARTITIONS) if others else first
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), others, first
    )


def _common_keys(df: DataFrame, table: DataFrame, key: list[str]) -> DataFrame:
    return table.selectExpr(*key).join(df.selectExpr(*key), key, "left_semi")


def _filter_by_keys(
    table: DataFrame, keys_df: DataFrame, key: list[str], how: str
) -> DataFrame:
    joined = lookup_join(table, keys_df.selectExpr(*key).distinct(), key, how)
    return joined.selectExpr(*map(quoted, table.columns))
