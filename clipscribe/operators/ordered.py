"""Running aggregates and lag/lead over groups that may be too large for one task.

A regular window sends a whole group to one task. These functions split each ordered group into
blocks, process each block independently and pass only a per-block summary to the next level.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clipscribe.operators.joins import lookup_join, union_all

# For sequential numbers starting at zero: blocks of 4,096 values, then one window per group.
DENSE_BLOCK_BITS = (12,)
# For arbitrary 64-bit numbers: limits each window partition to about a million rows.
SPARSE_BLOCK_BITS = (12, 20, 20)

_COMBINE_EXPRS = {"sum": "coalesce({0} + {1}, {0}, {1})", "max": "greatest({0}, {1})"}


def with_preceding_aggregate(
    df: DataFrame,
    name: str,
    agg_func: str,
    value: str,
    *,
    group: Sequence[str],
    order: str,
    block_bits: Sequence[int] = DENSE_BLOCK_BITS,
) -> DataFrame:
    """Add the ``sum`` or ``max`` of ``value`` over the group's preceding rows (null for the first).

    ``order`` is an integer expression that is unique within a group. Each entry of ``block_bits``
    defines one aggregation level: the number of low bits of ``order`` that vary within a block.
    """
    if not block_bits:
        return df.selectExpr(
            "*", f"{agg_func}({value}) {_preceding_window(group, order)} AS {name}"
        )
    block = f"_block{len(block_bits)}"
    carry_col = f"_carried{len(block_bits)}"
    df = df.selectExpr("*", f"shiftright(bigint({order}), {block_bits[0]}) AS {block}")
    blocks = with_preceding_aggregate(
        df.groupBy(*group, block).agg(expr(f"{agg_func}({value}) AS _summary")),
        carry_col,
        agg_func,
        "_summary",
        group=group,
        order=block,
        block_bits=block_bits[1:],
    )
    block_prefixes = blocks.filter(f"{carry_col} IS NOT NULL").drop("_summary")
    return (
        df.selectExpr(
            "*",
            f"{agg_func}({value}) {_preceding_window([*group, block], order)} AS {name}",
        )
        .join(block_prefixes, [*group, block], "left")
        .withColumn(name, expr(_COMBINE_EXPRS[agg_func].format(name, carry_col)))
        .drop(block, carry_col)
    )


def with_adjacent_value(
    df: DataFrame,
    name: str,
    direction: str,
    value: str,
    *,
    group: Sequence[str],
    order: str,
    block: str,
) -> DataFrame:
    """Add ``value`` from the group's previous (``lag``) or next (``lead``) row.

    ``block`` is an expression that is non-decreasing in ``order``, such as a timestamp truncated to
    the hour. Only the first and last row of each block go through the group-level window.
    """
    block_window = f"OVER (PARTITION BY {', '.join([*group, block])} ORDER BY {order})"
    group_window = f"OVER (PARTITION BY {', '.join(group)} ORDER BY {order})"
    df = df.selectExpr(
        "*",
        f"{direction}({value}) {block_window} AS {name}",
        f"lag(true, 1, false) {block_window} AS _has_lag",
        f"lead(true, 1, false) {block_window} AS _has_lead",
    )
    boundary_value = expr(
        f"IF(_has_{direction}, {name}, {direction}({value}) {group_window})"
    )
    boundary_rows = df.filter("NOT (_has_lag AND _has_lead)").withColumn(
        name, boundary_value
    )
    return union_all([df.filter("_has_lag AND _has_lead"), boundary_rows]).drop(
        "_has_lag", "_has_lead"
    )


def with_group_totals(df: DataFrame, group: list[str], *aggregates: str) -> DataFrame:
    """Add group-level aggregates to each row. The grouping key must not be null."""
    return lookup_join(
        df, df.groupBy(*group).agg(*map(expr, aggregates)), group, "inner"
    )


def explode_range(df: DataFrame, name: str, first: str, last: str) -> DataFrame:
    """Emit one row per number from ``first`` to ``last``, splitting long ranges across tasks."""
    chunk_size = 1 << 16
    return (
        df.selectExpr(
            "*", f"explode(sequence({first}, {last}, {chunk_size}L)) AS _from"
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
        .selectExpr(
            "*",
            f"explode(sequence(_from, least(_from + {chunk_size - 1}, {last}))) AS {name}",
        )
        .drop("_from")
    )


def _preceding_window(group: Sequence[str], order: str) -> str:
    partition = f"PARTITION BY {', '.join(group)}" if group else ""
    return f"OVER ({partition} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
