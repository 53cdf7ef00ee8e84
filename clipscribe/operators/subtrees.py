"""Subtree aggregations for each node of a forest.

An ancestor closure table would take quadratic space on a deep tree. Here no iteration holds more
rows than its input. The forest is given as parent links (see ``chains``) and must be acyclic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clipscribe.functions import exprs
from clipscribe.operators.chains import resolve_roots
from clipscribe.operators.joins import lookup_join, union_all
from clipscribe.operators.ordered import with_preceding_aggregate
from clipscribe.sources.scratch import materialize_and_count


def subtree_totals(forest: DataFrame, sum_cols: Sequence[str]) -> DataFrame:
    """Compute ``node_cnt``, the ``sum_cols`` totals and the maximum ``reach`` of each subtree.

    A node's ``distance`` is the length of the edge to its parent, and is added to ``reach`` as it
    propagates up. Uses pointer jumping: after k iterations a node has the totals of its nearest 2^k
    levels and points to the ancestor 2^k levels up, which is still missing exactly those totals.
    """
    nodes, edge_count = materialize_and_count(
        forest.selectExpr(
            "id", "parent_id", "distance", "reach", *sum_cols, "1L AS node_cnt"
        ),
        "parent_id IS NOT NULL",
    )
    sum_cols = [*sum_cols, "node_cnt"]
    while edge_count:
        descendant_totals = (
            nodes.filter("parent_id IS NOT NULL")
            .groupBy(expr("parent_id AS id"))
            .agg(
                *exprs(
                    "max(reach + distance) AS _reach",
                    *(f"sum({c}) AS _{c}" for c in sum_cols),
                )
            )
        )
        ancestor_edges = nodes.selectExpr(
            "id AS parent_id", "struct(parent_id, distance) AS above"
        )
        nodes, edge_count = materialize_and_count(
            lookup_join(
                nodes.join(descendant_totals, "id", "left"),
                ancestor_edges,
                ["parent_id"],
            ).selectExpr(
                "id",
                "above.parent_id AS parent_id",
                "distance + above.distance AS distance",
                "greatest(reach, _reach) AS reach",
                *(f"{c} + coalesce(_{c}, 0) AS {c}" for c in sum_cols),
            ),
            "parent_id IS NOT NULL",
        )
    return nodes.drop("parent_id", "distance")


def count_distinct_in_subtrees(forest: DataFrame, marks: DataFrame) -> DataFrame:
    """Count the distinct ``mark`` values from ``marks`` in each node's subtree, as ``mark_cnt``.

    The forest needs ``node_cnt`` from ``subtree_totals``. Heavy path decomposition splits it into
    paths that follow each node's largest child. A mark counts for the nodes of a path down to its
    deepest entry point, and enters at most O(log n) paths on the way to the root.
    """
    heavy_children = forest.groupBy("parent_id").agg(
        expr("max_by(id, struct(node_cnt, id)) AS id")
    )
    heavy_path_edges = forest.join(
        heavy_children.selectExpr("id", "true AS is_heir"), "id", "left"
    ).selectExpr(
        "id",
        "IF(is_heir, parent_id, NULL) AS parent_id",
        "parent_id AS exit_id",
        "1L AS step",
    )
    path_positions = resolve_roots(heavy_path_edges, sums=["step"], of_root=["exit_id"])

    entries_by_iteration, pending = [], True
    while pending:
        path_entries = lookup_join(marks, path_positions, ["id"], "inner").groupBy(
            "root_id", "exit_id", "mark"
        )
        path_entries, pending = materialize_and_count(
            path_entries.agg(expr("max(step) AS step")), "exit_id IS NOT NULL"
        )
        entries_by_iteration.append(path_entries)
        marks = path_entries.filter("exit_id IS NOT NULL").selectExpr(
            "exit_id AS id", "mark"
        )

    deepest_entries = (
        union_all(entries_by_iteration)
        .groupBy("root_id", "mark")
        .agg(expr("max(step) AS step"))
    )
    position_counts = deepest_entries.groupBy("root_id", "step").agg(
        expr("count(*) AS here")
    )
    node_counts = path_positions.join(position_counts, ["root_id", "step"], "left")
    node_counts = with_preceding_aggregate(
        node_counts, "deeper", "sum", "here", group=["root_id"], order="-step"
    )
    return node_counts.selectExpr(
        "id", "coalesce(here, 0) + coalesce(deeper, 0) AS mark_cnt"
    )
