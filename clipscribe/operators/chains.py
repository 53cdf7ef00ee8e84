"""Traversal of parent-child chains of any depth in a logarithmic number of iterations.

*Links* are rows with an ``id`` and a ``parent_id`` that is null or another row's id. Each iteration
is checkpointed to the shared folder, so query plans stay short and a lost executor costs at most
one iteration.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clipscribe.operators.joins import lookup_join, union_all
from clipscribe.sources.scratch import pin, materialize_and_count

# Self-joins per iteration. Three joins quadruple the length of each path.
_JOINS_PER_PASS = 3

_ADD = "{own} + {ahead}"
_REPLACE = "{ahead}"
_LOWEST = "least({own}, {ahead})"


def resolve_roots(
    links: DataFrame, sums: Sequence[str] = (), of_root: Sequence[str] = ()
) -> DataFrame:
    """Return each row's ``root_id``, path totals of ``sums`` and the root's ``of_root`` columns.

    For rows in or leading into a cycle, ``rooted`` is false and the other columns are undefined. A
    root has no parent link, so its own values are excluded from the sums.
    """
    merge_rules = dict.fromkeys(
        ["root_id", "rooted", *of_root], _REPLACE
    ) | dict.fromkeys(sums, _ADD)
    paths, unresolved_count = materialize_and_count(
        links.selectExpr(
            "id",
            "coalesce(parent_id, id) AS root_id",
            "parent_id IS NULL AS rooted",
            *of_root,
            *(f"IF(parent_id IS NULL, 0L, {name}) AS {name}" for name in sums),
        ),
        "NOT rooted",
    )
    resolved: list[DataFrame] = []
    previous_count = None
    # The unresolved row closest to a root always reaches it in the next iteration, so an iteration
    # that resolves nothing means only cycles remain.
    while unresolved_count not in (0, previous_count):
        extended = _extend_paths(
            paths.filter("NOT rooted"), union_all([*resolved, paths]), merge_rules
        )
        resolved.append(paths.filter("rooted"))
        previous_count = unresolved_count
        paths, unresolved_count = materialize_and_count(extended, "NOT rooted")
    return union_all([*resolved, paths])


def find_cycle_members(links: DataFrame) -> DataFrame:
    """Given unrooted links, return the ids in each cycle, with its minimum id as ``circle_id``."""
    paths, row_count = materialize_and_count(
        links.selectExpr("id", "parent_id AS root_id", "id AS circle_id")
    )
    path_length = 1
    while path_length < row_count:
        paths = pin(
            _extend_paths(paths, paths, {"root_id": _REPLACE, "circle_id": _LOWEST})
        )
        path_length *= _JOINS_PER_PASS + 1
    # A path at least as long as the row count ends in a cycle, and every member ends some path.
    endpoints = paths.selectExpr("root_id AS id").distinct()
    return paths.join(endpoints, "id", "left_semi").select("id", "circle_id")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``id`` in the ``a``-``b`` edges with its component's minimum id, ``group_id``.

    The minimum id of a component may be omitted. Each iteration links every id to its lowest
    neighbour and contracts the resulting trees to their roots, which at least halves the number of
    connected ids every two iterations.
    """
    contractions: list[DataFrame] = []
    edges, edge_count = materialize_and_count(_distinct_edges(edges))
    while edge_count:
        links = (
            edges.selectExpr("stack(2, a, b, b, NULL) AS (id, parent_id)")
            .groupBy("id")
            .agg(expr("min(parent_id) AS parent_id"))
        )
        contractions.append(
            resolve_roots(links).selectExpr("id", "root_id AS group_id")
        )
        edges = _relabel(_relabel(edges, "a", contractions[-1]), "b", contractions[-1])
        edges, edge_count = materialize_and_count(_distinct_edges(edges))
    components = (
        contractions.pop()
        if contractions
        else edges.selectExpr("a AS id", "b AS group_id")
    )
    for contraction in reversed(contractions):
        components = pin(_relabel(contraction, "group_id", components))
    return components


def _extend_paths(
    paths: DataFrame, all_paths: DataFrame, merge_rules: Mapping[str, str]
) -> DataFrame:
    next_paths = all_paths.selectExpr(
        "id AS root_id", f"struct({', '.join(merge_rules)}) AS ahead"
    )
    merge_exprs = [
        f"{rule.format(own=c, ahead=f'ahead.{c}')} AS {c}"
        for c, rule in merge_rules.items()
    ]
    for _ in range(_JOINS_PER_PASS):
        paths = lookup_join(paths, next_paths, ["root_id"], "inner").selectExpr(
            "id", *merge_exprs
        )
    return paths


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
        .distinct()
    )


def _relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    labels = components.selectExpr(f"id AS {column}", "group_id AS _label")
    relabelled = expr(f"coalesce(_label, {column})")
    return (
        lookup_join(df, labels, [column]).withColumn(column, relabelled).drop("_label")
    )
