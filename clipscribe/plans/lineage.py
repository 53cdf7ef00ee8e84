"""Analyze dependency chains in which each master consumes the output of its ``pre_job_id``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clipscribe.functions import exprs
from clipscribe.operators.chains import find_cycle_members, resolve_roots
from clipscribe.operators.joins import lookup_join, union_all
from clipscribe.operators.ordered import with_group_totals, with_preceding_aggregate
from clipscribe.operators.subtrees import count_distinct_in_subtrees, subtree_totals
from clipscribe.sources.scratch import pin
from clipscribe.sources.tables import read_table, read_tables

_COUNT_COLUMNS = ["descendant_cnt", "blocked_cnt"]


def job_lineage(spark: SparkSession, source: str) -> DataFrame:
    """Trace every master to its root, and detect dangling references and dependency cycles."""
    masters = read_table(spark, source, "job_masters")
    parents = masters.selectExpr(
        "id AS pre_job_id",
        "id AS parent_id",
        "IF(process_code = 'STT', 1, 0) AS earlier_stt_cnt",
    )
    edges = lookup_join(
        masters.select("id", "pre_job_id"), parents, ["pre_job_id"]
    ).selectExpr("*", "1 AS depth", "pre_job_id IS NOT NULL AS dangles")
    root_paths = resolve_roots(
        edges, sums=["depth", "earlier_stt_cnt"], of_root=["dangles"]
    )
    return root_paths.selectExpr(
        "id AS job_master_id",
        "IF(rooted, IF(dangles, 'DANGLING', 'ROOT'), 'LOOP') AS chain_end",
        *(
            f"IF(rooted, {c}, NULL) AS {c}"
            for c in ("root_id", "depth", "earlier_stt_cnt")
        ),
    )


def blocked_downstream(spark: SparkSession, source: str) -> DataFrame:
    """Measure the downstream work blocked by each failed transcription master.

    Each master is assigned only to its nearest failed ancestor, its *blocker*. The failed masters
    then form a much smaller graph, over which the totals are rolled up.
    """
    masters, jobs = read_tables(spark, source, "job_masters", "job_subs").values()
    blocker_graph = pin(_find_nearest_blockers(masters))
    users = jobs.filter("user_id IS NOT NULL").selectExpr(
        "job_master_id AS id", "user_id AS mark"
    )

    failed_masters = blocker_graph.filter("is_failed")
    root_paths = resolve_roots(failed_masters.select("id", "parent_id"))
    unrooted = failed_masters.join(root_paths.filter("NOT rooted"), "id", "left_semi")
    if unrooted.isEmpty():
        return _format_report(_compute_tree_totals(blocker_graph, users))

    # Removing the edges between cycle members makes each member the root of its own tree.
    cycle_members = pin(find_cycle_members(unrooted).join(failed_masters, "id"))
    acyclic_graph = blocker_graph.join(
        cycle_members.select("id", "circle_id"), "id", "left"
    ).withColumn("parent_id", expr("IF(circle_id IS NULL, parent_id, NULL)"))
    tree_totals = pin(_compute_tree_totals(acyclic_graph, users))
    cycle_totals = _compute_cycle_totals(cycle_members.join(tree_totals, "id")).join(
        _count_cycle_blocked_users(acyclic_graph, users), "id"
    )
    return _format_report(
        union_all([tree_totals.join(cycle_members, "id", "left_anti"), cycle_totals])
    )


def _find_nearest_blockers(masters: DataFrame) -> DataFrame:
    """Return masters that failed or have a failed ancestor.

    ``parent_id`` is the nearest failed ancestor and ``distance`` is the number of hops to it.
    """
    masters = masters.selectExpr(
        "id",
        "pre_job_id",
        "(process_code = 'STT' AND current_state = 'FAIL') IS TRUE AS is_failed",
        "current_state IS DISTINCT FROM 'COMPLETE' AS is_blocked",
    )
    parents = masters.selectExpr("id AS pre_job_id", "id AS parent_id")
    edges = lookup_join(masters, parents, ["pre_job_id"]).selectExpr(
        "id",
        "IF(is_failed, NULL, parent_id) AS parent_id",
        "is_failed",
        "1 AS distance",
    )
    blockers = (
        resolve_roots(edges, sums=["distance"], of_root=["is_failed"])
        .filter("rooted AND is_failed")
        .selectExpr(
            "id AS pre_job_id", "root_id AS parent_id", "distance + 1 AS distance"
        )
    )
    blocker_graph = lookup_join(masters, blockers, ["pre_job_id"]).drop("pre_job_id")
    return blocker_graph.filter("is_failed OR parent_id IS NOT NULL")


def _compute_tree_totals(blocker_graph: DataFrame, users: DataFrame) -> DataFrame:
    """Compute subtree metrics for each failed master. The graph must be acyclic."""
    descendants = blocker_graph.filter("parent_id IS NOT NULL")
    direct_totals = descendants.groupBy(expr("parent_id AS id")).agg(
        *exprs(
            "count(*) AS descendant_cnt",
            "count_if(is_blocked) AS blocked_cnt",
            "max(distance) AS reach",
        )
    )
    forest = blocker_graph.filter("is_failed").select("id", "parent_id", "distance")
    node_totals = forest.join(direct_totals, "id", "left").fillna(
        0, [*_COUNT_COLUMNS, "reach"]
    )
    totals = subtree_totals(node_totals, _COUNT_COLUMNS)
    blocked_users = lookup_join(
        users, descendants.filter("is_blocked"), ["id"], "inner"
    )
    blocked_users = blocked_users.selectExpr("parent_id AS id", "mark")
    return totals.join(
        count_distinct_in_subtrees(forest.join(totals, "id"), blocked_users), "id"
    )


def _compute_cycle_totals(cycle_members: DataFrame) -> DataFrame:
    """Compute counts and maximum depth for failed masters in a cycle from their subtree totals.

    Every node in or downstream of the cycle descends from each member. A member's ``place`` is its
    distance to the cycle's lowest id, so paths from subtrees at a lower ``place`` wrap around.
    """
    edges_to_min_id = cycle_members.selectExpr(
        "id", "IF(id = circle_id, NULL, parent_id) AS parent_id", "distance AS place"
    )
    cycle_members = cycle_members.join(
        resolve_roots(edges_to_min_id, sums=["place"]).select("id", "place"), "id"
    )
    cycle_members = with_group_totals(
        cycle_members,
        ["circle_id"],
        "sum(distance) AS length",
        "max(place + reach) AS farthest",
        *(f"sum({name} + 1) - 1 AS circle_{name}" for name in _COUNT_COLUMNS),
    )
    cycle_members = with_preceding_aggregate(
        cycle_members,
        "farthest_lower",
        "max",
        "place + reach",
        group=["circle_id"],
        order="place",
    )
    return cycle_members.selectExpr(
        "id",
        *(f"circle_{name} AS {name}" for name in _COUNT_COLUMNS),
        "greatest(farthest, farthest_lower + length) - place AS reach",
    )


def _count_cycle_blocked_users(acyclic_graph: DataFrame, users: DataFrame) -> DataFrame:
    """Count distinct blocked users in or downstream of each member's cycle.

    Users that appear only on the member itself are excluded from its count.
    """
    roots = resolve_roots(acyclic_graph, of_root=["circle_id"]).filter(
        "circle_id IS NOT NULL"
    )
    blocked = roots.join(acyclic_graph.filter("is_blocked"), "id", "left_semi")
    cycle_users = (
        lookup_join(users, blocked, ["id"], "inner")
        .groupBy("circle_id", "mark")
        .agg(expr("IF(min(id) = max(id), min(id), NULL) AS id"))
    )
    cycle_user_counts = cycle_users.groupBy("circle_id").agg(
        expr("count(*) AS everyone")
    )
    exclusive_user_counts = cycle_users.groupBy("id").agg(expr("count(*) AS own"))
    cycle_members = lookup_join(
        acyclic_graph.filter("circle_id IS NOT NULL"), cycle_user_counts, ["circle_id"]
    )
    return cycle_members.join(exclusive_user_counts, "id", "left").selectExpr(
        "id", "coalesce(everyone, 0) - coalesce(own, 0) AS mark_cnt"
    )


def _format_report(totals: DataFrame) -> DataFrame:
    return totals.selectExpr(
        "id AS job_master_id",
        *_COUNT_COLUMNS,
        "mark_cnt AS blocked_user_cnt",
        "reach AS max_depth",
    )
