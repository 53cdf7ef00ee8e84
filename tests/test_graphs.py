"""Tests for lineage, blocked downstream jobs and shared audio on deep and cyclic graphs."""

import random
from collections import defaultdict

import pytest

from clipscribe.jobs import JOBS
from clipscribe.operators.chains import connected_components
from clipscribe.plans.manifests import shared_audio_groups
from clipscribe.statements import build_statement
from tests.odd_workflow import make_edge_case_workflow
from tests.support import assert_same_rows, collect_rows, run_sql, write_tables


def make_cyclic_masters(seed: int) -> dict[str, list[dict]]:
    """Build a job graph with random IDs: cycles of varied length, a long chain and subtrees."""
    rng = random.Random(seed)
    parents = []
    for length in (1, 1, 2, 3, 7, 40):
        parents += [len(parents) + (n + 1) % length for n in range(length)]
    parents += [-1, None, *range(len(parents) + 1, len(parents) + 300)]
    for n in range(len(parents), 900):
        parents.append(rng.choice([n - 1, rng.randrange(n), rng.randrange(54)]))
    ids = rng.sample(range(-5000, 5000), len(parents) + 1)
    masters = [
        {
            "id": ids[n],
            "pre_job_id": None if parent is None else ids[parent],
            "process_code": rng.choice(["STT", "STT", "REC", None]),
            "current_state": rng.choice(["FAIL", "FAIL", "COMPLETE", None]),
        }
        for n, parent in enumerate(parents)
    ]
    jobs = [
        {
            "job_master_id": master,
            "id": n,
            "user_id": rng.choice([None, n, master, master % 50]),
        }
        for master in ids
        for n in range(rng.randrange(3))
    ]
    return {"job_masters": masters, "job_subs": jobs}


def expected_components(edges) -> dict:
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.parametrize("name", ["job_lineage", "blocked_downstream"])
def test_graph_traversal_matches_reference_sql(spark, tmp_path, name, seed):
    source = write_tables(tmp_path, **make_cyclic_masters(seed))
    assert_same_rows(
        collect_rows(JOBS[name](spark, source)), run_sql(build_statement(name), source)
    )


def test_connected_components_on_path_star_and_random_edges(spark):
    rng = random.Random(1)
    path = rng.sample(range(500), 500)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(600, 900))]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)
    ]
    expected = expected_components(edges)
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    labels = {row.id: row.group_id for row in components_df.collect()}
    assert {node: labels.get(node, node) for node in expected} == expected


@pytest.mark.parametrize("kind", ["sf0.01", "odd rows", "no rows"])
def test_shared_audio_groups_match_reference_components(
    spark, data_dir, tmp_path, kind
):
    tables = make_edge_case_workflow(seed=1) if kind == "odd rows" else {}
    source = (
        str(data_dir / kind) if kind == "sf0.01" else write_tables(tmp_path, **tables)
    )
    ids_by_url = defaultdict(list)
    for clip in run_sql(build_statement("manifest_clips"), source):
        if clip["url"] is not None:
            ids_by_url[clip["url"]].append(clip["job_master_id"])
    labels = expected_components(
        (ids[0], other) for ids in ids_by_url.values() for other in ids
    )
    expected = [
        {
            "job_master_id": master_id,
            "group_id": group_id,
            "recording_cnt": list(labels.values()).count(group_id),
            "url_cnt": sum(labels[ids[0]] == group_id for ids in ids_by_url.values()),
        }
        for master_id, group_id in labels.items()
    ]
    assert_same_rows(collect_rows(shared_audio_groups(spark, source)), expected)
