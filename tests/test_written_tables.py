"""Test the output tables and files written by the maintenance jobs."""

import json
from collections import defaultdict

import pytest

from clipscribe.model import JOB, JOB_TABLES
from clipscribe.plans.change_feed import merge_job_changes
from clipscribe.plans.failures import fail_jobs, release_stale_claims
from clipscribe.plans.history import renumber_history
from clipscribe.plans.imports import load_export
from clipscribe.plans.long_running import finish_long_running_jobs
from clipscribe.plans.manifests import parse_manifests
from clipscribe.plans.transcripts import export_document_transcripts
from tests import small_workflow as small
from tests.odd_workflow import make_edge_case_workflow
from tests.support import (
    TEST_SETTINGS,
    assert_same_rows,
    collect_rows,
    read_stored_rows,
    write_tables,
)

INPUT_TABLES = make_edge_case_workflow(seed=5)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"), **INPUT_TABLES)


def test_renumbering_preserves_rows_and_order_and_is_idempotent(
    spark, source, tmp_path
):
    def renumber_per_job(rows):
        histories = defaultdict(list)
        for row in sorted(rows, key=lambda row: row["id"]):
            histories[row["job_master_id"], row["job_sub_id"]].append(row)
        return [
            row | {"id": n}
            for group in histories.values()
            for n, row in enumerate(group, 1)
        ]

    assert not renumber_history(spark, source, str(tmp_path)).isEmpty()
    repaired = read_stored_rows(spark, tmp_path, "job_sub_histories")[
        "job_sub_histories"
    ]
    assert_same_rows(repaired, renumber_per_job(INPUT_TABLES["job_sub_histories"]))
    assert renumber_history(spark, str(tmp_path)).isEmpty()


def test_change_feed_merge_is_idempotent(spark, source, tmp_path):
    merged_df = merge_job_changes(spark, source, str(tmp_path)).drop("merge_action")
    stored = read_stored_rows(spark, tmp_path, "job_subs", "unusable_changes")
    assert_same_rows(stored["job_subs"], collect_rows(merged_df))
    rerun_df = merge_job_changes(spark, str(tmp_path)).drop("merge_action")
    assert_same_rows(collect_rows(rerun_df), stored["job_subs"])
    invalid_changes = [
        row
        for row in INPUT_TABLES["job_sub_changes"]
        if row["op"] in ("update", None) or None in (row[name] for name in JOB)
    ]
    assert_same_rows(stored["unusable_changes"], invalid_changes)


def test_second_stale_claim_release_returns_only_rejected_rows(spark, source, tmp_path):
    first_run_rows = collect_rows(release_stale_claims(spark, source, str(tmp_path)))
    rejected_rows = [row for row in first_run_rows if row["fail_id"] is None]
    assert len(rejected_rows) < len(first_run_rows)
    assert_same_rows(
        collect_rows(release_stale_claims(spark, str(tmp_path))), rejected_rows
    )


def test_fail_request_with_history_id_conflict_is_reported_and_not_applied(
    spark, tmp_path
):
    tables = small.make_small_workflow(
        job_sub_histories=small.history(2), fail_requests=[small.JOB] * 2
    )
    source = write_tables(tmp_path / "in", **tables)
    fail_jobs(spark, source, str(tmp_path / "out"))
    stored = read_stored_rows(spark, tmp_path / "out", *JOB_TABLES, "refused_requests")
    assert stored.pop("refused_requests") == [small.JOB | {"taken_history_id": 2}]
    assert stored == read_stored_rows(spark, source, *JOB_TABLES)


def test_finishing_running_job_appends_one_history_row_after_max_id(spark, tmp_path):
    response = {
        "event_id": 1,
        "operation_id": 1,
        "kind": "DONE",
        "event_time": TEST_SETTINGS.run_time,
    }
    tables = small.make_small_workflow(
        job_subs=[small.job(state="PROGRESS")],
        job_sub_histories=small.history(1, 3),
        recognition_events=[response | {"url": "a"}],
    )
    finish_long_running_jobs(
        spark, write_tables(tmp_path / "in", **tables), str(tmp_path / "out")
    )
    stored = read_stored_rows(spark, tmp_path / "out", *JOB_TABLES)
    assert (
        stored["job_subs"][0]["state"]
        == stored["job_masters"][0]["current_state"]
        == "COMPLETE"
    )
    states = {row["id"]: row["state"] for row in stored["job_sub_histories"]}
    assert states == {1: "FAIL", 3: "FAIL", 4: "COMPLETE"}
    assert '[{"index":0,"sttText":""}]' in [
        row["value"] for row in stored["job_sub_results"]
    ]


def test_unreadable_manifests_are_quarantined_with_raw_text(spark, source, tmp_path):
    unreadable_df = parse_manifests(spark, source, str(tmp_path)).filter(
        "status = 'UNREADABLE'"
    )
    texts = {
        (r["job_master_id"], r["job_sub_id"]): r["value"]
        for r in INPUT_TABLES["job_sub_results"]
    }
    expected = [
        key | {"raw_text": texts[*key.values()]}
        for key in collect_rows(unreadable_df.select(JOB))
    ]
    assert expected
    assert_same_rows(
        read_stored_rows(spark, tmp_path, "unreadable_manifests").popitem()[1], expected
    )


def test_export_overwrites_only_partitions_of_exported_projects(
    spark, source, tmp_path
):
    other_partition_file = tmp_path / "project_id=777" / "part.json"
    other_partition_file.parent.mkdir()
    other_partition_file.write_text("{}\n")
    export_document_transcripts(spark, source, str(tmp_path))
    documents = collect_rows(export_document_transcripts(spark, source, str(tmp_path)))
    exported = [
        json.loads(line) | {"project_id": int(file.parent.name.partition("=")[2])}
        for file in tmp_path.glob("*/*.json")
        for line in file.read_bytes().splitlines()
    ]
    assert_same_rows(exported, [*documents, {"project_id": 777}])


def test_load_export_maps_fields_by_name_and_quarantines_raw_invalid_lines(
    spark, tmp_path
):
    # These invalid lines are synthetic test data.
    invalid_lines = [
        '{"id":2,"user_id":"unknown"}',
        '{"id":3.5}',
        '{"id":9223372036854775808}',
        '{"id":4,"created_datetime":"soon"}',
        '{"id":5',
        '{"id":6,"state":{"code":"WAIT"}}',
        '{"id":7,"reject_state":0}',
        '[{"id":8},{"id":9}]',
        "[]",
        "null",
    ]
    valid_row = {
        "reject_comment": " a\nb ",
        "state": "",
        "id": 2**63 - 1,
        "job_master_id": 1,
    }
    line = json.dumps(
        valid_row | {"created_datetime": "2029-03-11T02:30:00.000001", "other": []}
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "jobs.json").write_text("\n".join([line, *invalid_lines]))

    (row,) = collect_rows(
        load_export(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    )
    assert row.pop("created_datetime").isoformat() == "2029-03-11T02:30:00.000001"
    assert {
        name: value for name, value in row.items() if value is not None
    } == valid_row
    quarantined_rows = read_stored_rows(spark, tmp_path / "out", "unfit_lines")[
        "unfit_lines"
    ]
    assert sorted(row["raw_text"] for row in quarantined_rows) == sorted(invalid_lines)
