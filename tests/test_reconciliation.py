"""Tests for reconciling jobs that are updated or deleted during a transcription cycle."""

from datetime import datetime

import pytest

from clipscribe.model import TABLE_SPECS
from clipscribe.plans import reconciliation
from clipscribe.plans.cycle import CYCLE_TABLES
from clipscribe.plans.reconciliation import reconcile_concurrent_edits
from clipscribe.statements import build_statement
from tests.odd_workflow import make_edge_case_workflow
from tests.row_model import RowModel
from tests.small_workflow import history, job, make_small_workflow
from tests.support import (
    TEST_SETTINGS,
    append_parquet_file,
    assert_same_rows,
    collect_rows,
    run_sql,
    read_stored_rows,
    write_tables,
)

EARLIER = datetime(2029, 12, 1)
LATER = datetime(2031, 1, 1)


class ConcurrentEditModel(RowModel):
    """Reference model that applies job edits between selecting the queue and recording outcomes."""

    def __init__(self, tables, edited_jobs):
        super().__init__(tables)
        self.edited = {(row["job_master_id"], row["id"]): row for row in edited_jobs}

    def _queue(self, one_per_master):
        queue = list(super()._queue(one_per_master))
        snapshot = self.tables["job_subs"]
        self.tables["job_subs"] = self.edited
        return [
            entry for entry in queue if self.edited.get(entry[0]) == snapshot[entry[0]]
        ]


def change(op, **columns):
    row = job(**columns)
    row |= {"job_sub_id": row["id"], "change_id": 1, "op": op, "changed_at": EARLIER}
    return {name: row.get(name) for name in TABLE_SPECS["job_sub_changes"].columns}


@pytest.mark.parametrize("has_feed", [True, False])
def test_output_tables_match_reference_model(spark, tmp_path, has_feed):
    tables = make_edge_case_workflow(seed=2)
    for change_id, row in enumerate(tables["job_subs"][::3], 10_000):
        edit = change("UPDATE" if change_id % 2 else "DELETE", **row)
        tables["job_sub_changes"].append(
            edit | {"change_id": change_id, "changed_at": LATER}
        )
    if not has_feed:
        tables["job_sub_changes"] = []
    source = write_tables(tmp_path / "in", **tables)
    jobs = collect_rows(
        reconcile_concurrent_edits(spark, source, str(tmp_path / "out"))
    )

    merge_sql = (
        f"SELECT * EXCLUDE (merge_action) FROM ({build_statement('merge_job_changes')})"
    )
    model = ConcurrentEditModel(tables, run_sql(merge_sql, source))
    recorded = model.cycle(TEST_SETTINGS.run_time)
    output_tables = read_stored_rows(
        spark, tmp_path / "out", *CYCLE_TABLES, "conflicting_jobs"
    )
    for name in CYCLE_TABLES:
        assert_same_rows(output_tables[name], model.rows(name))
    assert len(jobs) == len(run_sql(build_statement("transcribe_jobs"), source))
    assert sum(row["verdict"] == "RECORDED" for row in jobs) == len(recorded) > 0
    assert len(output_tables["conflicting_jobs"]) == len(jobs) - len(recorded)
    assert bool(output_tables["conflicting_jobs"]) == has_feed


@pytest.mark.parametrize(
    ("edit", "verdict", "state", "history_cnt", "master_state", "segment_state"),
    [
        (change("DELETE"), "DELETED", None, 1, "WAIT", None),
        (change("UPDATE", process_code="STT "), "EDITED", "WAIT", 1, "WAIT", "WAIT"),
        (change("UPDATE"), "RECORDED", "COMPLETE", 3, "COMPLETE", "COMPLETE"),
    ],
)
def test_detects_concurrent_change_during_recognition(
    spark,
    tmp_path,
    monkeypatch,
    edit,
    verdict,
    state,
    history_cnt,
    master_state,
    segment_state,
):
    tables = make_small_workflow(
        job_subs=[job(updated_datetime=EARLIER)], job_sub_histories=history(1)
    )
    source = write_tables(tmp_path, **tables)
    transcribe = reconciliation.transcribe_queue

    def transcribe_and_edit(*args):
        result = transcribe(*args)
        append_parquet_file(tmp_path, "job_sub_changes", [edit])
        return result

    monkeypatch.setattr(reconciliation, "transcribe_queue", transcribe_and_edit)
    (row,) = reconcile_concurrent_edits(spark, source).collect()
    assert (row.outcome, row.verdict, row.state) == ("COMPLETE", verdict, state)
    assert (row.history_cnt, row.master_state) == (history_cnt, master_state)
    assert row.segment_state == row.section_state == row.assignee_state == segment_state
    assert (row.value is not None) == (verdict == "RECORDED")


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert reconcile_concurrent_edits(spark, write_tables(tmp_path)).isEmpty()
