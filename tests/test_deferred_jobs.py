"""Jobs, masters and manifests give the same result whether they arrive in one batch or several."""

import pytest
from pyspark.errors import StreamingQueryException

from clipscribe.model import JOB_TABLES
from clipscribe.sources import output
from clipscribe.streaming.deferred import STREAMING_TABLES, transcribe_when_ready
from tests.odd_workflow import make_edge_case_workflow
from tests.recognizers import LoggedCalls
from tests.row_model import RowModel
from tests.small_workflow import JOB, job, make_small_workflow
from tests.support import (
    TEST_SETTINGS,
    append_parquet_file,
    assert_same_rows,
    manifest,
    collect_rows,
    inject_crash_at_version,
    read_stored_rows,
    write_tables,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Append input rows, run the stream until it has caught up, and return its jobs."""
    source = str(tmp_path / "in")
    target = str(tmp_path / "out")
    arrivals_dir = tmp_path / "new"

    def run(settings=TEST_SETTINGS, **tables):
        for name in STREAMING_TABLES:
            append_parquet_file(arrivals_dir, name, tables.get(name, []))
        jobs_df = transcribe_when_ready(
            spark, source, target, settings, arrivals=str(arrivals_dir)
        )
        return jobs_df.orderBy("job_master_id", "job_sub_id")

    return run


def test_interrupted_batches_match_single_cycle_output(
    spark, tmp_path, monkeypatch, deliver
):
    monkeypatch.setattr(output, "MAX_LAYERS", 2)
    tables = make_edge_case_workflow(seed=2)
    write_tables(tmp_path / "in", **tables)
    batch_key_fns = {
        "job_subs": lambda row: row["job_master_id"] + row["id"],
        "job_masters": lambda row: row["id"] // 2,
        "job_sub_results": lambda row: row["job_master_id"],
    }

    def make_batch(batch_id):
        return {
            name: [r for r in tables[name] if batch_key_fns[name](r) % 3 == batch_id]
            for name in batch_key_fns
        }

    deliver(**make_batch(0))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_crash_at_version(patch, 2, published=False)
        deliver(**make_batch(1))
    jobs = collect_rows(deliver(**make_batch(2)))

    model = RowModel(tables)
    outcomes = model.cycle(TEST_SETTINGS.run_time, one_per_master=False)
    assert {row["status"] for row in jobs} == {"PROCESSED", "REJECTED", "UNMATCHED"}
    assert_same_rows(
        [row for row in jobs if row["status"] == "PROCESSED"],
        [model.record(key) | {"status": "PROCESSED"} for key in outcomes],
    )
    for name, rows in read_stored_rows(spark, tmp_path / "out", *JOB_TABLES).items():
        assert_same_rows(rows, model.rows(name))


def test_late_result_is_used_as_manifest_without_overwriting_outcome(
    spark, tmp_path, deliver
):
    input_tables = make_small_workflow()
    recognizer = LoggedCalls(tmp_path / "calls")
    write_tables(tmp_path / "in", **input_tables)
    settings = TEST_SETTINGS.but(recognizer=recognizer)
    downstream_master = input_tables["job_masters"][0] | {
        "id": 30,
        "pre_job_id": 20,
        "segment_id": 2,
    }
    input_tables["job_masters"].append(downstream_master)
    input_tables["job_subs"].append(job(job_master_id=30))
    statuses = [
        row["status"] for row in collect_rows(deliver(settings, **input_tables))
    ]
    assert statuses == ["PROCESSED", "UNMATCHED"]

    late_batch = {
        "job_subs": [job()],
        "job_sub_results": [JOB | {"value": manifest("b")}],
    }
    first, second = collect_rows(deliver(settings, **late_batch))
    assert "en-US:it" in first["value"] and "en-US:two" in second["value"]
    assert (first["history_cnt"], second["history_cnt"], recognizer.count()) == (
        2,
        2,
        2,
    )
    output_tables = read_stored_rows(
        spark, tmp_path / "out", "section_users", "waiting_jobs"
    )
    assert (
        output_tables["section_users"][0]["current_state"] == "COMPLETE"
        and not output_tables["waiting_jobs"]
    )
