"""Tests for physical plan properties that affect job scalability."""

import re
from threading import Lock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from clipscribe.jobs import JOBS
from tests.recognizers import LoggedCalls
from tests.small_workflow import history, job, make_small_workflow
from tests.support import (
    LARGE_DATA_CONF,
    TEST_SETTINGS,
    manifest,
    session_settings,
    write_tables,
)


@pytest.fixture
def plans_of(spark, data_dir, monkeypatch, capsys):
    """Run a job with the large-data config and return the plans of its writes and result."""
    dfs, original_write = [], DataFrameWriter.parquet

    def capture_and_write(writer, path):
        dfs.append(writer._df)
        original_write(writer, path)

    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    def run_job(name: str) -> list[str]:
        monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
        with session_settings(spark, LARGE_DATA_CONF):
            dfs.append(JOBS[name](spark, str(data_dir / "sf0.001")))
            return [get_plan(df) for df in dfs]

    return run_job


@pytest.fixture
def written_plans(spark, monkeypatch, capsys):
    """Capture the plan of every subsequent Parquet write, keyed by output path."""
    plans = {}
    original_write = DataFrameWriter.parquet
    capture_lock = Lock()

    def capture_and_write(writer, path):
        with capture_lock:
            writer._df.explain("formatted")
            plans[path] = capsys.readouterr().out
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return plans


def find_table_plan(table: str, plans: dict[str, str]) -> str:
    (plan,) = [
        plan for path, plan in plans.items() if re.search(rf"/{table}-\w+$", path)
    ]
    return plan


def find_broadcasts(plan: str) -> list[str]:
    """Return the input columns of every broadcast exchange."""
    return re.findall(r"^\(\d+\) BroadcastExchange\n(.*)", plan, re.MULTILINE)


def find_shuffles(plans: list[str]) -> list[str]:
    """Return the input columns and partitioning of every shuffle exchange."""
    return re.findall(r"^\(\d+\) Exchange\n(.*\n.*)", "".join(plans), re.MULTILINE)


def test_cycle_recognizes_once_and_avoids_single_partition_stages(plans_of):
    plans = plans_of("transcription_cycle")
    assert sum("MapInArrow" in plan for plan in plans) == 1
    assert sum("content#" in shuffle for shuffle in find_shuffles(plans)) == 1
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|BatchEvalPython", "".join(plans)
    )


def test_clips_are_filtered_before_shuffle(plans_of):
    (plan,) = [plan for plan in plans_of("transcribe_jobs") if "MapInArrow" in plan]
    assert re.findall(r"- (Exchange|\w+Join)", plan) == [
        "Exchange",
        "BroadcastHashJoin",
    ]


def test_content_scan_skips_files_without_requested_clips(spark, tmp_path):
    source = write_tables(tmp_path, **make_small_workflow())
    # Inject files with a non-binary content column, so any read of that column fails.
    for n in range(20):
        unreadable = pa.table({"url": [f"{n}", f"z{n}"], "content": [1.5, 2.5]})
        pq.write_table(unreadable, tmp_path / "audio_files.parquet" / f"zz{n}.parquet")
    with session_settings(spark, LARGE_DATA_CONF):
        assert JOBS["transcribe_jobs"](spark, source).first().state == "COMPLETE"


def test_rollups_aggregate_only_children_of_waiting_parents(plans_of):
    operators = re.findall(
        r"- (HashAggregate|\w+Join \w+)", plans_of("complete_segments")[0]
    )
    assert operators[-2:] == ["HashAggregate", "SortMergeJoin LeftSemi"]


def test_drain_queue_locates_clips_once_and_does_not_rescan_transcripts(plans_of):
    plans = plans_of("drain_queue")
    assert sum("audio_files" in plan and "content#" not in plan for plan in plans) == 1
    assert all(
        len(set(re.findall(r"data/(\d+)/clip_texts", plan))) <= 1 for plan in plans
    )


def test_queue_pushes_down_filters_and_parses_each_manifest_once(plans_of):
    plan = plans_of("rejected_jobs")[0]
    assert "EqualTo(process_code,STT), In(state, [FAIL,WAIT])" in plan
    assert plan.count("from_json(") == 1


@pytest.mark.parametrize(
    "name",
    [
        "fetch_clip_audio",
        "pending_audio_volume",
        "unreferenced_audio",
        "recognize_long_running",
    ],
)
def test_audio_content_is_not_shuffled(plans_of, name):
    assert not any("content#" in shuffle for shuffle in find_shuffles(plans_of(name)))


def test_streaming_cycle_does_not_broadcast_batch_or_waiting_parents(
    spark, tmp_path, written_plans
):
    source = write_tables(tmp_path, **make_small_workflow())
    assert JOBS["transcribe_arriving_jobs"](spark, source).first().state == "COMPLETE"
    job_tables = ["job_subs", "job_masters", "job_sub_histories"]
    for table in ("offered_jobs", *job_tables, "waiting_jobs"):
        assert "Broadcast" not in find_table_plan(table, written_plans), table
    for table, column in {"queue": "to_lang", "job_sub_results": "_key_bit"}.items():
        (broadcast_cols,) = find_broadcasts(find_table_plan(table, written_plans))
        assert column in broadcast_cols and not re.search(
            "_new|value|manifest_text", broadcast_cols
        )
    assert "section_id" not in "".join(
        find_broadcasts(find_table_plan("promotions", written_plans))
    )


def test_drain_queue_retries_clips_without_rescanning_audio_table(
    spark, tmp_path, written_plans
):
    tables = make_small_workflow(
        job_subs=[job(1), job(2)], job_sub_histories=history(3)
    )
    tables["job_subs"].append(job(job_master_id=21))
    tables["job_masters"].append(
        tables["job_masters"][0] | {"id": 21, "pre_job_id": 11}
    )
    tables["job_sub_results"].append(
        {"job_master_id": 11, "job_sub_id": 1, "value": manifest("c")}
    )
    # Inject a file with invalid audio to force retries.
    tables["audio_files"].append({"url": "c", "content": b"noise"})
    source = write_tables(tmp_path / "in", **tables)
    calls = LoggedCalls(tmp_path / "calls")
    jobs_df = JOBS["drain_queue"](
        spark, source, None, TEST_SETTINGS.but(recognizer=calls)
    )
    actual = sorted(
        map(tuple, jobs_df.select("state", "attempt_cnt", "history_cnt").collect())
    )
    assert actual == [("COMPLETE", 1, 2), ("COMPLETE", 1, 2), ("FAIL", 3, 6)]
    assert calls.count() == 4
    plans = written_plans.values()
    assert (
        sum("audio_files.parquet" in plan and "content#" in plan for plan in plans) == 2
    )
    assert "".join(plans).count("job_sub_histories.parquet") == 2


def test_deferred_job_batch_scans_history_once(spark, tmp_path, written_plans):
    source = write_tables(
        tmp_path, **make_small_workflow(job_sub_histories=history(1, 2))
    )
    (row,) = JOBS["transcribe_when_ready"](spark, source).collect()
    assert (row.status, row.state, row.history_cnt) == ("PROCESSED", "COMPLETE", 4)
    assert "".join(written_plans.values()).count("job_sub_histories.parquet") == 1
