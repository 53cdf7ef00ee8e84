"""Test that streaming results match batch results regardless of order, batching and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from clipscribe.jobs import JOBS
from clipscribe.model import TABLE_SPECS
from clipscribe.plans.cycle import CYCLE_TABLES
from clipscribe.sources import output
from clipscribe.statements import build_statement
from clipscribe.streaming.cycles import transcribe_arriving_jobs
from clipscribe.streaming.runner import ROCKSDB_STATE_STORE_CONF, TriggerConfig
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
    run_sql,
    session_settings,
    inject_crash_at_version,
    read_stored_rows,
    make_wav,
    write_tables,
)

STREAMED_TABLES = {
    "stream_job_states": ["job_sub_changes"],
    "stream_assignee_progress": ["job_sub_changes"],
    "stream_job_throughput": ["job_sub_changes"],
    "stream_late_manifests": ["job_subs", "job_sub_results"],
    "stream_audio_readiness": ["audio_files"],
    "stream_section_progress": ["job_masters"],
    "stream_transcript_assembly": ["recognition_events"],
    "stream_operation_deadlines": ["recognition_events"],
    "stream_error_bursts": ["recognition_events"],
}
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def event(event_id, kind, offset_minutes, operation=None, **columns):
    event_time = TEST_SETTINGS.run_time + timedelta(minutes=offset_minutes)
    ids = {"event_id": event_id, "operation_id": operation or event_id}
    return (
        ids
        | {"kind": kind, "event_time": event_time, "received_at": event_time}
        | columns
    )


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends events, runs a stream and returns selected output columns."""
    source = write_tables(
        tmp_path / "in", **make_small_workflow(job_subs=[job(state="PROGRESS")])
    )

    def run_stream(job_name, columns, *events):
        append_parquet_file(tmp_path / "in", "recognition_events", list(events))
        result_df = JOBS[job_name](spark, source, str(tmp_path / "out"))
        return sorted(map(tuple, result_df.select(columns).collect()))

    return run_stream


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_matches_batch_with_unordered_input_and_restarts(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(output, "MAX_LAYERS", 2)
    tables = make_edge_case_workflow(seed=6)
    source = tmp_path / "in"
    for table in TABLE_SPECS:
        random.Random(0).shuffle(tables[table])
        if table not in STREAMED_TABLES[name]:
            append_parquet_file(source, table, tables[table])

    def run_stream(*chunks):
        for table in STREAMED_TABLES[name]:
            for chunk in chunks:
                append_parquet_file(source, table, tables[table][chunk::5])
        with session_settings(spark, ROCKSDB_STATE_STORE_CONF):
            return JOBS[name](
                spark, str(source), str(tmp_path / "out"), pace=ONE_FILE_PER_BATCH
            )

    run_stream(0)
    for chunk, published in [(1, False), (2, True)]:
        if name == "stream_late_manifests":
            run_stream(chunk)
            continue
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            inject_crash_at_version(patch, chunk + 1, published)
            run_stream(chunk)
    result = collect_rows(run_stream(3, 4))
    assert result
    assert_same_rows(result, run_sql(build_statement(name), source))


@pytest.mark.parametrize(
    ("name", "side_table", "condition"),
    [
        (
            "stream_job_states",
            "unusable_changes",
            "op IS NULL OR op = 'update' OR job_master_id + job_sub_id IS NULL",
        ),
        (
            "stream_job_throughput",
            "late_changes",
            "op IN ('INSERT', 'UPDATE') AND process_code = 'STT' AND project_id IS NOT NULL"
            " AND received_at - changed_at > INTERVAL 1 HOUR",
        ),
    ],
)
def test_rejected_changes_are_written_to_side_table(
    spark, tmp_path, name, side_table, condition
):
    source = write_tables(tmp_path / "in", **make_edge_case_workflow(seed=6))
    JOBS[name](spark, source, str(tmp_path / "out"))
    rejected_rows = read_stored_rows(spark, tmp_path / "out", side_table)[side_table]
    assert rejected_rows
    assert_same_rows(
        rejected_rows, run_sql(f"FROM job_sub_changes WHERE {condition}", source)
    )


@pytest.mark.usefixtures("both_plans")
def test_late_error_merges_two_bursts(deliver):
    def get_bursts_after(*minutes):
        errors = [
            event(m, "DONE", m, error_code="QUOTA", url="ab"[m % 2]) for m in minutes
        ]
        return deliver("stream_error_bursts", ["error_cnt", "url_cnt"], *errors)

    assert get_bursts_after(2, 7, 30) == [(1, 1), (1, 1), (1, 1)]
    assert get_bursts_after(4, 7) == [(1, 1), (3, 2)]
    assert get_bursts_after(1) == [(1, 1), (4, 2)]


def test_processing_time_trigger_keeps_running_and_reads_new_files(spark, tmp_path):
    source = write_tables(tmp_path / "in")
    target = tmp_path / "out"
    stream = JOBS["stream_operation_deadlines"]

    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while not (target / f"versions/{version}.json").exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream, spark, source, str(target), TriggerConfig(every="1 second")
        )
        try:
            wait_for_version(1)
            append_parquet_file(
                tmp_path / "in", "recognition_events", [event(1, "SUBMIT", 0)]
            )
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    (verdict,) = read_stored_rows(spark, target, "operation_verdicts")[
        "operation_verdicts"
    ]
    assert verdict["verdict"] == "RUNNING"


def test_operation_times_out_and_late_response_corrects_verdict(deliver):
    def get_verdicts_after(*events):
        return deliver("stream_operation_deadlines", ["verdict"], *events)

    assert get_verdicts_after(event(1, "SUBMIT", 0), event(2, "POLL", 10)) == [
        ("RUNNING",)
    ]
    assert get_verdicts_after(event(3, None, 11)) == [("TIMED_OUT",)]
    assert get_verdicts_after(event(4, "DONE", 10, operation=1)) == [("ON_TIME",)]


@pytest.mark.usefixtures("both_plans")
def test_out_of_order_event_retracts_assembled_transcript(deliver):
    def get_transcripts_after(*events):
        return deliver("stream_transcript_assembly", ["value"], *events)

    expected = [('[{"index":0,"sttText":""}]',)]
    assert get_transcripts_after(event(1, "DONE", 5, url="a")) == expected
    assert (
        get_transcripts_after(event(2, "SUBMIT", 0, operation=1, url="another")) == []
    )
    assert get_transcripts_after(event(3, "DONE", 9, url="a")) == expected


@pytest.mark.usefixtures("both_plans")
def test_streaming_cycles_match_single_cycle_over_all_sub_jobs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(output, "MAX_LAYERS", 3)
    tables = make_edge_case_workflow(seed=4)
    source = write_tables(tmp_path / "in", **tables)
    arrivals = tmp_path / "arrivals"
    recognizer = LoggedCalls(tmp_path / "calls")

    def run_stream(jobs):
        append_parquet_file(arrivals, "job_subs", jobs)
        settings = TEST_SETTINGS.but(recognizer=recognizer)
        target = str(tmp_path / "out")
        return transcribe_arriving_jobs(
            spark, source, target, settings, arrivals=str(arrivals)
        )

    for chunk, published in [(0, False), (1, True)]:
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            inject_crash_at_version(patch, chunk + 1, published)
            run_stream(tables["job_subs"][chunk::2])
    calls_before_replay = recognizer.count()
    processed = collect_rows(run_stream(tables["job_subs"] * 2))
    assert recognizer.count() == calls_before_replay

    model = RowModel(tables)
    outcomes = model.cycle(TEST_SETTINGS.run_time, one_per_master=False)
    assert_same_rows(processed, map(model.record, outcomes))
    for name, rows in read_stored_rows(spark, tmp_path / "out", *CYCLE_TABLES).items():
        assert_same_rows(rows, model.rows(name))


def test_new_jobs_are_stored_and_master_takes_state_of_highest_job_id(spark, tmp_path):
    source = write_tables(
        tmp_path / "in", **make_small_workflow(manifest("late"), job_subs=[])
    )

    def run_stream(*jobs):
        append_parquet_file(tmp_path / "new", "job_subs", list(jobs))
        target = str(tmp_path / "out")
        arrivals = str(tmp_path / "new")
        transcribe_arriving_jobs(spark, source, target, arrivals=arrivals)

    run_stream(job(2), job(3, job_master_id=21))
    append_parquet_file(
        tmp_path / "in", "audio_files", [{"url": "late", "content": make_wav("now")}]
    )
    run_stream(job(1))
    stored = read_stored_rows(spark, tmp_path / "out", "job_subs", "job_masters")
    states = {row["id"]: row["state"] for row in stored["job_subs"]}
    assert states == {1: "COMPLETE", 2: "FAIL", 3: "WAIT"}
    assert stored["job_masters"][0]["current_state"] == "FAIL"


def test_reads_new_source_rows_after_batch_count_exceeds_max_layers(spark, tmp_path):
    tables, last_index = make_small_workflow(), output.MAX_LAYERS + 5
    masters = [
        tables["job_masters"][0] | {"id": 100 + n} for n in range(last_index + 1)
    ]
    tables |= {"job_masters": masters[:last_index], "job_subs": []}
    source = write_tables(tmp_path / "in", **tables)
    target = str(tmp_path / "out")
    stream = partial(
        transcribe_arriving_jobs, spark, source, target, pace=ONE_FILE_PER_BATCH
    )
    for master in masters[2:last_index]:
        append_parquet_file(
            tmp_path / "in", "job_subs", [job(job_master_id=master["id"])]
        )
    stream()

    recording = {"job_master_id": 11, "job_sub_id": 1, "value": manifest("b")}
    append_parquet_file(tmp_path / "in", "job_sub_results", [recording])
    append_parquet_file(
        tmp_path / "in", "job_masters", [masters[last_index] | {"pre_job_id": 11}]
    )
    append_parquet_file(
        tmp_path / "in", "job_subs", [job(job_master_id=100 + last_index)]
    )
    assert [row["state"] for row in collect_rows(stream())] == ["COMPLETE"] * (
        last_index - 1
    )
    stored = read_stored_rows(spark, tmp_path / "out", "job_masters", "job_sub_results")
    assert (
        len(stored["job_masters"]) == len(stored["job_sub_results"]) == last_index + 1
    )


def test_job_selection_uses_stored_tables(spark, tmp_path):
    transcript = JOB | {"value": "[]"}
    tables = make_small_workflow(
        job_subs=[job(1, "COMPLETE")], job_sub_results=[transcript]
    )
    source = write_tables(tmp_path / "in", **tables)
    target = str(tmp_path / "out")
    stream = partial(
        transcribe_arriving_jobs, spark, source, target, arrivals=f"{tmp_path}/new"
    )
    append_parquet_file(tmp_path / "new", "job_subs", [job(2), job(3, "PROGRESS")])
    assert stream().isEmpty()

    append_parquet_file(
        tmp_path / "in", "job_sub_results", make_small_workflow()["job_sub_results"]
    )
    assert stream().count() == 1
    append_parquet_file(tmp_path / "new", "job_subs", [job(1), job(2)])
    (row,) = collect_rows(stream())
    assert (row["job_sub_id"], row["state"], row["history_cnt"]) == (2, "COMPLETE", 2)
    stored = read_stored_rows(
        spark, target, "job_sub_results", "section_users", "waiting_jobs"
    )
    assert transcript | {"updated_datetime": None} in stored["job_sub_results"]
    assert (
        stored["section_users"][0]["current_state"] == "WAIT"
        and not stored["waiting_jobs"]
    )
