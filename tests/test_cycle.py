"""Test the cycle against the row-by-row reference model and on edge cases."""

import json
import shutil
from datetime import timedelta
from functools import partial
from itertools import count

import pytest

from clipscribe.errors import SetupError
from clipscribe.model import CONTENT_TABLES, TABLE_SPECS
from clipscribe.plans.completion import completion_cascade
from clipscribe.plans.consolidation import consolidate_tables
from clipscribe.plans.cycle import CYCLE_TABLES, run_cycle
from clipscribe.plans.queue import next_job_pages
from clipscribe.plans.retries import drain_queue, retry_after_cycle
from clipscribe.settings import configure
from clipscribe.sources.output import Draft
from tests.odd_workflow import make_edge_case_workflow
from tests.recognizers import CrashOnceRecognizer, LoggedCalls
from tests.row_model import RowModel
from tests.small_workflow import history, job, make_small_workflow
from tests.support import (
    TEST_SETTINGS,
    append_parquet_file,
    assert_same_rows,
    manifest,
    collect_rows,
    read_stored_rows,
    make_wav,
    write_tables,
)

NOW = TEST_SETTINGS.run_time


@pytest.fixture
def after_cycle(spark, tmp_path):
    def run(tables, settings=TEST_SETTINGS):
        run_cycle(
            spark,
            write_tables(tmp_path / "in", **tables),
            str(tmp_path / "out"),
            settings,
        )
        return read_stored_rows(
            spark, tmp_path / "out", *CYCLE_TABLES, "rejected_jobs", "run_summary"
        )

    return run


def assert_tables_match(actual, model):
    for name in CYCLE_TABLES:
        assert_same_rows(actual[name], model.rows(name))


def get_job_result(tables):
    (value,) = [
        row["value"] for row in tables["job_sub_results"] if row["job_master_id"] == 20
    ]
    return value


def get_job_history(tables):
    return sorted(
        (r["id"], r["state"], r["reject_state"]) for r in tables["job_sub_histories"]
    )


@pytest.mark.parametrize("one_per_master", [True, False])
@pytest.mark.usefixtures("both_plans")
def test_output_tables_match_reference_model(after_cycle, one_per_master):
    tables = make_edge_case_workflow(seed=2)
    model = RowModel(tables)
    assert set(model.cycle(NOW, one_per_master).values()) == {"COMPLETE", "FAIL"}
    assert_tables_match(
        after_cycle(tables, TEST_SETTINGS.but(one_per_master=one_per_master)), model
    )


def test_last_job_completes_all_parents_and_preserves_clip_order(after_cycle):
    indexed_urls = [(2, "b"), (None, "a"), (2, "b")]
    clips = [
        {"index": index, "audioFile": {"filePath": url}} for index, url in indexed_urls
    ]
    manifest_json = json.dumps({"audioResultBySegment": clips})
    tables = after_cycle(
        make_small_workflow(manifest_json, job_sub_histories=history(1, 2))
    )
    transcripts = [
        (entry["index"], entry["sttText"])
        for entry in json.loads(get_job_result(tables))
    ]
    assert transcripts == [(2, "en-US:two"), (0, "en-US:it's"), (2, "en-US:two")]
    assert "'" not in get_job_result(tables) and "u0027" in get_job_result(tables)
    assert get_job_history(tables)[2:] == [(3, "PROGRESS", "0"), (4, "COMPLETE", "1")]
    assert [tables[name][0]["current_state"] for name in CONTENT_TABLES] == [
        "COMPLETE"
    ] * 3


def test_one_bad_clip_fails_job_without_partial_transcript(after_cycle):
    tables = after_cycle(make_small_workflow(manifest("a", "missing", "b")))
    assert get_job_result(tables) == "ERROR"
    assert get_job_history(tables) == [(1, "PROGRESS", "0"), (2, "FAIL", "0")]
    assert tables["segments"][0]["current_state"] == "WAIT"


def test_upsert_of_existing_final_history_row_updates_only_state(after_cycle):
    tables = after_cycle(make_small_workflow(manifest(), job_sub_histories=history(3)))
    assert get_job_result(tables) == "[]"
    assert get_job_history(tables) == [(2, "PROGRESS", "0"), (3, "COMPLETE", "9")]


def test_rejected_job_is_unchanged_and_counts_toward_per_master_limit(after_cycle):
    tables = after_cycle(
        make_small_workflow(job_subs=[job(1), job(2)], job_sub_histories=history(2))
    )
    assert [row["reject_reason"] for row in tables["rejected_jobs"]] == ["HISTORY_ID"]
    assert {row["state"] for row in tables["job_subs"]} == {"WAIT"}


def test_rollups_run_without_pending_jobs(after_cycle):
    input_tables = make_small_workflow(job_subs=[job(state="COMPLETE")])
    input_tables["job_masters"][0]["current_state"] = "COMPLETE"
    tables = after_cycle(input_tables, TEST_SETTINGS.but(project_types=("A", "unused")))
    assert [row["no_work"] for row in tables["run_summary"]] == [True, True]
    assert [tables[name][0]["current_state"] for name in CONTENT_TABLES] == [
        "COMPLETE"
    ] * 3


@pytest.mark.usefixtures("both_plans")
def test_unknown_columns_pass_through_in_order(after_cycle):
    extra_columns = {"odd.name": "kept", "language_code": "kept", "clips": "kept"}
    input_tables = make_small_workflow(job_sub_histories=history(1))
    tables = after_cycle(
        {
            name: [row | extra_columns for row in rows]
            for name, rows in input_tables.items()
        }
    )
    assert tables["job_subs"][0]["state"] == "COMPLETE"
    for name in CYCLE_TABLES:
        assert sum(row.items() >= extra_columns.items() for row in tables[name]) == 1
        assert list(tables[name][0]) == [*TABLE_SPECS[name].columns, *extra_columns]


def test_pagination_returns_all_sibling_jobs_and_excludes_manifest_from_top_k(
    spark, tmp_path, capsys
):
    source = write_tables(
        tmp_path, **make_small_workflow(job_subs=[job(1), job(2), job(3)])
    )
    settings = TEST_SETTINGS.but(one_per_master=False)
    get_page = partial(next_job_pages, spark, source, settings, page_size=2, pages=1)
    pages = (
        get_page(),
        get_page(after_master_id=20, after_sub_id=2),
        get_page(after_master_id=20),
    )
    assert [
        [row["job_sub_id"] for row in collect_rows(page_df)] for page_df in pages
    ] == [[1, 2], [3], []]
    pages[0].explain()
    top_k_lines = [
        line for line in capsys.readouterr().out.splitlines() if "TakeOrdered" in line
    ]
    assert top_k_lines and "manifest" not in "".join(top_k_lines)


def test_job_without_settings_raises_setup_error(spark, tmp_path):
    configure(None)
    try:
        with pytest.raises(SetupError, match="pass settings"):
            run_cycle(spark, str(tmp_path))
    finally:
        configure(TEST_SETTINGS)


def test_consolidated_tables_do_not_depend_on_earlier_outputs(spark, tmp_path):
    tables = make_edge_case_workflow(seed=4)
    source = write_tables(tmp_path / "in", **tables)
    model = RowModel(tables)
    first_dir, second_dir, consolidated_dir, third_dir = (
        str(tmp_path / name) for name in ("1st", "2nd", "all", "3rd")
    )
    run_cycle(spark, source, first_dir)
    run_cycle(spark, first_dir, second_dir)
    counts = collect_rows(consolidate_tables(spark, second_dir, consolidated_dir))
    for expired_dir in (first_dir, second_dir):
        shutil.rmtree(expired_dir)
    assert_same_rows(
        collect_rows(consolidate_tables(spark, second_dir, consolidated_dir)), counts
    )
    run_cycle(spark, consolidated_dir, third_dir)
    for _ in range(3):
        model.cycle(NOW)
    assert_tables_match(read_stored_rows(spark, third_dir, *CYCLE_TABLES), model)


def test_interrupted_cycle_is_atomic_and_resumes_without_new_recognizer_calls(
    spark, tmp_path, monkeypatch
):
    tables = make_edge_case_workflow(seed=3)
    source = write_tables(tmp_path / "in", **tables)
    target = tmp_path / "out"
    recognizer = LoggedCalls(tmp_path / "calls")
    settings = TEST_SETTINGS.but(recognizer=recognizer, run_time=None)
    original_save = Draft.save

    def interrupt_on_sections(draft, name, df):
        if name == "sections":
            raise KeyboardInterrupt
        return original_save(draft, name, df)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Draft, "save", interrupt_on_sections)
        run_cycle(spark, source, str(target), settings)
    model = RowModel(tables)
    initial_call_count = recognizer.count()
    assert initial_call_count and list(target.glob("data/1/job_subs-*"))
    assert_tables_match(read_stored_rows(spark, target, *CYCLE_TABLES), model)

    outcomes_df = run_cycle(spark, source, str(target), settings).tables["outcomes"]
    model.cycle(outcomes_df.first().updated_datetime)
    assert_tables_match(read_stored_rows(spark, target, *CYCLE_TABLES), model)

    mtimes = {file: file.stat().st_mtime_ns for file in target.rglob("*")}
    run_cycle(spark, source, str(target), settings)
    assert mtimes == {file: file.stat().st_mtime_ns for file in target.rglob("*")}
    assert recognizer.count() == initial_call_count

    with pytest.raises(SetupError, match="another run"):
        run_cycle(spark, source, str(target), settings.but(project_types=("B",)))


def test_task_crash_during_recognition_loses_no_data(after_cycle, tmp_path):
    tables = make_edge_case_workflow(seed=3)
    recognizer = CrashOnceRecognizer(tmp_path / "calls")
    model = RowModel(tables)
    model.cycle(NOW)
    assert_tables_match(
        after_cycle(tables, TEST_SETTINGS.but(recognizer=recognizer)), model
    )
    assert recognizer.has_died()


def test_retry_overwrites_error_and_appends_history(spark, tmp_path):
    source = write_tables(tmp_path / "in", **make_small_workflow(manifest("late")))
    run_cycle(spark, source, str(tmp_path / "first"))
    append_parquet_file(
        tmp_path / "in", "audio_files", [{"url": "late", "content": make_wav("now")}]
    )
    (row,) = collect_rows(retry_after_cycle(spark, str(tmp_path / "first")))
    assert (row["first_state"], row["second_state"], row["history_cnt"]) == (
        "FAIL",
        "COMPLETE",
        4,
    )
    assert row["value"] == '[{"index":0,"sttText":"en-US:now"}]'


@pytest.mark.usefixtures("both_plans")
def test_drain_queue_matches_repeated_cycles(spark, tmp_path):
    tables = make_edge_case_workflow(seed=4)
    model, cycles_by_job = RowModel(tables), {}
    for cycle in count(1):
        outcomes = model.cycle(NOW + timedelta(minutes=10 * (cycle - 1)))
        for key in outcomes:
            cycles_by_job.setdefault(key, []).append(cycle)
        if "COMPLETE" not in outcomes.values():
            break
    assert cycle > 2

    drained_df = drain_queue(
        spark, write_tables(tmp_path / "in", **tables), str(tmp_path / "out")
    )
    expected = [
        model.record(key)
        | {
            "first_cycle": cycles[0],
            "last_cycle": cycles[-1],
            "attempt_cnt": len(cycles),
        }
        for key, cycles in cycles_by_job.items()
    ]
    assert_same_rows(collect_rows(drained_df), expected)
    assert_tables_match(read_stored_rows(spark, tmp_path / "out", *CYCLE_TABLES), model)


def test_completion_cascade_is_idempotent(spark, tmp_path):
    source = write_tables(tmp_path / "in", **make_edge_case_workflow(seed=2))
    assert not completion_cascade(spark, source, str(tmp_path / "out")).isEmpty()
    assert completion_cascade(spark, str(tmp_path / "out")).isEmpty()
