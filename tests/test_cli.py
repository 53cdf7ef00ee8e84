"""Tests for the command-line interface."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clipscribe import cli
from clipscribe.jobs import JOBS
from clipscribe.sources.download import Downloader
from tests.small_workflow import make_small_workflow
from tests.support import append_parquet_file, read_stored_rows, write_tables

TONE_RECOGNIZER_ARG = "--recognizer clipscribe.recognizers.tone:ToneRecognizer"


@pytest.fixture
def run(spark, tmp_path):
    path_args = ["--input", str(tmp_path / "in"), "--output", str(tmp_path / "out")]
    return lambda command: cli.main([*command.split(), *path_args])


def test_cycle_writes_tables_and_summary(spark, tmp_path, run, capsys):
    write_tables(tmp_path / "in", **make_small_workflow())
    assert (
        run(
            f"cycle_summary --project-types A B --run-time 2031-02-03T04:05 {TONE_RECOGNIZER_ARG}"
        )
        == 0
    )
    output_tables = read_stored_rows(spark, tmp_path / "out", "sections", "run_summary")
    assert output_tables["sections"][0]["updated_datetime"] == datetime(
        2031, 2, 3, 4, 5
    )
    completed_counts = {
        row["project_type_code"]: row["complete_cnt"]
        for row in output_tables["run_summary"]
    }
    assert completed_counts == {"A": 1, "B": 0}
    assert "no_work" in capsys.readouterr().out


def test_report_accepts_options_and_writes_parquet(tmp_path, run):
    write_tables(tmp_path / "in", **make_small_workflow())
    assert run("next_job_pages --page-size 5 --after-master-id 19") == 0
    assert pq.read_table(tmp_path / "out")["job_master_id"].to_pylist() == [20]


def test_reports_missing_table_column_and_recognizer(tmp_path, run, capsys):
    def run_expecting_error(options=TONE_RECOGNIZER_ARG):
        assert run(f"cycle_summary {options}") == 2
        return capsys.readouterr().err

    for name, rows in make_small_workflow().items():
        if name != "projects":
            append_parquet_file(tmp_path / "in", name, rows)
    assert "table projects is missing" in run_expecting_error()

    projects_path = tmp_path / "in" / "projects.parquet"
    pq.write_table(pa.table({"id": [1], "to_lang": ["en"]}), projects_path)
    assert (
        "projects lacks the required column(s) project_type_code"
        in run_expecting_error()
    )

    int32_projects = {
        "project_type_code": ["A"],
        "to_lang": ["en"],
        "id": pa.array([1], pa.int32()),
    }
    pq.write_table(pa.table(int32_projects), projects_path)
    assert "needs a recognizer" in run_expecting_error("")
    assert run(f"cycle_summary {TONE_RECOGNIZER_ARG}") == 0


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_download_schemes_and_limits_are_configurable(run, monkeypatch):
    captured_downloaders = []

    def stub_job(spark, source, settings):
        """Capture the download settings."""
        captured_downloaders.append(settings.download)
        return spark.range(1)

    monkeypatch.setitem(JOBS, "job", stub_job)
    assert (
        run(
            "job --download-from a.example --download-schemes http --download-max-bytes 9"
        )
        == 0
    )
    assert captured_downloaders == [Downloader(("http",), ("a.example",), max_bytes=9)]
