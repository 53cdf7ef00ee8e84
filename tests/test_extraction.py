"""Test that the open-work extract produces the same results as the full tables."""

from clipscribe.plans.cycle import transcription_cycle
from clipscribe.plans.extraction import extract_open_work
from clipscribe.statements import build_statement
from tests.odd_workflow import make_edge_case_workflow
from tests.support import assert_same_rows, collect_rows, run_sql, write_tables


def test_extract_is_idempotent_and_preserves_cycle_results(spark, tmp_path):
    source = write_tables(tmp_path / "in", **make_edge_case_workflow(seed=2))
    extract_dir = str(tmp_path / "out")
    extracted_rows = collect_rows(extract_open_work(spark, source, extract_dir))
    assert_same_rows(
        collect_rows(extract_open_work(spark, extract_dir)), extracted_rows
    )
    expected = run_sql(build_statement("transcription_cycle"), source)
    assert_same_rows(collect_rows(transcription_cycle(spark, extract_dir)), expected)
