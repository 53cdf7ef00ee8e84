"""Test transcript timings and coverage against manifests using single-job test data."""

import json

import pytest

from clipscribe.plans.transcripts import transcript_coverage, transcript_timings
from tests.small_workflow import JOB, job, make_small_workflow
from tests.support import manifest, collect_rows, write_tables


def write_workflow_with_transcript(directory, manifest_json: str, indexes) -> str:
    tables = make_small_workflow(manifest_json, job_subs=[job(state="COMPLETE")])
    entries = [{"index": index, "sttText": "x"} for index in indexes]
    tables["job_sub_results"].append(JOB | {"value": json.dumps(entries)})
    return write_tables(directory, **tables)


def test_timings_accumulate_until_first_missing_audio_file(spark, tmp_path):
    source = write_workflow_with_transcript(
        tmp_path, manifest("a", "b", "missing", "a"), range(4)
    )
    rows = collect_rows(transcript_timings(spark, source).orderBy("pos"))
    spans = [(row["start_ms"], row["end_ms"]) for row in rows]
    assert spans == [(0, 2), (2, 3.5), (None, None), (None, None)]
    assert [row["untimed"] for row in rows] == [None, None, "AUDIO", "AUDIO"]


@pytest.mark.parametrize(
    ("text", "reason"), [(manifest("a"), "OTHER_CLIPS"), ("{", "NO_MANIFEST")]
)
def test_untimed_entries_are_retained_with_reason_code(spark, tmp_path, text, reason):
    rows = collect_rows(
        transcript_timings(
            spark, write_workflow_with_transcript(tmp_path, text, range(2))
        )
    )
    assert [(row["end_ms"], row["untimed"]) for row in rows] == [(None, reason)] * 2


@pytest.mark.parametrize(
    ("listed", "stored", "missing", "surplus"),
    [
        ([0, 0, 0, 1], [0, 1, 1, -1], 2, 2),
        ([2, 1], [1, 2], 0, 0),
        ([], [0], 0, 1),
        ([0], [], 1, 0),
    ],
)
def test_coverage_matches_indexes_one_to_one(
    spark, tmp_path, listed, stored, missing, surplus
):
    text = json.dumps({"audioResultBySegment": [{"index": index} for index in listed]})
    (row,) = collect_rows(
        transcript_coverage(
            spark, write_workflow_with_transcript(tmp_path, text, stored)
        )
    )
    assert (row["missing_cnt"], row["surplus_cnt"], row["same_order"]) == (
        missing,
        surplus,
        False,
    )
