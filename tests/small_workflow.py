"""A minimal workflow with one section and one transcription master, for row-level tests."""

from tests.support import Rows, manifest, make_wav

SECTION = {"project_id": 1, "document_id": 1, "section_id": 1}
JOB = {"job_master_id": 20, "job_sub_id": 1}


def job(number: int = 1, state: str = "WAIT", **overrides) -> dict:
    row = {
        "job_master_id": 20,
        "id": number,
        "process_code": "STT",
        "user_id": 7,
        "segment_id": 1,
    }
    return SECTION | row | {"state": state, "reject_state": "1"} | overrides


def history(*ids: int) -> Rows:
    return [
        JOB | {"id": n, "user_id": 99, "state": "FAIL", "reject_state": "9"}
        for n in ids
    ]


def make_small_workflow(
    manifest_json: str | None = manifest("a"), **overrides: Rows
) -> dict[str, Rows]:
    """Build tables with one pending job for the given manifest and audio files ``a`` and ``b``."""
    pending_status = {"current_process": "STT", "current_state": "WAIT"}
    master = {"id": 20, "pre_job_id": 10, "segment_id": 1, "process_code": "STT"}
    return {
        "projects": [{"id": 1, "to_lang": "en", "project_type_code": "A"}],
        "sections": [
            {"project_id": 1, "document_id": 1, "id": 1, "segment_count": 1}
            | pending_status
        ],
        "segments": [SECTION | {"id": 1} | pending_status],
        "section_users": [
            SECTION | {"user_id": 7, "process_code": "STT", "current_state": "WAIT"}
        ],
        "job_masters": [SECTION | master | {"current_state": "WAIT"}],
        "job_subs": [job()],
        "job_sub_results": [
            {"job_master_id": 10, "job_sub_id": 1, "value": manifest_json}
        ],
        "job_sub_histories": [],
        "audio_files": [
            {"url": "a", "content": make_wav("it's")},
            {"url": "b", "content": make_wav("two")},
        ],
    } | overrides
