"""Schemas and keys of the workflow tables.

The content hierarchy is project > document > section > segment, and each item is identified by the
composite key of all ids on its path. A *master* is one process (recording, transcription, review,
etc.) applied to a segment. A *job* is one user's assignment under a master. A recording job
produces a *manifest* of audio *clips*; the downstream transcription (``STT``) job stores their
*transcript*.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]

JOB = ["job_master_id", "job_sub_id"]
SECTION_KEY = ["project_id", "document_id", "section_id"]
SEGMENT_KEY = [*SECTION_KEY, "segment_id"]
ASSIGNEE_KEY = [*SECTION_KEY, "user_id"]


@dataclass(frozen=True)
class TableSpec:
    """A table's primary key and required columns with their SQL types."""

    key: list[str]
    columns: dict[str, str]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def row_key(self) -> str:
        """SQL that concatenates the key into one string, so different tables can share a report."""
        return f"concat_ws('/', {', '.join(f'string({name})' for name in self.key)})"


def _ids(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "bigint")


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def _timestamp_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "timestamp_ntz")


JOB_ATTRIBUTES = (
    _string_columns("process_code")
    | _ids("user_id")
    | _string_columns("state", "reject_state", "reject_comment")
    | _ids(*SEGMENT_KEY)
    | _timestamp_columns("created_datetime")
)

_RESPONSE_SCHEMA = (
    "array<struct<alternatives:array<struct<transcript:string,confidence:double>>>>"
)

TABLE_SPECS = {
    "projects": TableSpec(
        ["id"], _ids("id") | _string_columns("to_lang", "project_type_code")
    ),
    "sections": TableSpec(
        ["project_id", "document_id", "id"],
        _ids("project_id", "document_id", "id", "segment_count")
        | _string_columns("current_process", "current_state")
        | _timestamp_columns("updated_datetime"),
    ),
    "segments": TableSpec(
        [*SECTION_KEY, "id"],
        _ids(*SECTION_KEY, "id")
        | _string_columns("current_process", "current_state")
        | _timestamp_columns("updated_datetime"),
    ),
    "section_users": TableSpec(
        [*ASSIGNEE_KEY, "process_code"],
        _ids(*ASSIGNEE_KEY)
        | _string_columns("process_code", "current_state")
        | _timestamp_columns("updated_datetime"),
    ),
    "job_masters": TableSpec(
        ["id"],
        _ids("id", "pre_job_id", *SEGMENT_KEY)
        | _string_columns("process_code", "current_state")
        | _timestamp_columns("updated_datetime"),
    ),
    "job_subs": TableSpec(
        ["job_master_id", "id"],
        _ids("job_master_id", "id")
        | JOB_ATTRIBUTES
        | _timestamp_columns("updated_datetime"),
    ),
    "job_sub_results": TableSpec(
        JOB,
        _ids(*JOB) | _string_columns("value") | _timestamp_columns("updated_datetime"),
    ),
    "job_sub_histories": TableSpec(
        [*JOB, "id"],
        _ids("id", *JOB, "user_id")
        | _string_columns("process_code", "state", "reject_state"),
    ),
    "audio_files": TableSpec(
        ["url"],
        _string_columns("url")
        | _ids("owner_id")
        | _timestamp_columns("uploaded_at")
        | {"content": "binary"},
    ),
    "recognition_events": TableSpec(
        ["event_id"],
        _ids("event_id", "operation_id")
        | _string_columns("kind")
        | _timestamp_columns("event_time", "received_at")
        | _string_columns("url", "language_code")
        | _ids("audio_bytes")
        | _string_columns("error_code")
        | {"results": _RESPONSE_SCHEMA},
    ),
    "job_sub_changes": TableSpec(
        ["change_id"],
        _ids("change_id")
        | _string_columns("op")
        | _timestamp_columns("changed_at", "received_at")
        | _ids(*JOB)
        | JOB_ATTRIBUTES,
    ),
    "fail_requests": TableSpec([], _ids(*JOB) | _timestamp_columns("requested_at")),
}

JOB_TABLES = ["job_subs", "job_masters", "job_sub_results", "job_sub_histories"]
CONTENT_TABLES = ["segments", "sections", "section_users"]
QUEUE_TABLES = [*JOB_TABLES, "projects"]
