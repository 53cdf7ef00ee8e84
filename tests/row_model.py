"""Row-by-row Python reference implementation of the cycle, used to verify the Spark jobs."""

import copy
import json
import re
from collections import defaultdict
from datetime import datetime

from clipscribe.functions.languages import LANGUAGE_CODES
from clipscribe.model import ASSIGNEE_KEY, SECTION_KEY, SEGMENT_KEY, TABLE_SPECS
from clipscribe.plans.cycle import CYCLE_TABLES
from tests.support import Rows


class RowModel:
    """In-memory workflow tables, indexed by primary key and updated in place by ``cycle``."""

    def __init__(self, tables: dict[str, Rows]):
        self.audio = {row["url"]: row["content"] for row in tables["audio_files"]}
        self.tables = {
            name: {
                _key(row, TABLE_SPECS[name].key): row
                for row in copy.deepcopy(tables[name])
            }
            for name in CYCLE_TABLES
        }

    def rows(self, name: str) -> Rows:
        return list(self.tables[name].values())

    def record(self, key: tuple[int, int]) -> dict:
        job = self.tables["job_subs"][key]
        return {
            "job_master_id": key[0],
            "job_sub_id": key[1],
            "state": job["state"],
            "value": self.tables["job_sub_results"].get(key, {}).get("value"),
            "history_cnt": self._history_count(key),
            "updated_datetime": job["updated_datetime"],
        }

    def cycle(
        self, now: datetime, one_per_master: bool = True
    ) -> dict[tuple[int, int], str]:
        """Run a cycle for project type A and return each processed job's state."""
        outcomes = {}
        for key, language, manifest_json in list(self._queue(one_per_master)):
            is_valid, entries = _parse_manifest(manifest_json)
            claim_id = self._history_count(key) + 1
            has_id_conflict = (*key, claim_id) in self.tables["job_sub_histories"]
            if is_valid and language in LANGUAGE_CODES and not has_id_conflict:
                value = self._transcribe(entries, LANGUAGE_CODES[language])
                outcomes[key] = "FAIL" if value == "ERROR" else "COMPLETE"
                self._write(key, claim_id, outcomes[key], value, now)
        self._roll_up(now)
        return outcomes

    def _queue(self, one_per_master: bool):
        first_results = {}
        for key, result in sorted(self.tables["job_sub_results"].items()):
            first_results.setdefault(key[0], result["value"])
        queued_master_ids = set()
        for key, job in sorted(self.tables["job_subs"].items()):
            master = self.tables["job_masters"].get(key[:1], {})
            project = self.tables["projects"].get((master.get("project_id"),), {})
            if (
                job["process_code"] == "STT"
                and job["state"] in ("WAIT", "FAIL")
                and project.get("project_type_code") == "A"
                and master["pre_job_id"] in first_results
                and not (one_per_master and key[0] in queued_master_ids)
            ):
                queued_master_ids.add(key[0])
                yield key, project["to_lang"], first_results[master["pre_job_id"]]

    def _history_count(self, key: tuple[int, int]) -> int:
        return sum(row_key[:2] == key for row_key in self.tables["job_sub_histories"])

    def _transcribe(self, entries: list | None, language_code: str) -> str:
        try:
            transcripts = [
                {
                    "index": int(entry.get("index") or 0),
                    "sttText": _hear(
                        self.audio[entry["audioFile"]["filePath"]], language_code
                    ),
                }
                for entry in entries
            ]
        except (AttributeError, KeyError, TypeError, ValueError):
            return "ERROR"
        result_json = json.dumps(transcripts, ensure_ascii=False, separators=(",", ":"))
        escape_pattern = "[<>&='\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}]"
        return re.sub(
            escape_pattern, lambda match: f"\\u{ord(match[0]):04x}", result_json
        )

    def _write(
        self, key: tuple, claim_id: int, state: str, value: str, now: datetime
    ) -> None:
        job = self.tables["job_subs"][key]
        job.update(state=state, updated_datetime=now)
        self.tables["job_masters"][key[:1]].update(
            current_state=state, updated_datetime=now
        )
        ids = {"job_master_id": key[0], "job_sub_id": key[1]}
        result = self.tables["job_sub_results"].setdefault(key, dict(ids))
        result.update(value=value, updated_datetime=now)
        final_entry = (state, "0" if state == "FAIL" else job["reject_state"])
        for history_id, (history_state, reject_state) in enumerate(
            [("PROGRESS", "0"), final_entry], claim_id
        ):
            new_row = ids | {
                "id": history_id,
                "user_id": job["user_id"],
                "process_code": "STT",
            }
            new_row["reject_state"] = reject_state
            self.tables["job_sub_histories"].setdefault((*key, history_id), new_row)[
                "state"
            ] = history_state

    def _roll_up(self, now: datetime) -> None:
        levels = [
            ("segments", "job_masters", SEGMENT_KEY),
            ("sections", "segments", SECTION_KEY),
            ("section_users", "job_subs", ASSIGNEE_KEY),
        ]
        for parent_table, child_table, join_key in levels:
            states_by_key = defaultdict(list)
            for child in filter(_is_stt, self.rows(child_table)):
                states_by_key[_key(child, join_key)].append(
                    child.get("state", child.get("current_state"))
                )
            for key, parent in self.tables[parent_table].items():
                child_states = states_by_key[key[: len(join_key)]]
                all_complete = (
                    0
                    < child_states.count("COMPLETE")
                    == parent.get("segment_count", len(child_states))
                )
                if (
                    _is_stt(parent)
                    and parent["current_state"] == "WAIT"
                    and all_complete
                ):
                    parent.update(current_state="COMPLETE", updated_datetime=now)


def _key(row: dict, columns: list[str]) -> tuple:
    return tuple(row[column] for column in columns)


def _is_stt(row: dict) -> bool:
    return row.get("process_code", row.get("current_process")) == "STT"


def _hear(content: bytes, language_code: str) -> str:
    header_fields = (content[:4], content[22:28].hex(), content[34:36].hex())
    if len(content) < 44 or header_fields != (b"RIFF", "0100803e0000", "1000"):
        raise ValueError("wrong format")
    text = bytes(byte for byte in content[44::16] if byte).decode()
    return text and f"{language_code}:{text}"


def _parse_manifest(text: str | None) -> tuple[bool, list | None]:
    try:
        strict_json = re.sub(
            r"([{,]\s*)(\w+):", r'\1"\2":', re.sub(r"/\*.*?\*/", "", text)
        )
        document = json.loads(strict_json)
        entries = document.get("audioResultBySegment")
        nodes = [document, *(entry for entry in entries or [] if entry is not None)]
        matches_schema = all(
            isinstance(node.get("audioFile"), dict | None) for node in nodes
        )
        indexes_fit_int32 = all(
            -(2**31) <= int(entry.get("index") or 0) < 2**31 for entry in nodes[1:]
        )
    except (AttributeError, TypeError, ValueError):
        return False, None
    return (
        matches_schema and indexes_fit_int32 and isinstance(entries, list | None),
        entries,
    )
