"""Generate a small random workflow with a high rate of every kind of dirty row.

IDs and timestamps come from narrow ranges, so ties, collisions, circular references and dangling
foreign keys are common. All text values, including the malformed ones, are synthetic.
"""

import json
import random
from datetime import datetime, timedelta
from itertools import product

from clipscribe.model import JOB, JOB_ATTRIBUTES, SEGMENT_KEY
from tests.support import Rows, make_wav

URLS = [f"https://media-{n % 3}.example/{n}.wav" for n in range(24)]
EDGE_CASE_URLS = ["", " " + URLS[0], URLS[1].upper(), "ftp://media.example/a.wav", None]
TEXTS = [
    "hi",
    "",
    " a ",
    "it's <b>&c=d",
    'q"\\/\t\n\r\b\f\x01',
    "안녕 😀",
    "x\N{LINE SEPARATOR}y",
]
BROKEN_AUDIO = [
    None,
    b"",
    b"RIFF",
    b"OggS" + bytes(60),
    make_wav("a", rate=8000),
    make_wav("a", channels=2),
    make_wav("a", bits=8),
    make_wav(b"\xff\xfe"),
]
EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    "ERROR",
    "null",
    "[]",
    "{}",
    '{"index":0,"sttText":"a"}',
    '[{"index":0,"sttText":"a"}',
    '{"audioResultBySegment":[]}',
    '{"audioResultBySegment":null,"recordTime":"\\u0033"}',
    '{"audioResultBySegment":"soon"}',
    '{"audioResultBySegment":[7]}',
    '{"audioResultBySegment":[{"index":"x"}]}',
    '{"audioResultBySegment":[{"index":2147483648}]}',
    '{"AudioResultBySegment":[]}',
    '{"audioFile":"a.wav","audioResultBySegment":[]}',
    '{"audioResultBySegment":[{"index":0',
    f' /* a */ {{audioResultBySegment: [{{index: "-4", audioFile: {{filePath: "{URLS[2]}"}}}}]}}',
]
# Around the end of daylight saving time, around the report cutoffs, and after the run time.
EPOCHS = [
    datetime(2029, 11, 4, 1, 30),
    datetime(2029, 12, 2),
    datetime(2029, 12, 25),
    datetime(2029, 12, 31),
    datetime(2030, 1, 1),
]


def make_edge_case_workflow(seed: int) -> dict[str, Rows]:
    return _WorkflowGenerator(seed).tables()


class _WorkflowGenerator(random.Random):
    def tables(self) -> dict[str, Rows]:
        masters = [self.master(n) for n in range(1, 161)]
        jobs = [
            self.job(master, n)
            for master in [*masters, self.master(999)]
            for n in self.sample(range(-1, 5), self.choice([0, 1, 1, 1, 2, 4]))
        ]
        keys = [(job["job_master_id"], job["id"]) for job in jobs] + [(3, 77), (998, 1)]
        results_by_key = {
            key: self.result(job)
            for key, job in zip(keys, jobs)
            if self.random() < 0.85
        }
        return self.content() | {
            "job_masters": masters,
            "job_subs": jobs,
            "job_sub_results": [
                dict(
                    zip(JOB, key), value=value, updated_datetime=self.maybe(self.time())
                )
                for key, value in (results_by_key | {(998, 1): self.manifest()}).items()
            ],
            "job_sub_histories": [row for key in keys for row in self.history(key)],
            "audio_files": self.audio(),
            "recognition_events": self.repeated([self.event(n) for n in range(700)]),
            "job_sub_changes": self.repeated(
                [self.change(n, jobs[:60]) for n in range(400)]
            ),
            "fail_requests": [
                dict(zip(JOB, map(self.maybe, key)))
                for key in self.choices(keys, k=70) + keys[-2:]
            ],
        }

    def maybe(self, value):
        return None if self.random() < 0.06 else value

    def time(self) -> datetime:
        minutes = self.choice([0, 0, 5, 10, 30, 60, -5, self.uniform(-40, 40)])
        return self.choice(EPOCHS) + timedelta(minutes=minutes)

    def state(self) -> str | None:
        states = ["WAIT", "COMPLETE", "FAIL", "PROGRESS", "wait", "COMPLETE ", None]
        return self.choices(states, [12, 14, 6, 5, 1, 1, 1])[0]

    def process(self) -> str | None:
        return self.choices(["STT", "REC", "stt", None], [20, 8, 1, 1])[0]

    def repeated(self, rows: Rows) -> Rows:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def content(self) -> dict[str, Rows]:
        def make_parent_rows(*key_columns: tuple[str, list]) -> Rows:
            names, ranges = zip(
                ("project_id", [1, 2, 3, 9]), ("document_id", [1, 2]), *key_columns
            )
            return [
                dict(
                    zip(names, key),
                    current_state=self.state(),
                    updated_datetime=self.time(),
                )
                for key in product(*ranges)
                if self.random() < 0.9
            ]

        projects = [
            ("en", "A"),
            ("ko", "A"),
            ("zh", "B"),
            ("EN", "A"),
            (None, "a"),
            ("ja", None),
        ]
        segment_counts = [None, 0, 1, 1, 1, 2, 2, 3]
        return {
            "projects": [
                {"id": n, "to_lang": language, "project_type_code": project_type}
                for n, (language, project_type) in enumerate(
                    [*projects, ("fr", "D")], 1
                )
            ],
            "sections": [
                row
                | {
                    "current_process": self.process(),
                    "segment_count": self.choice(segment_counts),
                }
                for row in make_parent_rows(("id", [1, 2, 3, 4]))
            ],
            "segments": [
                row | {"current_process": self.process()}
                for row in make_parent_rows(
                    ("section_id", [1, 2, 3, 4]), ("id", [1, 2, 3])
                )
            ],
            "section_users": make_parent_rows(
                ("section_id", [1, 2, 3, 4]),
                ("user_id", [1, 2, 3, 4, 5]),
                ("process_code", ["STT", "REC"]),
            ),
        }

    def path(self) -> dict:
        project_id = self.choices([1, 2, 3, 4, 5, 6, 9], [14, 10, 3, 1, 1, 1, 1])[0]
        ids = [project_id, self.randint(1, 2), self.randint(1, 4), self.randint(1, 3)]
        return dict(
            zip(SEGMENT_KEY, ids if self.random() < 0.7 else map(self.maybe, ids))
        )

    def master(self, number: int) -> dict:
        is_recording = number <= 50
        predecessors = [
            self.randint(1, 50),
            self.randint(1, 160),
            number,
            number + 1,
            998,
            None,
        ]
        weights = [1, 3, 0, 0, 1, 6] if is_recording else [20, 4, 1, 2, 1, 1]
        return self.path() | {
            "id": number,
            "pre_job_id": self.choices(predecessors, weights)[0],
            "process_code": (
                "REC" if is_recording else self.choice(["STT", self.process()])
            ),
            "current_state": self.state(),
            "updated_datetime": self.maybe(self.time()),
        }

    def job(self, master: dict, number: int) -> dict:
        template = (
            master
            if self.random() < 0.9
            else self.path() | {"process_code": self.process()}
        )
        return {name: template[name] for name in [*SEGMENT_KEY, "process_code"]} | {
            "job_master_id": master["id"],
            "id": number,
            "user_id": self.maybe(self.randint(1, 6)),
            "state": self.state(),
            "reject_state": self.choice(["0", "0", "1", None]),
            "reject_comment": self.choice([None, *TEXTS]),
            "created_datetime": self.maybe(self.time()),
            "updated_datetime": self.maybe(self.time()),
        }

    def result(self, job: dict) -> str | None:
        if self.random() < 0.2:
            return self.choice(EDGE_CASE_VALUES)
        if job["process_code"] != "STT":
            return self.manifest()
        entries = [
            {
                "index": self.maybe(self.randint(0, 2)),
                "sttText": self.maybe(self.choice(TEXTS)),
            }
            for _ in range(self.randint(0, 4))
        ]
        return self.choice([json.dumps(entries)] * 5 + [self.manifest()])

    def manifest(self) -> str:
        def make_entry() -> dict | None:
            url = self.choice(URLS if self.random() < 0.95 else EDGE_CASE_URLS)
            file_name = self.choice(
                [str(url)[-6:]] * 6 + ["", "../a", "a\\b", "take.wav", None]
            )
            audio = {
                "filePath": url,
                "storageFileName": file_name,
                "fileSize": self.maybe("12"),
            }
            index = self.choice([0, 1, 2, "2", None])
            return self.choices(
                [{"index": index, "audioFile": audio}, {}, None], [50, 1, 1]
            )[0]

        entries = [make_entry() for _ in range(self.choice([1, 1, 2, 3, 5]))]
        full_audio = {"filePath": self.choice(["unlisted-0", "unlisted-1"])}
        return json.dumps({"audioFile": full_audio, "audioResultBySegment": entries})

    def history(self, key: tuple[int, int]) -> Rows:
        length = self.choice([0, 0, 1, 2, 4, 9])
        ids = (
            range(1, length + 1)
            if self.random() < 0.7
            else self.sample(range(-1, 12), length)
        )
        return [
            dict(zip(JOB, key), id=n, user_id=self.maybe(self.randint(1, 3)))
            | {
                "process_code": self.process(),
                "state": self.choice(["FAIL", self.state()]),
            }
            | {"reject_state": self.choice(["0", "1", None])}
            for n in ids
        ]

    def audio(self) -> Rows:
        valid_audio = [make_wav(self.choice(TEXTS)) for _ in range(19)] + [
            make_wav("abc")[:-7],
            make_wav("") + bytes(9),
        ]
        contents = [*valid_audio, *self.sample(BROKEN_AUDIO, len(BROKEN_AUDIO))]
        urls = [*URLS[:-1], *(f"unlisted-{n}" for n in range(9))]
        return [
            {
                "url": url,
                "content": content,
                "owner_id": self.maybe(1),
                "uploaded_at": self.time(),
            }
            for url, content in zip(urls, contents)
        ]

    def event(self, number: int) -> dict:
        def make_alternative() -> dict:
            confidence = self.choice([0.1, 0.6, 0.9, float("nan"), None])
            return {
                "transcript": self.maybe(self.choice(TEXTS)),
                "confidence": confidence,
            }

        operation_id = self.randrange(170)
        seconds = self.choice([0, 0, 300, 600, 601, 1800, 9000, self.uniform(0, 900)])
        event_time = EPOCHS[operation_id % 2] + timedelta(seconds=seconds)
        results = [
            self.maybe(
                {
                    "alternatives": [
                        make_alternative() for _ in range(self.choice([0, *[1, 2] * 9]))
                    ]
                }
            )
            for _ in range(self.randint(0, 2))
        ]
        return {
            "event_id": number,
            "operation_id": operation_id,
            "kind": self.choices(
                ["SUBMIT", "POLL", "DONE", "done", None], [9, 4, 9, 1, 1]
            )[0],
            "event_time": event_time,
            "received_at": event_time,
            "url": self.maybe(self.choice(URLS)),
            "language_code": self.choice(["en-US", "ko-KR", None]),
            "audio_bytes": self.maybe(self.randint(0, 9000)),
            "error_code": self.choices([None, "QUOTA", "quota"], [8, 2, 1])[0],
            "results": self.maybe(results),
        }

    def change(self, number: int, jobs: Rows) -> dict:
        existing_job = self.choice(jobs)
        values = existing_job if self.random() < 0.5 else self.job(self.master(99), 0)
        changed_at = self.time()
        return {name: values[name] for name in JOB_ATTRIBUTES} | {
            "change_id": number,
            "op": self.choices(
                ["INSERT", "UPDATE", "DELETE", "update", None], [5, 12, 4, 1, 1]
            )[0],
            "changed_at": changed_at,
            "received_at": changed_at
            + timedelta(seconds=self.choice([-5, 1, 1, 3600, 3601])),
            "job_master_id": self.maybe(existing_job["job_master_id"]),
            "job_sub_id": self.maybe(self.choice([existing_job["id"]] * 5 + [50])),
        }
