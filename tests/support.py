"""Test helpers for building small tables and comparing results."""

import json
import math
import struct
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from clipscribe.model import TABLE_SPECS
from clipscribe.recognizers.tone import ToneRecognizer
from clipscribe.settings import Settings
from clipscribe.sources.output import Draft
from clipscribe.sources.tables import read_tables

Rows = list[dict]

# Default job settings for tests: deterministic, with no dependency on a speech service.
TEST_SETTINGS = Settings(
    ToneRecognizer, project_types=("A",), run_time=datetime(2030, 1, 1)
)

# Force small tables to use the same query plans as large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

_ALTERNATIVE = pa.struct({"transcript": pa.string(), "confidence": pa.float64()})
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    TABLE_SPECS["recognition_events"].columns["results"]: pa.list_(
        pa.struct({"alternatives": pa.list_(_ALTERNATIVE)})
    ),
}


def append_parquet_file(base_dir: Path, name: str, rows: Rows) -> None:
    """Atomically append one Parquet file to a table. Columns missing from a row are null."""
    fields = {
        column: _ARROW_TYPES[dtype]
        for column, dtype in TABLE_SPECS[name].columns.items()
    }
    fields |= {
        column: pa.string() for row in rows for column in row if column not in fields
    }
    table_dir = base_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / "_unfinished"
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(fields)), temp_path)
    temp_path.rename(table_dir / f"{uuid.uuid4()}.parquet")


def write_tables(base_dir: Path, **tables: Rows) -> str:
    """Write all workflow tables, leaving unspecified ones empty."""
    for name in TABLE_SPECS:
        append_parquet_file(base_dir, name, tables.get(name, []))
    return str(base_dir)


def make_wav(
    text: str | bytes, rate: int = 16000, channels: int = 1, bits: int = 16
) -> bytes:
    """Build a WAV file that the tone recognizer transcribes as ``text``."""
    payload = text.encode() if isinstance(text, str) else text
    data = b"".join(bytes([byte]).ljust(16, b"\xf3") for byte in payload)
    fmt_chunk = struct.pack("<IHHIIHH", 16, 1, channels, rate, 2 * rate, 2, bits)
    chunks = b"WAVEfmt " + fmt_chunk + b"data" + struct.pack("<I", len(data)) + data
    return b"RIFF" + struct.pack("<I", len(chunks)) + chunks


def manifest(*urls: str) -> str:
    entries = [
        {"index": n, "audioFile": {"filePath": url}} for n, url in enumerate(urls)
    ]
    return json.dumps({"audioResultBySegment": entries})


def collect_rows(df: DataFrame) -> Rows:
    return df.toArrow().to_pylist()


def read_stored_rows(
    spark: SparkSession, base_dir: Path | str, *names: str
) -> dict[str, Rows]:
    return {
        name: collect_rows(df)
        for name, df in read_tables(spark, str(base_dir), *names).items()
    }


def run_sql(sql: str, source: Path | str) -> Rows:
    with duckdb.connect() as connection:
        for name in TABLE_SPECS:
            path = Path(source) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that rows match, ignoring order and allowing for floating-point rounding."""
    actual, expected = (
        sorted(rows, key=_non_float_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        close_floats = {
            name: expected_row[name]
            for name in expected_row
            if _is_close(actual_row.get(name), expected_row[name])
        }
        assert actual_row | close_floats == expected_row


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def inject_crash_at_version(patch, version: int, published: bool) -> None:
    """Crash the stream just before it publishes ``version``, or just after if ``published``."""
    original_publish = Draft.publish

    def publish_with_crash(draft, **metadata):
        if draft.number != version or published:
            original_publish(draft, **metadata)
        if draft.number == version:
            raise InterruptedError

    patch.setattr(Draft, "publish", publish_with_crash)


def _non_float_sort_key(row: dict) -> str:
    return repr([row[name] for name in sorted(row) if not isinstance(row[name], float)])


def _is_close(a: object, b: object) -> bool:
    if not (isinstance(a, float) and isinstance(b, float)):
        return False
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
        math.isnan(a) and math.isnan(b)
    )
