"""Data quality checks for the audio store."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from clipscribe.functions.times import timestamp_literal
from clipscribe.functions.wav import (
    HEADER_BYTES,
    HEADER_FIELDS,
    duration_ms,
    has_recognizer_format,
    extract_header_field,
)
from clipscribe.operators.payloads import RECORDING_TABLES, parse_recordings
from clipscribe.settings import Settings, get_settings
from clipscribe.sources.tables import read_table, read_tables


def audio_format_check(spark: SparkSession, source: str) -> DataFrame:
    """Validate stored files against the recognizer's format and measure duration and loudness."""
    samples_expr = f"IF({has_recognizer_format('content')}, substr(content, {HEADER_BYTES + 1}), NULL)"
    files = read_table(spark, source, "audio_files").selectExpr(
        "url",
        "coalesce(length(content), 0) AS audio_bytes",
        *(
            f"{extract_header_field('content', name)} AS {name}"
            for name in HEADER_FIELDS
        ),
        f"{duration_ms('content')} AS duration_ms",
        f"{samples_expr} AS samples",
    )
    schema = f"{files.drop('samples').schema.toDDL()}, peak INT, rms DOUBLE"
    return files.mapInArrow(_measure_batches, schema).selectExpr(
        "url",
        f"""CASE
            WHEN audio_bytes = 0 THEN 'NO_CONTENT'
            WHEN channels IS NULL THEN 'NOT_WAV'
            WHEN peak IS NULL THEN 'WRONG_FORMAT'
            WHEN data_bytes > audio_bytes - {HEADER_BYTES} THEN 'TRUNCATED'
            WHEN peak = 0 THEN 'SILENT'
            ELSE 'OK'
            END AS verdict""",
        "int(channels) AS channels",
        "sample_rate",
        "int(sample_bits) AS sample_bits",
        "duration_ms",
        "peak",
        "rms",
    )


def unreferenced_audio(
    spark: SparkSession,
    source: str,
    settings: Settings | None = None,
    *,
    grace_days: int = 7,
) -> DataFrame:
    """List files past the grace period that no readable manifest references. Nothing is deleted."""
    settings = settings or get_settings()
    tables = read_tables(spark, source, *RECORDING_TABLES, "audio_files")
    urls_expr = (
        "array_append(coalesce(manifest.clips.url, array()), manifest.recording_url)"
    )
    referenced_urls = (
        parse_recordings(tables).selectExpr(f"explode({urls_expr}) AS url").distinct()
    )
    return (
        tables["audio_files"]
        .filter(
            f"uploaded_at < {timestamp_literal(settings.now())} - INTERVAL {grace_days} DAYS"
        )
        .selectExpr(
            "url",
            "owner_id",
            "uploaded_at",
            "bigint(coalesce(length(content), 0)) AS audio_bytes",
        )
        # Avoid an anti join: Spark would push it below the projection and shuffle the audio bytes.
        .join(referenced_urls.selectExpr("url", "true AS is_named"), "url", "left")
        .filter("is_named IS NULL")
        .drop("is_named")
    )


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    metrics_type = pa.struct({"peak": pa.int32(), "rms": pa.float64()})
    for batch in batches:
        metrics = pa.array(
            [_compute_peak_and_rms(data.as_py()) for data in batch["samples"]],
            metrics_type,
        )
        batch = batch.drop_columns("samples")
        for field, column in zip(metrics_type, metrics.flatten()):
            batch = batch.append_column(field, column)
        yield batch


def _compute_peak_and_rms(data: bytes | None) -> tuple[int, float] | None:
    if data is None:
        return None
    samples = np.frombuffer(data, "<i2", len(data) // 2).astype(np.int64)
    if not samples.size:
        return 0, 0.0
    return int(np.abs(samples).max()), (int(samples @ samples) / samples.size) ** 0.5
