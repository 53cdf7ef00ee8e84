"""Detect recognizer outages by sessionizing errors into bursts per error code.

A session window would send all rows for an error code to one task and requires a watermark.
Instead, errors are pre-aggregated into time buckets (slots) as wide as the session gap. A bucket
cannot be split between bursts, so the window functions see at most two rows per bucket.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clipscribe.functions import exprs
from clipscribe.functions.times import floor_time
from clipscribe.operators.joins import lookup_join, union_all
from clipscribe.sources.output import Draft, JobOutput
from clipscribe.sources.tables import TOMBSTONE_COLUMN
from clipscribe.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    drop_repeats,
    upsert_sink,
    read_stream,
    run_streams,
)

_BURST_KEY = ["error_code", "first_at"]


def stream_error_bursts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    *,
    gap_minutes: int = 5,
    outage_errors: int = 10,
) -> DataFrame:
    """Maintain ``error_bursts``: sessions of same-code errors less than ``gap_minutes`` apart.

    Each micro-batch recomputes only the affected bursts. A late error can merge two bursts.
    """
    output = JobOutput(
        spark,
        "stream_error_bursts",
        source,
        target,
        gap=gap_minutes,
        outage=outage_errors,
    )
    bucket_expr = f"{floor_time('event_time', gap_minutes)} AS slot"
    errors = (
        read_stream(output.source, "recognition_events", pace)
        .filter("kind = 'DONE' AND error_code IS NOT NULL")
        .selectExpr("event_id", "event_time", "error_code", "url", bucket_expr)
    )

    def update_bursts(draft: Draft, new_errors: DataFrame) -> None:
        spans = draft.save(
            "grown_spans",
            _sessionize_spans(_build_spans(draft, new_errors), gap_minutes),
        )
        bursts = _count_errors(spans, draft.read("errors"), gap_minutes).selectExpr(
            "*",
            f"error_cnt >= {outage_errors} AS is_outage",
            f"false AS {TOMBSTONE_COLUMN}",
        )
        superseded_bursts = spans.filter("NOT is_fresh AND first_at != burst_at")
        superseded_bursts = superseded_bursts.selectExpr(
            *_BURST_KEY, f"true AS {TOMBSTONE_COLUMN}"
        )
        draft.merge("error_bursts", union_all([bursts, superseded_bursts]), _BURST_KEY)

    errors = drop_repeats(errors, "event_id")
    run_streams(
        spark, pace, upsert_sink(errors, output, "errors", ["event_id"], update_bursts)
    )
    return output.newest().read("error_bursts")


def _build_spans(draft: Draft, new_errors: DataFrame) -> DataFrame:
    """Return the time spans of existing bursts and of the new errors in each bucket."""
    spans = new_errors.groupBy("error_code", "slot").agg(
        *exprs(
            "min(event_time) AS first_at",
            "max(event_time) AS last_at",
            "true AS is_fresh",
        )
    )
    if not draft.base.has_stored("error_bursts"):
        return spans
    existing_bursts = draft.base.read("error_bursts")
    return union_all(
        [spans, existing_bursts.selectExpr(*_BURST_KEY, "last_at", "false AS is_fresh")]
    )


def _sessionize_spans(spans: DataFrame, gap_minutes: int) -> DataFrame:
    """Tag each span with its burst's start, ``burst_at``, keeping only bursts with new errors."""
    window_spec = "PARTITION BY error_code ORDER BY first_at, is_fresh"
    previous_end = f"max(last_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    is_within_gap = f"first_at < {previous_end} + INTERVAL {gap_minutes} MINUTES"
    return (
        spans.selectExpr("*", f"IF({is_within_gap}, NULL, first_at) AS opens_at")
        .selectExpr("*", f"max(opens_at) OVER ({window_spec}) AS burst_at")
        .selectExpr(
            "*", "bool_or(is_fresh) OVER (PARTITION BY error_code, burst_at) AS grew"
        )
        .filter("grew")
    )


def _count_errors(spans: DataFrame, errors: DataFrame, gap_minutes: int) -> DataFrame:
    """Count the errors in each burst by joining on every time bucket the burst covers."""
    first_bucket = floor_time("burst_at", gap_minutes)
    bucket_width = f"INTERVAL {gap_minutes} MINUTES"
    burst_buckets = (
        spans.groupBy("error_code", "burst_at")
        .agg(expr(f"(max(last_at) - {first_bucket}) div {bucket_width} AS last_slot"))
        .selectExpr("*", "explode(sequence(0, last_slot)) AS n")
        .selectExpr(
            "error_code",
            "burst_at AS first_at",
            f"{first_bucket} + {bucket_width} * n AS slot",
        )
    )
    count_exprs = ("count(*) AS error_cnt", "count(DISTINCT url) AS url_cnt")
    return (
        lookup_join(errors, burst_buckets, ["error_code", "slot"], "inner")
        .groupBy(*_BURST_KEY)
        .agg(*exprs("max(event_time) AS last_at", *count_exprs))
    )
