"""Concurrency and latency metrics for the long-running recognizer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clipscribe.functions import exprs
from clipscribe.functions.times import timestamp_diff, epoch_micros, floor_time
from clipscribe.operators.joins import union_all
from clipscribe.operators.operations import reduce_operations
from clipscribe.operators.ordered import with_preceding_aggregate
from clipscribe.sources.scratch import pin
from clipscribe.sources.tables import read_table


def recognizer_concurrency(
    spark: SparkSession, source: str, *, limit: int = 10
) -> DataFrame:
    """Report peak concurrent operations per hour and flag the hours that exceed ``limit``.

    Concurrency is the running total of +1 (start) and -1 (end) deltas, summed per timestamp.
    A zero delta at each hour boundary an operation spans captures the load carried over from
    the previous hour.
    """
    operations = _read_operations_with_latency(spark, source).filter(
        "latency_micros > 0"
    )
    operations = pin(operations.select("submitted_at", "done_at"))
    hour_boundaries = (
        operations.groupBy(expr(f"{floor_time('submitted_at', 60)} AS first_hour"))
        .agg(expr("max(done_at) AS last_end"))
        .selectExpr(
            "*",
            f"explode(sequence(0, {timestamp_diff('first_hour', 'last_end', 'HOUR')})) AS n",
        )
        .selectExpr("first_hour + INTERVAL 1 HOUR * n AS instant", "0 AS step")
    )
    deltas = operations.selectExpr(
        "stack(2, submitted_at, 1, done_at, -1) AS (instant, step)"
    )
    net_deltas = (
        union_all([deltas, hour_boundaries])
        .groupBy("instant")
        .agg(*exprs("sum(step) AS step", "count_if(step > 0) AS started_cnt"))
    )
    # Blocks span about one second (2^20 microseconds) and about 13 days (2^40 microseconds).
    window_options = {
        "group": [],
        "order": epoch_micros("instant"),
        "block_bits": (20, 20),
    }
    running_totals = with_preceding_aggregate(
        net_deltas, "before", "sum", "step", **window_options
    )
    return (
        running_totals.groupBy(expr(f"{floor_time('instant', 60)} AS hour_start"))
        .agg(
            *exprs(
                "sum(started_cnt) AS started_cnt",
                "max(coalesce(before, 0) + step) AS peak_running",
            )
        )
        .filter("peak_running > 0")
        .selectExpr("*", f"peak_running > {limit} AS over_limit")
    )


def approx_latency_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate median and tail latency per language and week, with at most 0.1% rank error."""
    quantiles_expr = (
        "percentile_approx(latency_micros div 1000, array(0.5, 0.9, 0.99), 1000)"
    )
    week_start_expr = "date_sub(date(submitted_at), weekday(date(submitted_at)))"
    return (
        _read_operations_with_latency(spark, source)
        .filter("latency_micros >= 0")
        .groupBy(*exprs("language_code", f"{week_start_expr} AS week_start"))
        .agg(*exprs("count(*) AS operation_cnt", f"{quantiles_expr} AS ms"))
        .selectExpr(
            "* EXCEPT (ms)", "ms[0] AS p50_ms", "ms[1] AS p90_ms", "ms[2] AS p99_ms"
        )
    )


def fit_recognition_latency(
    spark: SparkSession,
    source: str,
    *,
    max_seconds: int = 600,
    min_operations: int = 10,
) -> DataFrame:
    """Fit a least-squares linear regression of recognition latency on audio size, per language.

    Operations that took longer than ``max_seconds`` are treated as stalled and excluded.
    """
    can_fit = f"count(*) >= {min_operations} AND min(kb) < max(kb)"
    residual_variance = (
        "var_pop(seconds) - regr_slope(seconds, kb) * covar_pop(seconds, kb)"
    )
    return (
        _read_operations_with_latency(spark, source)
        .filter("status = 'COMPLETE' AND audio_bytes IS NOT NULL")
        .selectExpr(
            "language_code",
            "audio_bytes / 1000 AS kb",
            "latency_micros / 1e6 AS seconds",
        )
        .filter(f"seconds BETWEEN 0 AND {max_seconds}")
        .groupBy("language_code")
        .agg(
            *exprs(
                "count(*) AS operation_cnt",
                f"IF({can_fit}, regr_intercept(seconds, kb), NULL) AS base_seconds",
                f"IF({can_fit}, regr_slope(seconds, kb), NULL) AS seconds_per_kb",
                f"IF({can_fit}, sqrt(greatest({residual_variance}, 0)), NULL) AS rmse_seconds",
            )
        )
    )


def _read_operations_with_latency(spark: SparkSession, source: str) -> DataFrame:
    operations = reduce_operations(read_table(spark, source, "recognition_events"))
    latency_expr = timestamp_diff("submitted_at", "done_at", "MICROSECOND")
    return operations.selectExpr("*", f"{latency_expr} AS latency_micros")
