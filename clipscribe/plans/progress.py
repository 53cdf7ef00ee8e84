"""Reports on progress, backlog and turnaround."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipscribe.functions import exprs
from clipscribe.functions.times import timestamp_diff, timestamp_literal
from clipscribe.model import SECTION_KEY, SEGMENT_KEY
from clipscribe.operators.ordered import with_group_totals, with_preceding_aggregate
from clipscribe.operators.payloads import select_stt_jobs
from clipscribe.settings import Settings, get_settings
from clipscribe.sources.tables import read_table, read_tables


def project_progress(spark: SparkSession, source: str) -> DataFrame:
    """Report transcription progress for every section, document and project."""
    segments, masters = read_tables(spark, source, "segments", "job_masters").values()
    segment_counts = (
        masters.filter("process_code = 'STT'")
        .groupBy(*SEGMENT_KEY)
        .agg(
            *exprs(
                "count(*) AS masters",
                "count_if(current_state = 'COMPLETE') AS complete",
                "count_if(current_state = 'FAIL') AS failed",
            )
        )
    )
    count_exprs = {
        "segment_cnt": "count(*)",
        "transcribed_cnt": "count_if(complete = masters)",
        "failing_cnt": "count_if(failed > 0)",
        "unplanned_cnt": "count_if(masters IS NULL)",
        "master_cnt": "coalesce(sum(masters), 0)",
    }
    return (
        segments.selectExpr(*SECTION_KEY, "id AS segment_id")
        .join(segment_counts, SEGMENT_KEY, "left")
        .groupingSets([SECTION_KEY, SECTION_KEY[:2], SECTION_KEY[:1]], *SECTION_KEY)
        .agg(*exprs(*(f"{expr} AS {name}" for name, expr in count_exprs.items())))
        .selectExpr(
            """CASE
                WHEN document_id IS NULL THEN 'PROJECT'
                WHEN section_id IS NULL THEN 'DOCUMENT'
                ELSE 'SECTION'
                END AS grain""",
            "*",
            "transcribed_cnt / segment_cnt AS done_share",
        )
    )


def backlog_aging(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Count each project's open transcription jobs by age band, as of the run time."""
    settings = settings or get_settings()
    now = timestamp_literal(settings.now())
    age_band_expr = f"""CASE
        WHEN created_datetime IS NULL THEN 'UNKNOWN'
        WHEN created_datetime > {now} - INTERVAL 1 DAY THEN 'DAY'
        WHEN created_datetime > {now} - INTERVAL 7 DAYS THEN 'WEEK'
        WHEN created_datetime > {now} - INTERVAL 30 DAYS THEN 'MONTH'
        ELSE 'OLDER'
        END"""
    return (
        select_stt_jobs(
            read_table(spark, source, "job_subs"), "WAIT", "PROGRESS", "FAIL"
        )
        .filter("project_id IS NOT NULL")
        .groupBy(*exprs("project_id", f"{age_band_expr} AS age_band"))
        .agg(
            *exprs(
                "count_if(state = 'WAIT') AS wait_cnt",
                "count_if(state = 'PROGRESS') AS progress_cnt",
                "count_if(state = 'FAIL') AS fail_cnt",
                "count(DISTINCT user_id) AS user_cnt",
                "min(created_datetime) AS oldest_created",
            )
        )
    )


def daily_backlog(spark: SparkSession, source: str) -> DataFrame:
    """Count opened, closed and still-open transcription jobs per project and day.

    Jobs are pre-aggregated by day, so each project's window partition has one row per day
    rather than one per job.
    """
    closed_at = (
        "IF(state = 'COMPLETE', greatest(created_datetime, updated_datetime), NULL)"
    )
    daily_window = "OVER (PARTITION BY project_id ORDER BY day)"
    return (
        select_stt_jobs(read_table(spark, source, "job_subs"))
        .filter("project_id IS NOT NULL AND created_datetime IS NOT NULL")
        .selectExpr(
            "project_id",
            f"stack(2, created_datetime, 1, {closed_at}, -1) AS (at, step)",
        )
        .filter("at IS NOT NULL")
        .groupBy(*exprs("project_id", "date(at) AS day"))
        .agg(*exprs("count_if(step > 0) AS opened", "count_if(step < 0) AS closed"))
        .selectExpr(
            "*",
            f"sum(opened - closed) {daily_window} AS open_cnt",
            f"coalesce(datediff(lead(day) {daily_window}, day), 1) AS days_to_next",
        )
        .selectExpr("*", "explode(sequence(0, days_to_next - 1)) AS idle_days")
        .selectExpr(
            "project_id",
            "date_add(day, idle_days) AS work_date",
            "IF(idle_days = 0, opened, 0) AS opened_cnt",
            "IF(idle_days = 0, closed, 0) AS closed_cnt",
            "open_cnt",
        )
    )


def turnaround_percentiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact percentiles of seconds from creation to completion, per project and process.

    Uses a cumulative count over the distinct durations to avoid holding a whole group in memory.
    """
    group_cols = ["project_id", "process_code"]
    duration_expr = timestamp_diff("created_datetime", "updated_datetime", "SECOND")
    durations = (
        read_table(spark, source, "job_subs")
        .filter("state = 'COMPLETE' AND updated_datetime >= created_datetime")
        .filter("project_id IS NOT NULL AND process_code IS NOT NULL")
        .groupBy(*exprs(*group_cols, f"{duration_expr} AS seconds"))
        .agg(F.expr("count(*) AS jobs"))
    )
    durations = with_group_totals(durations, group_cols, "sum(jobs) AS job_cnt")
    rank_filter = "100 * (coalesce(faster, 0) + jobs) >= {} * job_cnt"
    percentile_exprs = (
        f"min(seconds) FILTER (WHERE {rank_filter.format(p)}) AS p{p}_seconds"
        for p in (50, 90, 99)
    )
    return (
        with_preceding_aggregate(
            durations, "faster", "sum", "jobs", group=group_cols, order="seconds"
        )
        .groupBy(*group_cols, "job_cnt")
        .agg(*exprs(*percentile_exprs, "max(seconds) AS max_seconds"))
    )
