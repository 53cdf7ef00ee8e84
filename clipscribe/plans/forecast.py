"""Forecast transcription job arrivals for recognizer quota planning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, lit

from clipscribe.functions import exprs
from clipscribe.operators.payloads import select_stt_jobs
from clipscribe.settings import Settings, get_settings
from clipscribe.sources.scratch import pin
from clipscribe.sources.tables import read_table


def forecast_job_arrivals(
    spark: SparkSession,
    source: str,
    settings: Settings | None = None,
    *,
    days: int = 14,
    held_out_days: int = 14,
    half_life_days: float = 56.0,
) -> DataFrame:
    """Return forecast and actual counts of new jobs per project and day.

    The forecast starts ``held_out_days`` before the run time and is fitted only on earlier jobs;
    pass 0 to forecast future dates. Individual projects are too bursty to show weekly seasonality,
    so the forecast is the mean total for that weekday times the project's share, both
    exponentially weighted towards recent days.
    """
    settings = settings or get_settings()
    start_date_expr = f"date_sub(DATE '{settings.now().date()}', {held_out_days})"
    arrivals = pin(
        select_stt_jobs(read_table(spark, source, "job_subs"))
        .filter("project_id IS NOT NULL AND created_datetime IS NOT NULL")
        .groupBy(
            *exprs(
                "project_id",
                f"datediff(date(created_datetime), {start_date_expr}) AS day",
            )
        )
        .agg(expr("count(*) AS job_cnt"))
    )
    decay = 0.5 ** (1 / half_life_days)
    training_df = arrivals.filter("day < 0").selectExpr(
        "*", f"job_cnt * pow({decay}D, -day) AS weighted"
    )
    rates = lit(_rates_by_weekday(training_df, decay))
    return (
        training_df.groupBy("project_id")
        .agg(expr("sum(weighted) AS weighted"))
        .selectExpr("*", f"explode(sequence(0, {days - 1})) AS day")
        .withColumn("forecast_cnt", col("weighted") * get(rates, col("day") % 7))
        .join(arrivals, ["project_id", "day"], "left")
        .selectExpr(
            "project_id",
            f"date_add({start_date_expr}, day) AS work_date",
            "coalesce(job_cnt, 0) AS actual_cnt",
            "forecast_cnt",
        )
    )


def _rates_by_weekday(training_df: DataFrame, decay: float) -> list[float]:
    """Return expected arrivals per weighted historical job for the first seven forecast days."""
    weekday_totals = (
        training_df.groupBy(expr("pmod(day, 7) AS weekday"))
        .agg(*exprs("sum(weighted) AS weighted", "min(day) AS first_day"))
        .collect()
    )
    rates = [0.0] * 7
    weighted_total = sum(row.weighted for row in weekday_totals)
    first_day = min((row.first_day for row in weekday_totals), default=0)
    for row in weekday_totals:
        if row.weighted:
            weighted_days = sum(
                decay**-day for day in range(row.weekday - 7, first_day - 1, -7)
            )
            rates[row.weekday] = row.weighted / weighted_total / weighted_days
    return rates
