"""Repair and summarize the audit history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import expr, lag, product

from clipscribe.functions import exprs, quoted
from clipscribe.model import JOB
from clipscribe.operators.joins import lookup_join, matching, union_all, without
from clipscribe.operators.ordered import (
    explode_range,
    with_adjacent_value,
    with_preceding_aggregate,
)
from clipscribe.operators.queue import open_jobs
from clipscribe.sources.output import begin_run
from clipscribe.sources.tables import read_table, read_tables

# State transitions that a cycle can produce.
CYCLE_TRANSITIONS = [
    ("WAIT", "PROGRESS"),
    ("FAIL", "PROGRESS"),
    ("PROGRESS", "COMPLETE"),
    ("PROGRESS", "FAIL"),
]


def renumber_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Renumber histories whose ids are not 1 to n, so new count-based ids do not collide.

    Writes the full repaired table and returns the rows of the renumbered histories.
    """
    run = begin_run(spark, "renumber_history", source, target)
    history = run.base.read("job_sub_histories")
    jobs_to_renumber = run.save(
        "renumbered_jobs",
        history.groupBy(*JOB)
        .agg(expr("min(id) = 1 AND max(id) = count(*) AS is_sound"))
        .filter("NOT is_sound")
        .drop("is_sound"),
    )
    renumbered = matching(history, jobs_to_renumber, JOB).withColumnRenamed(
        "id", "old_id"
    )
    renumbered = with_preceding_aggregate(
        renumbered, "id", "sum", "1", group=JOB, order="old_id"
    )
    renumbered = run.save(
        "renumbered_rows", renumbered.withColumn("id", expr("coalesce(id, 0) + 1"))
    )
    repaired = union_all([without(history, jobs_to_renumber, JOB), renumbered])
    run.finish("job_sub_histories", repaired.selectExpr(*map(quoted, history.columns)))
    return renumbered.selectExpr(
        *JOB, "old_id", "id", "user_id", "process_code", "state", "reject_state"
    )


def user_attempts(spark: SparkSession, source: str) -> DataFrame:
    """Count attempts, failures, rejections and first-attempt successes per user and process."""
    count_conditions = {
        "attempt_cnt": "state = 'PROGRESS'",
        "complete_cnt": "state = 'COMPLETE'",
        "fail_cnt": "state = 'FAIL'",
        "rejected_cnt": "state = 'COMPLETE' AND reject_state = '1'",
    }
    return (
        read_table(spark, source, "job_sub_histories")
        .filter("user_id IS NOT NULL AND process_code IS NOT NULL")
        .groupBy("user_id", "process_code", *JOB)
        .agg(
            *exprs(
                *(
                    f"count_if({condition}) AS {name}"
                    for name, condition in count_conditions.items()
                ),
                "min(id) FILTER (WHERE state = 'COMPLETE') AS first_success",
                "min(id) FILTER (WHERE state IN ('COMPLETE', 'FAIL')) AS first_ending",
            )
        )
        .groupBy("user_id", "process_code")
        .agg(
            *exprs(
                "count(*) AS job_cnt",
                *(f"sum({name}) AS {name}" for name in count_conditions),
                "count_if(first_success = first_ending) AS first_try_cnt",
            )
        )
        .selectExpr("*", "try_divide(fail_cnt, fail_cnt + complete_cnt) AS fail_share")
    )


def state_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count transcription job state transitions and flag those that a cycle cannot produce."""
    history = (
        read_table(spark, source, "job_sub_histories")
        .filter("process_code = 'STT'")
        .selectExpr(*JOB, "id", "coalesce(state, 'UNKNOWN') AS to_state")
    )
    history = with_adjacent_value(
        history,
        "previous",
        "lag",
        "to_state",
        group=JOB,
        order="id",
        block="shiftright(id, 12)",
    )
    is_expected = " OR ".join(
        f"from_state = '{from_state}' AND to_state = '{to_state}'"
        for from_state, to_state in CYCLE_TRANSITIONS
    )
    return (
        history.groupBy(*exprs("coalesce(previous, 'WAIT') AS from_state", "to_state"))
        .agg(
            *exprs(
                "count(*) AS transition_cnt",
                "count(DISTINCT job_master_id, job_sub_id) AS job_cnt",
            )
        )
        .selectExpr(
            "*",
            "transition_cnt / sum(transition_cnt) OVER (PARTITION BY from_state) AS from_share",
            f"{is_expected} AS expected",
        )
    )


def repeat_failures(
    spark: SparkSession, source: str, *, min_streak: int = 3
) -> DataFrame:
    """Find jobs with consecutive failures and count the sibling jobs queued behind them."""
    jobs, history = read_tables(spark, source, "job_subs", "job_sub_histories").values()
    last_success = (
        history.filter("state = 'COMPLETE'")
        .groupBy(*JOB)
        .agg(expr("max(id) AS success_id"))
    )
    streaks = (
        lookup_join(history.filter("state = 'FAIL'"), last_success, JOB)
        .groupBy(*JOB)
        .agg(
            *exprs(
                "count(*) AS fail_cnt",
                "count_if(success_id IS NULL OR id > success_id) AS fail_streak",
            )
        )
        .filter(f"fail_streak >= {min_streak}")
    )
    queued = with_preceding_aggregate(
        open_jobs(jobs),
        "behind",
        "sum",
        "1",
        group=["job_master_id"],
        order="~job_sub_id",
    )
    return (
        queued.filter("state = 'FAIL'")
        .join(streaks, JOB)
        .selectExpr(
            *JOB,
            "project_id",
            "user_id",
            "fail_cnt",
            "fail_streak",
            "coalesce(behind, 0) AS starved_cnt",
        )
    )


def retry_success_curve(spark: SparkSession, source: str) -> DataFrame:
    """Estimate per-attempt and cumulative success rates (Kaplan-Meier) to choose a retry limit.

    The unpartitioned windows process one row per distinct attempt count, at most sqrt(2n) rows
    for n total attempts. Attempt numbers at which no job ended are filled in afterwards.
    """
    attempts = read_table(spark, source, "job_sub_histories").filter(
        "process_code = 'STT' AND state IN ('COMPLETE', 'FAIL')"
    )
    first_success = (
        attempts.filter("state = 'COMPLETE'")
        .groupBy(*JOB)
        .agg(expr("min(id) AS success_id"))
    )
    attempt_histogram = (
        lookup_join(attempts, first_success, JOB)
        .filter("success_id IS NULL OR id <= success_id")
        .groupBy(*JOB)
        .agg(*exprs("count(*) AS last_no", "count(success_id) > 0 AS succeeded"))
        .groupBy("last_no")
        .agg(*exprs("count(*) AS ended_cnt", "count_if(succeeded) AS success_cnt"))
    )
    attempt_window = Window.orderBy("last_no")
    survival_intervals = (
        attempt_histogram.selectExpr(
            "*", "sum(ended_cnt) OVER (ORDER BY last_no DESC) AS job_cnt"
        )
        .withColumn(
            "failing", product(expr("1 - success_cnt / job_cnt")).over(attempt_window)
        )
        .withColumn("failing_before", lag("failing", default=1.0).over(attempt_window))
        .withColumn("first_no", lag("last_no", default=0).over(attempt_window) + 1)
    )
    return explode_range(
        survival_intervals, "attempt_no", "first_no", "last_no"
    ).selectExpr(
        "attempt_no",
        "job_cnt",
        "IF(attempt_no = last_no, success_cnt, 0) AS success_cnt",
        "IF(attempt_no = last_no, success_cnt, 0) / job_cnt AS success_rate",
        "1 - IF(attempt_no = last_no, failing, failing_before) AS cumulative_success",
    )
