"""Batch jobs that process the ``job_subs`` change feed."""

from pyspark.sql import DataFrame, SparkSession

from clipscribe.functions import exprs
from clipscribe.functions.times import floor_time
from clipscribe.model import JOB, TABLE_SPECS
from clipscribe.operators.change_feed import (
    merge_changes,
    unusable_changes,
    filter_valid_changes,
)
from clipscribe.operators.ordered import with_adjacent_value
from clipscribe.sources.output import begin_run

# HyperLogLog sketches with 2^14 buckets have a standard error under 1%.
_HLL_LG_CONFIG_K = 14


def merge_job_changes(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge the change feed into ``job_subs`` and quarantine invalid changes.

    Each job's latest change is applied unless the stored row is newer, so the merge is idempotent.
    Returns the merged jobs with their ``merge_action``.
    """
    run = begin_run(spark, "merge_job_changes", source, target)
    jobs, feed = run.base.read_all("job_subs", "job_sub_changes").values()
    merged = merge_changes(jobs, feed)
    outputs = run.save_all(
        {"merged_jobs": merged, "unusable_changes": unusable_changes(feed)}
    )
    run.expose("job_subs", "merged_jobs", jobs.columns)
    run.publish()
    return outputs["merged_jobs"].selectExpr(
        *TABLE_SPECS["job_subs"].columns, "merge_action"
    )


def job_state_intervals(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history of each job's state and user, as the audit history is undated."""
    run = begin_run(spark, "job_state_intervals", source, target)
    changes = filter_valid_changes(run.base.read("job_sub_changes")).selectExpr(
        "change_id",
        *JOB,
        "changed_at",
        "IF(op = 'DELETE', NULL, struct(state, user_id)) AS held",
    )
    window_args = {
        "group": JOB,
        "order": "changed_at, change_id",
        "block": floor_time("changed_at", 60),
    }
    changes = with_adjacent_value(
        changes.distinct(), "held_before", "lag", "held", **window_args
    )
    transitions = changes.filter("held IS DISTINCT FROM held_before").drop(
        "held_before"
    )
    intervals = (
        with_adjacent_value(
            transitions, "valid_to", "lead", "changed_at", **window_args
        )
        .filter("held IS NOT NULL")
        .selectExpr("change_id", *JOB, "held.*", "changed_at AS valid_from", "valid_to")
    )
    return run.finish("job_state_intervals", intervals)


def approx_active_users(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate each project's distinct active users and jobs per day and trailing week.

    The ``daily_activity`` table stores user and job sketches per project and day. ``hll_union_agg``
    can merge them over any other date range without rereading the feed.
    """
    run = begin_run(spark, "approx_active_users", source, target)
    daily_sketches = (
        run.base.read("job_sub_changes")
        .dropna(subset=["project_id", *JOB])
        .groupBy(*exprs("project_id", "date(changed_at) AS work_date"))
        .agg(
            *exprs(
                f"hll_sketch_agg(user_id, {_HLL_LG_CONFIG_K}) AS users",
                f"hll_sketch_agg(xxhash64(job_master_id, job_sub_id), {_HLL_LG_CONFIG_K}) AS jobs",
            )
        )
    )
    return (
        run.finish("daily_activity", daily_sketches)
        .selectExpr("*", "explode(sequence(0, 6)) AS age")
        .groupBy(*exprs("project_id", "date_add(work_date, age) AS work_date"))
        .agg(
            *exprs(
                "max(IF(age = 0, hll_sketch_estimate(users), NULL)) AS day_users",
                "max(IF(age = 0, hll_sketch_estimate(jobs), NULL)) AS day_jobs",
                "hll_sketch_estimate(hll_union_agg(users)) AS week_users",
                "hll_sketch_estimate(hll_union_agg(jobs)) AS week_jobs",
            )
        )
        .filter("day_jobs IS NOT NULL")
    )
