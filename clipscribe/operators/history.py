"""Job audit history, where each row's id is derived from the count of preceding rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clipscribe.functions import exprs
from clipscribe.model import JOB, Tables


def with_history_count(jobs: DataFrame, tables: Tables, *aggregates: str) -> DataFrame:
    """Add ``history_cnt`` (0 for jobs without history) and any extra history aggregates."""
    summaries = (
        tables["job_sub_histories"]
        .groupBy(*JOB)
        .agg(*exprs("count(*) AS history_cnt", *aggregates))
    )
    return jobs.join(summaries, JOB, "left").withColumn(
        "history_cnt", expr("coalesce(history_cnt, 0)")
    )


def with_next_history_id(jobs: DataFrame, tables: Tables) -> DataFrame:
    """Add ``next_history_id`` from ``history_cnt``; ``id_taken`` flags collisions due to gaps."""
    existing_ids = tables["job_sub_histories"].selectExpr(
        *JOB, "id AS next_history_id", "true AS id_taken"
    )
    return (
        jobs.selectExpr("*", "history_cnt + 1 AS next_history_id")
        .join(existing_ids, [*JOB, "next_history_id"], "left")
        .withColumn("id_taken", expr("id_taken IS NOT NULL"))
    )
