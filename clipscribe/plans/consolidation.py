"""Compaction of tables that are spread across a chain of output folders."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clipscribe.operators.joins import union_all
from clipscribe.plans.cycle import CYCLE_TABLES
from clipscribe.sources.output import begin_run


def consolidate_tables(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rewrite each workflow table in full as one Parquet folder and return the row counts.

    The target is a valid source with no dependency on earlier outputs, so those can be expired.
    Tables that no job writes, such as the audio store, are still read from the original source.
    """
    run = begin_run(spark, "consolidate_tables", source, target)
    table_names = dict.fromkeys([*CYCLE_TABLES, *run.base.stored])
    outputs = run.finish_all(
        {name: partial(run.base.read, name) for name in table_names}
    )
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_cnt")
        for name, df in outputs.items()
    )
