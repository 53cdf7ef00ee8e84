"""Load exported files into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from clipscribe.errors import SetupError
from clipscribe.model import TABLE_SPECS
from clipscribe.sources.exports import CORRUPT_RECORD_COLUMN, read_export
from clipscribe.sources.output import begin_run
from clipscribe.sources.scratch import pin


def load_export(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    table: str = "job_subs",
) -> DataFrame:
    """Load a directory of JSON Lines files as a workflow table and quarantine corrupt records."""
    if table not in TABLE_SPECS:
        raise SetupError(
            f"{table} is no workflow table; choose from {', '.join(TABLE_SPECS)}"
        )
    run = begin_run(spark, "load_export", source, target, table=table)
    records = pin(read_export(spark, source, table))
    valid_records = records.filter(f"{CORRUPT_RECORD_COLUMN} IS NULL").drop(
        CORRUPT_RECORD_COLUMN
    )
    corrupt_records = records.filter(f"{CORRUPT_RECORD_COLUMN} IS NOT NULL").selectExpr(
        f"{CORRUPT_RECORD_COLUMN} AS raw_text"
    )
    return run.finish_all({table: valid_records, "unfit_lines": corrupt_records})[table]
