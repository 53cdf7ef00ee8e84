"""Extract open work into a separate dataset so a cycle can avoid scanning completed work."""

from pyspark.sql import DataFrame, SparkSession

from clipscribe.model import Tables
from clipscribe.operators.extract import union_selections, open_work, queued_keys
from clipscribe.operators.listing import list_rows
from clipscribe.plans.cycle import CYCLE_TABLES
from clipscribe.plans.database import copy_rows
from clipscribe.settings import Settings, get_settings
from clipscribe.sources.database import Database
from clipscribe.sources.open_work import extract_filters
from clipscribe.sources.output import Draft, begin_run


def extract_open_work(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
    *,
    database: Database | None = None,
) -> DataFrame:
    """Write only the rows that the next cycle needs, with all their columns, and list them.

    These are the eligible jobs with their history, results, masters, projects and manifests, and
    all waiting segments, sections and assignees with their children. A cycle on the target changes
    the same rows as one on the full tables, and reads its audio from the source.

    If ``database`` is given, the tables are read over JDBC. Pushed-down filters exclude completed
    work as far as the database collation allows, and Spark then applies exact comparisons.
    Nothing is written to the database.
    """
    settings = settings or get_settings()
    run = begin_run(
        spark, "extract_open_work", source, target, settings, jdbc=bool(database)
    )
    tables = (
        _fetch_tables(run, database) if database else run.base.read_all(*CYCLE_TABLES)
    )
    queued = run.save("queued_jobs", queued_keys(tables, settings))
    return list_rows(run.finish_all(open_work(tables, queued)))


def _fetch_tables(run: Draft, database: Database) -> Tables:
    queue_filters, remaining_filters = extract_filters(database)
    queue_tables = copy_rows(run, database, queue_filters, "for_queue")
    remaining_tables = copy_rows(run, database, remaining_filters, "for_rest")
    combined_tables = {
        name: union_selections(name, queue_tables[name], remaining_tables[name])
        for name in queue_tables.keys() & remaining_tables.keys()
    }
    return {**queue_tables, **remaining_tables, **combined_tables}
