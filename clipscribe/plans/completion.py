"""Standalone completion roll-up jobs. They cover all project types and never undo a completion."""

from pyspark.sql import DataFrame, SparkSession

from clipscribe.model import TABLE_SPECS
from clipscribe.operators.completion import (
    ROLLUP_TABLES,
    TALLY_BUILDERS,
    cascade_promotions,
    filter_promotable,
    promotion_changes,
)
from clipscribe.operators.keyed import apply_changes
from clipscribe.operators.recording import with_updated_datetime
from clipscribe.settings import Settings, get_settings
from clipscribe.sources.output import begin_run


def complete_segments(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Promote each waiting segment whose transcription masters are all complete."""
    settings = settings or get_settings()
    return _run_completion_rollup(
        spark, source, target, settings, "segments", "job_masters"
    )


def complete_sections(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Promote each waiting section whose complete segment count equals its declared count."""
    settings = settings or get_settings()
    return _run_completion_rollup(
        spark, source, target, settings, "sections", "segments"
    )


def complete_assignees(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Promote each waiting assignee whose transcription jobs in the section are all complete."""
    settings = settings or get_settings()
    return _run_completion_rollup(
        spark, source, target, settings, "section_users", "job_subs"
    )


def completion_cascade(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Run all three roll-ups, like a cycle with no pending work, and return the promotions."""
    settings = settings or get_settings()
    run = begin_run(spark, "completion_cascade", source, target, settings)
    tables = run.base.read_all(*ROLLUP_TABLES)
    promotions = run.save(
        "promotions",
        with_updated_datetime(cascade_promotions(tables), run.run_time(settings)),
    )
    run.finish_all(apply_changes(tables, promotion_changes(promotions)))
    return promotions.drop("updated_datetime")


def _run_completion_rollup(
    spark: SparkSession,
    source: str,
    target: str | None,
    settings: Settings,
    parent_table: str,
    child_table: str,
) -> DataFrame:
    run = begin_run(spark, f"complete_{parent_table}", source, target, settings)
    tables = run.base.read_all(parent_table, child_table)
    promotions = with_updated_datetime(
        filter_promotable(TALLY_BUILDERS[parent_table](tables, "WAIT")),
        run.run_time(settings),
    )
    merge_spec = promotion_changes(promotions)[parent_table]
    table_spec = TABLE_SPECS[parent_table]
    output = run.finish(
        parent_table, merge_spec.applied_to(tables[parent_table], table_spec.key)
    )
    return output.selectExpr(*table_spec.columns)
