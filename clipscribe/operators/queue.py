"""Job selection for a cycle, with validation to reject jobs that cannot be started."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from clipscribe.functions.manifests import parse_manifest
from clipscribe.model import JOB, Tables
from clipscribe.operators.history import with_history_count, with_next_history_id
from clipscribe.operators.joins import with_shuffle_hint
from clipscribe.operators.payloads import (
    select_jobs,
    prune_to_jobs,
    with_manifest_text,
    with_project,
)
from clipscribe.settings import Settings

# Failed jobs are retried in every subsequent cycle.
IS_PENDING = "process_code = 'STT' AND state IN ('WAIT', 'FAIL')"


def open_jobs(job_subs: DataFrame) -> DataFrame:
    """Return the transcription jobs awaiting a first attempt or a retry."""
    return select_jobs(job_subs).filter(IS_PENDING)


def prune_to_backlog(tables: Tables) -> dict[str, DataFrame]:
    """Filter out most rows that are not needed by any pending job."""
    return prune_to_jobs(tables, IS_PENDING)


def has_project_type(settings: Settings) -> Column:
    type_code = col("project_type_code")
    allowed_types = settings.project_types
    return (
        type_code.isNotNull()
        if allowed_types is None
        else type_code.isin(list(allowed_types))
    )


def select_queue(tables: Tables, settings: Settings) -> DataFrame:
    """Select pending jobs that have a master, a project of an allowed type and a manifest row.

    All three conditions depend only on the master, so sibling jobs are dropped before the joins.
    """
    jobs = open_jobs(tables["job_subs"])
    if settings.one_per_master:
        row_number_expr = (
            "row_number() OVER (PARTITION BY job_master_id ORDER BY job_sub_id) AS turn"
        )
        jobs = jobs.selectExpr("*", row_number_expr).filter("turn = 1").drop("turn")
    jobs = with_project(jobs, tables, "inner").filter(has_project_type(settings))
    jobs = with_manifest_text(jobs, tables, "inner")
    return with_history_count(jobs, tables)


def take_next_jobs(
    jobs: DataFrame, limit: int, after_master_id: int | None, after_sub_id: int | None
) -> DataFrame:
    """Return the next ``limit`` jobs by key after a job, or after a master if no sub id is set."""
    if after_master_id is not None:
        master_id = col("job_master_id")
        is_later_sibling = (master_id == after_master_id) & (
            col("job_sub_id") > lit(after_sub_id)
        )
        jobs = jobs.filter((master_id > after_master_id) | is_later_sibling)
    return jobs.orderBy(*JOB).limit(limit)


def with_reject_reason(queue: DataFrame, tables: Tables) -> DataFrame:
    """Add the parsed ``manifest`` and, for jobs that cannot be started, a ``reject_reason``.

    A missing clip list or invalid entries in the manifest do not cause rejection: the job runs and
    fails.
    """
    reason = """CASE
        WHEN id_taken THEN 'HISTORY_ID'
        WHEN manifest IS NULL THEN 'MANIFEST'
        WHEN language_code IS NULL THEN 'LANGUAGE'
        END"""
    return (
        with_next_history_id(queue, tables)
        .selectExpr("*", f"{parse_manifest('manifest_text')} AS manifest")
        .selectExpr("*", f"{reason} AS reject_reason")
    )


def build_validated_queue(
    tables: Tables, settings: Settings, is_pruned: bool = False
) -> DataFrame:
    """Build and validate a cycle's queue. Raw manifest text is retained only for rejected jobs.

    Args:
        is_pruned: Whether ``prune_to_backlog`` was already applied. Does not affect the result.
    """
    if is_pruned:
        large_tables = ("job_masters", "job_sub_results", "job_sub_histories")
        tables = {
            **tables,
            **{name: with_shuffle_hint(tables[name]) for name in large_tables},
        }
    else:
        tables = prune_to_backlog(tables)
    return with_reject_reason(select_queue(tables, settings), tables).selectExpr(
        *JOB,
        "state",
        "user_id",
        "process_code",
        "reject_state",
        "next_history_id",
        "master_project_id",
        "project_type_code",
        "to_lang",
        "language_code",
        "manifest.clips AS clips",
        "reject_reason",
        "IF(reject_reason IS NULL, NULL, manifest_text) AS rejected_text",
    )


def accepted_jobs(validated_queue: DataFrame) -> DataFrame:
    return validated_queue.filter("reject_reason IS NULL")


def rejected(validated_queue: DataFrame) -> DataFrame:
    """Return the jobs that a cycle skips, with the details needed to fix them manually."""
    return validated_queue.filter("reject_reason IS NOT NULL").selectExpr(
        *JOB, "reject_reason", "to_lang", "rejected_text AS value"
    )
