"""Persist one micro-batch of a streaming cycle, writing only the affected rows.

A batch can be as large as a full table. Its keys may be broadcast to avoid shuffling a stored
table, but joins between its own rows always use ``with_shuffle_hint``.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from clipscribe.concurrency import run_concurrently
from clipscribe.model import CONTENT_TABLES, JOB, TABLE_SPECS, Tables
from clipscribe.operators.completion import cascade_promotions, promotion_changes
from clipscribe.operators.joins import (
    lookup_join,
    matching,
    with_shuffle_hint,
    union_all,
)
from clipscribe.operators.keyed import MergeSpec, MergeSpecs
from clipscribe.operators.recording import (
    attempt_changes,
    master_state_change,
    with_updated_datetime,
)
from clipscribe.settings import Settings
from clipscribe.sources.output import Draft


def to_processed_jobs(outcomes: DataFrame) -> DataFrame:
    """Select the outcome columns stored in the ``processed_jobs`` table."""
    return outcomes.select(*JOB, "state", "updated_datetime")


def build_batch_changes(
    outcomes: DataFrame, processed_jobs: DataFrame | None
) -> dict[str, MergeSpec]:
    """Build the merge specs for a batch's outcomes.

    A master takes the state of its job with the highest ID, even if an earlier batch processed it.
    """
    changes = attempt_changes(outcomes)
    if processed_jobs is not None:
        masters = with_shuffle_hint(
            outcomes.select("job_master_id", "updated_datetime").distinct()
        )
        previous_jobs = lookup_join(
            processed_jobs.drop("updated_datetime"), masters, ["job_master_id"], "inner"
        )
        changes["job_masters"] = master_state_change(
            union_all([to_processed_jobs(outcomes), previous_jobs])
        )
    return changes


def touched_rows(tables: Tables, changes: MergeSpecs) -> dict[str, DataFrame]:
    return {
        name: change.touched_rows(tables[name], TABLE_SPECS[name].key)
        for name, change in changes.items()
    }


def build_upsert_rows(
    backlog: Tables, results: DataFrame, changes: MergeSpecs
) -> dict[str, DataFrame]:
    """Return the rows to upsert into each job table.

    The backlog has everything except the jobs' own results, which are looked up in ``results``.
    """
    job_results = matching(results, changes["job_sub_results"].rows, JOB)
    tables = _with_shuffled_tables(backlog, ["job_subs", "job_masters"])
    return touched_rows(tables | {"job_sub_results": job_results}, changes)


def upsert_tables(draft: Draft, upserts: Tables) -> None:
    """Upsert rows into workflow tables by primary key, and into any other table by job key."""

    def upsert_table(name: str) -> None:
        draft.merge(
            name, upserts[name], TABLE_SPECS[name].key if name in TABLE_SPECS else JOB
        )

    run_concurrently(draft.spark, upserts, upsert_table)


def roll_up_and_publish(
    draft: Draft, tables: Tables, settings: Settings, reports: Tables
) -> None:
    """Roll up completion from the draft's jobs and masters, then publish it with ``reports``."""
    tables = {
        **tables,
        **{name: draft.read(name) for name in ("job_subs", "job_masters")},
    }
    promotions = with_updated_datetime(
        cascade_promotions(_with_shuffled_tables(tables, CONTENT_TABLES)),
        draft.run_time(settings),
    )
    saved_tables = draft.save_all({"promotions": promotions, **reports})
    upsert_tables(
        draft, touched_rows(tables, promotion_changes(saved_tables["promotions"]))
    )
    draft.publish()


def _with_shuffled_tables(
    tables: Tables, table_names: Iterable[str]
) -> dict[str, DataFrame]:
    return {**tables, **{name: with_shuffle_hint(tables[name]) for name in table_names}}
