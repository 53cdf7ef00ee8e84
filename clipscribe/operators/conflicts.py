"""Conflict detection for jobs that were modified concurrently during a cycle."""

from pyspark.sql import DataFrame

from clipscribe.functions import quoted
from clipscribe.model import JOB
from clipscribe.operators.joins import matching

HAS_NO_CONFLICT = "verdict = 'RECORDED'"


def with_conflict_verdict(
    outcomes: DataFrame, snapshot: DataFrame, current: DataFrame
) -> DataFrame:
    """Add a ``verdict`` per outcome: ``DELETED`` or ``EDITED`` on conflict, else ``RECORDED``.

    ``snapshot`` and ``current`` both have the ``job_subs`` schema. A difference in any column
    counts as an edit, but a row rewritten with identical values does not.
    """
    row_struct = f"struct({', '.join(map(quoted, snapshot.columns))})"
    joined = outcomes
    for name, jobs in {"_as_read": snapshot, "_current": current}.items():
        job_structs = jobs.selectExpr(
            "job_master_id", "id AS job_sub_id", f"{row_struct} AS {name}"
        )
        joined = joined.join(matching(job_structs, outcomes, JOB), JOB, "left")
    verdict = """CASE
        WHEN _current IS NULL THEN 'DELETED'
        WHEN _current <=> _as_read THEN 'RECORDED'
        ELSE 'EDITED'
        END"""
    return joined.selectExpr(*outcomes.columns, f"{verdict} AS verdict")
