"""Change data capture (CDC) for jobs, tolerating late-arriving and duplicate records."""

from pyspark.sql import DataFrame

from clipscribe.functions import quoted
from clipscribe.model import JOB, JOB_ATTRIBUTES, TABLE_SPECS
from clipscribe.operators.joins import matching, union_all, without
from clipscribe.operators.keyed import latest_per_key

_IS_VALID_CHANGE = """(op IN ('INSERT', 'UPDATE', 'DELETE')
    AND job_master_id IS NOT NULL AND job_sub_id IS NOT NULL)"""


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    return changes.filter(_IS_VALID_CHANGE)


def unusable_changes(changes: DataFrame) -> DataFrame:
    """Return changes with an unknown operation or an incomplete key."""
    return changes.filter(f"{_IS_VALID_CHANGE} IS NOT TRUE")


def get_latest_changes(changes: DataFrame, *columns: str) -> DataFrame:
    """Return the latest valid change for each job, including deletes, with the given columns.

    ``changes`` may be a streaming DataFrame.
    """
    valid_changes = filter_valid_changes(changes).selectExpr(
        *JOB, "change_id", "changed_at", "op", *columns
    )
    return latest_per_key(valid_changes, JOB, "struct(changed_at, change_id)")


def merge_changes(job_subs: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each job's latest change unless the stored row is newer, and add ``merge_action``."""
    key = TABLE_SPECS["job_subs"].key
    source_columns = {name: name for name in JOB_ATTRIBUTES} | {
        "updated_datetime": "changed_at"
    }
    latest = get_latest_changes(changes, *JOB_ATTRIBUTES).selectExpr(
        "job_master_id",
        "job_sub_id AS id",
        f"struct(op, {', '.join(source_columns.values())}) AS _change",
    )
    should_apply = (
        "_change IS NOT NULL AND (updated_datetime > _change.changed_at) IS NOT TRUE"
    )
    columns = [
        (
            f"IF(_applies, _change.{source_columns[c]}, {c}) AS {c}"
            if c in source_columns
            else quoted(c)
        )
        for c in job_subs.columns
    ]
    action = "IF(_applies, IF(_stored, 'REPLACED', 'ADDED'), NULL) AS merge_action"
    changed_jobs = changes.withColumnRenamed("job_sub_id", "id")
    merged = (
        matching(job_subs, changed_jobs, key)
        .selectExpr("*", "true AS _stored")
        .join(latest, key, "full")
        .selectExpr("*", f"{should_apply} AS _applies")
        .filter("NOT (_applies AND _change.op = 'DELETE')")
        .selectExpr(*columns, action)
    )
    return union_all([merged, without(job_subs, changed_jobs, key)]).fillna(
        "KEPT", ["merge_action"]
    )
