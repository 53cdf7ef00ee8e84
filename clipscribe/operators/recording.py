"""Merge specs that record claims, outcomes and forced failures in the four job tables.

Inputs must have the event time in ``updated_datetime``; ``with_updated_datetime`` adds it.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from clipscribe.functions.times import timestamp_literal
from clipscribe.model import JOB, Tables
from clipscribe.operators.history import with_history_count, with_next_history_id
from clipscribe.operators.joins import matching, union_all
from clipscribe.operators.keyed import MergeSpec, latest_per_key


def with_updated_datetime(df: DataFrame, run_time: datetime) -> DataFrame:
    return df.withColumn("updated_datetime", expr(timestamp_literal(run_time)))


def claim_changes(jobs: DataFrame) -> dict[str, MergeSpec]:
    """Build changes that set jobs and masters to ``PROGRESS`` and add a history row per job."""
    claims = jobs.withColumn("state", lit("PROGRESS"))
    return {
        "job_subs": _job_state_change(claims),
        "job_masters": master_state_change(claims),
        "job_sub_histories": _history_change(_history_rows(claims)),
    }


def outcome_changes(outcomes: DataFrame) -> dict[str, MergeSpec]:
    """Build changes for the outcomes of already claimed jobs, adding one history row per job."""
    return _final_state_changes(outcomes) | {
        "job_sub_histories": _history_change(_history_rows(outcomes))
    }


def attempt_changes(
    attempts: DataFrame, latest_attempts: DataFrame | None = None
) -> dict[str, MergeSpec]:
    """Build changes for claims and outcomes together, so ``PROGRESS`` appears only in the history.

    If a job was attempted more than once, ``latest_attempts`` must hold each job's last attempt.
    """
    claim_history = _history_rows(attempts, state="'PROGRESS'")
    outcome_history = _history_rows(attempts, number="next_history_id + 1")
    state_changes = _final_state_changes(
        attempts if latest_attempts is None else latest_attempts
    )
    return state_changes | {
        "job_sub_histories": _history_change(
            union_all([claim_history, outcome_history])
        )
    }


def validate_fail_requests(requests: DataFrame, tables: Tables) -> DataFrame:
    """Deduplicate the requests and add the ``job_exists`` and ``refused`` flags.

    A request is refused if its job's next history id is already in use.
    """
    requests = requests.filter("job_master_id IS NOT NULL").selectExpr(*JOB).distinct()
    jobs = tables["job_subs"].selectExpr(
        "job_master_id", "id AS job_sub_id", "user_id", "process_code", "true AS found"
    )
    filtered_tables = {
        "job_sub_histories": matching(tables["job_sub_histories"], requests, JOB)
    }
    requests_with_jobs = requests.join(matching(jobs, requests, JOB), JOB, "left")
    return with_next_history_id(
        with_history_count(requests_with_jobs, filtered_tables), filtered_tables
    ).selectExpr(
        *JOB,
        "user_id",
        "process_code",
        "next_history_id",
        "found IS NOT NULL AS job_exists",
        "found IS NOT NULL AND id_taken AS refused",
    )


def failure_changes(requests: DataFrame) -> dict[str, MergeSpec]:
    """Build changes that fail the requested masters and existing jobs. No result is written."""
    failures = requests.withColumns({"state": lit("FAIL"), "reject_state": lit("0")})
    jobs = failures.filter("job_exists")
    return {
        "job_subs": _job_state_change(jobs),
        "job_masters": master_state_change(failures),
        "job_sub_histories": _history_change(_history_rows(jobs)),
    }


def master_state_change(jobs: DataFrame) -> MergeSpec:
    """Build a change that sets each master to its latest job's state, ignoring sibling jobs."""
    updates = jobs.selectExpr(
        "job_master_id AS id",
        "job_sub_id",
        "state AS current_state",
        "updated_datetime",
    )
    latest_updates = latest_per_key(
        updates, ["id"], "struct(updated_datetime, job_sub_id)"
    ).drop("job_sub_id")
    return MergeSpec(latest_updates, ("current_state", "updated_datetime"))


def _final_state_changes(outcomes: DataFrame) -> dict[str, MergeSpec]:
    results = outcomes.selectExpr(*JOB, "value", "updated_datetime")
    return {
        "job_subs": _job_state_change(outcomes),
        "job_masters": master_state_change(outcomes),
        "job_sub_results": MergeSpec(
            results, ("value", "updated_datetime"), insert=True
        ),
    }


def _job_state_change(jobs: DataFrame) -> MergeSpec:
    updates = jobs.selectExpr(
        "job_master_id", "job_sub_id AS id", "state", "updated_datetime"
    )
    return MergeSpec(updates, ("state", "updated_datetime"))


def _history_rows(
    jobs: DataFrame, number: str = "next_history_id", state: str = "state"
) -> DataFrame:
    return jobs.selectExpr(
        f"{number} AS id",
        *JOB,
        "user_id",
        "process_code",
        f"{state} AS state",
        f"IF({state} = 'COMPLETE', reject_state, '0') AS reject_state",
    )


def _history_change(history: DataFrame) -> MergeSpec:
    return MergeSpec(history, ("state",), insert=True)
