"""Completion roll-ups from masters and jobs to segments, sections and assignees.

A *tally* holds the expected and completed child counts of one such parent: ``table_name``, its
section key, ``member_id`` (segment, section or user), ``expected_cnt`` and ``done_cnt``.
Only children of parents in the requested state are counted, so completed work costs only a scan.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clipscribe.functions import exprs
from clipscribe.model import ASSIGNEE_KEY, CONTENT_TABLES, JOB, SECTION_KEY, Tables
from clipscribe.operators.joins import lookup_join, union_all
from clipscribe.operators.keyed import MergeSpec
from clipscribe.operators.recording import with_updated_datetime

MEMBER_KEY = [*SECTION_KEY, "member_id"]
IS_PROMOTABLE = "(done_cnt > 0 AND done_cnt <=> expected_cnt)"
ROLLUP_TABLES = [*CONTENT_TABLES, "job_masters", "job_subs"]

# Expressions that map tally columns to each table's key.
_KEY_EXPRS = {
    "segments": [*SECTION_KEY, "member_id AS id"],
    "sections": ["project_id", "document_id", "member_id AS id"],
    "section_users": [*SECTION_KEY, "member_id AS user_id", "'STT' AS process_code"],
}


def segment_tallies(tables: Tables, state: str) -> DataFrame:
    """Count total and completed STT masters for each segment in the given STT state."""
    segments = _members_in_state(tables["segments"], "current_process", state, "id")
    master_counts = _count_children(
        tables["job_masters"], segments, "segment_id", "current_state"
    )
    return _select_tally("segments", segments.join(master_counts, MEMBER_KEY, "left"))


def section_tallies(
    tables: Tables, state: str, promoted: DataFrame | None = None
) -> DataFrame:
    """Return declared and completed segment counts for each section in the given STT state.

    ``promoted`` holds segment promotions that have not been applied to the table yet.
    """
    completed = _members_in_state(
        tables["segments"], "current_process", "COMPLETE", "id"
    )
    if promoted is not None:
        completed = union_all([completed, promoted.selectExpr(*MEMBER_KEY)])
    segment_counts = completed.groupBy(*SECTION_KEY).agg(expr("count(*) AS done_cnt"))
    sections = tables["sections"].withColumnRenamed("id", "section_id")
    sections = _members_in_state(
        sections, "current_process", state, "section_id", "segment_count"
    )
    return _select_tally(
        "sections", sections.join(segment_counts, SECTION_KEY, "left"), "segment_count"
    )


def assignee_tallies(tables: Tables, state: str) -> DataFrame:
    """Count total and completed STT jobs per section for each assignee in the given STT state."""
    assignees = _members_in_state(
        tables["section_users"], "process_code", state, "user_id"
    )
    job_counts = _count_children(tables["job_subs"], assignees, "user_id", "state")
    return _select_tally(
        "section_users", assignees.join(job_counts, MEMBER_KEY, "left")
    )


TALLY_BUILDERS = {
    "segments": segment_tallies,
    "sections": section_tallies,
    "section_users": assignee_tallies,
}


def filter_promotable(tallies: DataFrame) -> DataFrame:
    """Return promotions for tallies whose ``done_cnt`` is positive and equals ``expected_cnt``."""
    return tallies.filter(IS_PROMOTABLE).selectExpr(
        "table_name", *MEMBER_KEY, "done_cnt AS child_cnt"
    )


def cascade_promotions(tables: Tables) -> DataFrame:
    """Return all due promotions. Section counts include segments promoted in the same call."""
    segments = filter_promotable(segment_tallies(tables, "WAIT"))
    sections = filter_promotable(section_tallies(tables, "WAIT", segments))
    return union_all(
        [segments, sections, filter_promotable(assignee_tallies(tables, "WAIT"))]
    )


def cascade_promotions_over_cycles(
    tables: Tables, attempts: DataFrame, first_run: datetime
) -> DataFrame:
    """Compute in one pass what ``cascade_promotions`` would promote after each cycle, and when.

    ``tables`` is the snapshot before the first cycle. ``attempts`` holds the outcomes of all
    cycles, distinguished by ``updated_datetime``.
    """
    masters = tables["job_masters"].filter("process_code = 'STT'")
    masters = masters.selectExpr(
        "id AS job_master_id", *SECTION_KEY, "segment_id", "current_state"
    )
    previous_state = (
        "lag(state) OVER (PARTITION BY job_master_id ORDER BY updated_datetime)"
    )
    done_delta = f"int(state = 'COMPLETE') - int(coalesce({previous_state}, current_state) <=> 'COMPLETE')"
    master_events = (
        attempts.groupBy("job_master_id", "updated_datetime")
        .agg(expr("max_by(state, job_sub_id) AS state"))
        .join(masters, "job_master_id")
    )
    jobs = tables["job_subs"].selectExpr(
        "job_master_id", "id AS job_sub_id", *ASSIGNEE_KEY
    )
    completions = attempts.filter("state = 'COMPLETE'").selectExpr(
        *JOB, "updated_datetime"
    )
    job_events = completions.join(jobs, JOB)

    def find_promotions(
        table_name: str, events: DataFrame, member_col: str, delta: str = "1"
    ) -> DataFrame:
        initial_tallies = with_updated_datetime(
            TALLY_BUILDERS[table_name](tables, "WAIT"), first_run
        )
        columns = (
            *SECTION_KEY,
            f"{member_col} AS member_id",
            f"{delta} AS done_cnt",
            "updated_datetime",
        )
        return _earliest_promotions(
            union_all([initial_tallies, events.selectExpr(*columns)])
        )

    segments = find_promotions("segments", master_events, "segment_id", done_delta)
    sections = find_promotions("sections", segments, "section_id")
    return union_all(
        [segments, sections, find_promotions("section_users", job_events, "user_id")]
    )


def promotion_changes(promotions: DataFrame) -> dict[str, MergeSpec]:
    """Build merges that mark promoted rows permanently complete as of ``updated_datetime``."""
    new_values = ["'COMPLETE' AS current_state", "updated_datetime"]
    return {
        name: MergeSpec(
            promotions.filter(f"table_name = '{name}'").selectExpr(*key, *new_values),
            ("current_state", "updated_datetime"),
        )
        for name, key in _KEY_EXPRS.items()
    }


def _earliest_promotions(timeline: DataFrame) -> DataFrame:
    """Find each promotion's earliest time from initial tallies and later ``done_cnt`` deltas."""
    aggregations = {"table_name": "max", "expected_cnt": "max", "done_cnt": "sum"}
    running_window = (
        f"OVER (PARTITION BY {', '.join(MEMBER_KEY)} ORDER BY updated_datetime)"
    )
    return (
        timeline.groupBy(*MEMBER_KEY, "updated_datetime")
        .agg(*exprs(*(f"{func}({c}) AS {c}" for c, func in aggregations.items())))
        .withColumns(
            {
                c: expr(f"{func}({c}) {running_window}")
                for c, func in aggregations.items()
            }
        )
        .filter(IS_PROMOTABLE)
        .groupBy(*exprs("table_name", *MEMBER_KEY, "done_cnt AS child_cnt"))
        .agg(expr("min(updated_datetime) AS updated_datetime"))
    )


def _members_in_state(
    table: DataFrame, process_col: str, state: str, member_col: str, *extra_columns: str
) -> DataFrame:
    members = table.filter(f"{process_col} = 'STT' AND current_state = '{state}'")
    return members.selectExpr(
        *SECTION_KEY, f"{member_col} AS member_id", *extra_columns
    )


def _count_children(
    children: DataFrame, parents: DataFrame, member_col: str, state: str
) -> DataFrame:
    children = children.filter("process_code = 'STT'")
    children = children.selectExpr(*SECTION_KEY, f"{member_col} AS member_id", state)
    return (
        lookup_join(children, parents, MEMBER_KEY, "left_semi")
        .groupBy(*MEMBER_KEY)
        .agg(
            *exprs(
                "count(*) AS child_cnt", f"count_if({state} = 'COMPLETE') AS done_cnt"
            )
        )
    )


def _select_tally(
    table_name: str, df: DataFrame, expected_expr: str = "coalesce(child_cnt, 0)"
) -> DataFrame:
    return df.selectExpr(
        f"'{table_name}' AS table_name",
        *MEMBER_KEY,
        f"{expected_expr} AS expected_cnt",
        "coalesce(done_cnt, 0) AS done_cnt",
    )
