"""Consistency checks across the workflow tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clipscribe.functions import explode_matching_labels, exprs
from clipscribe.functions.transcripts import parse_transcript
from clipscribe.model import (
    CONTENT_TABLES,
    JOB,
    JOB_TABLES,
    QUEUE_TABLES,
    SECTION_KEY,
    SEGMENT_KEY,
    TABLE_SPECS,
)
from clipscribe.operators.completion import IS_PROMOTABLE, ROLLUP_TABLES, TALLY_BUILDERS
from clipscribe.operators.history import with_history_count
from clipscribe.operators.joins import lookup_join, union_all
from clipscribe.operators.payloads import select_stt_jobs, with_master, with_job_result
from clipscribe.sources.tables import read_tables


class ForeignKey(NamedTuple):
    """Child table columns that reference a parent table, in the order of the parent's key."""

    child: str
    columns: list[str]
    parent: str
    optional: bool = False


FOREIGN_KEYS = [
    ForeignKey("sections", ["project_id"], "projects"),
    ForeignKey("segments", SECTION_KEY, "sections"),
    ForeignKey("section_users", SECTION_KEY, "sections"),
    ForeignKey("job_masters", ["project_id"], "projects"),
    ForeignKey("job_masters", SEGMENT_KEY, "segments"),
    ForeignKey("job_masters", ["pre_job_id"], "job_masters", optional=True),
    ForeignKey("job_subs", ["job_master_id"], "job_masters"),
    ForeignKey("job_sub_results", JOB, "job_subs"),
    ForeignKey("job_sub_histories", JOB, "job_subs"),
]


def orphan_rows(spark: SparkSession, source: str) -> DataFrame:
    """List rows that violate a foreign key, which a cycle's joins would silently drop."""
    tables = read_tables(spark, source, *QUEUE_TABLES, *CONTENT_TABLES)
    return union_all(
        _find_orphans(fk, tables[fk.child], tables[fk.parent]) for fk in FOREIGN_KEYS
    )


def section_count_audit(spark: SparkSession, source: str) -> DataFrame:
    """Compare declared and actual segment counts to find sections that complete early or never."""
    sections, segments = read_tables(spark, source, "sections", "segments").values()
    counts = segments.groupBy(*SECTION_KEY).agg(
        *exprs(
            "count(*) AS actual_cnt",
            "count_if(current_process = 'STT' AND current_state = 'COMPLETE') AS done_cnt",
        )
    )
    return (
        sections.selectExpr(
            "project_id", "document_id", "id AS section_id", "segment_count"
        )
        .join(counts, SECTION_KEY, "left")
        .fillna(0, ["actual_cnt", "done_cnt"])
        .selectExpr(
            "*",
            """CASE
                WHEN segment_count IS NULL THEN 'UNDECLARED'
                WHEN segment_count <= 0 OR segment_count > actual_cnt THEN 'NEVER'
                WHEN segment_count < actual_cnt THEN 'EARLY'
                ELSE 'OK'
                END AS verdict""",
        )
    )


def premature_completions(spark: SparkSession, source: str) -> DataFrame:
    """Find complete segments, sections and assignees whose children now fail the roll-up rule."""
    tables = read_tables(spark, source, *ROLLUP_TABLES)
    child_counts = union_all(
        build_counts(tables, "COMPLETE") for build_counts in TALLY_BUILDERS.values()
    )
    return child_counts.filter(f"NOT {IS_PROMOTABLE}")


def job_state_drift(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile transcription jobs with their history, result and master to find partial writes."""
    tables = read_tables(spark, source, *JOB_TABLES)
    process_segment_expr = f"struct(process_code, {', '.join(SEGMENT_KEY)})"
    jobs = with_master(
        select_stt_jobs(tables["job_subs"]),
        tables,
        f"{process_segment_expr} AS master_place",
    )
    jobs = with_history_count(jobs, tables, "max_by(state, id) AS last_state")
    entries_expr = parse_transcript("IF(state = 'COMPLETE', value, NULL)")
    problem_conditions = {
        "UNKNOWN_STATE": "(state IN ('WAIT', 'PROGRESS', 'COMPLETE', 'FAIL')) IS NOT TRUE",
        "HISTORY_DIFFERS": "state IS DISTINCT FROM IF(history_cnt = 0, 'WAIT', last_state)",
        "NO_TRANSCRIPT": "state = 'COMPLETE' AND entries IS NULL",
        "NO_ERROR_MARK": "state = 'FAIL' AND value IS DISTINCT FROM 'ERROR'",
        "MASTER_DIFFERS": f"master_place IS NOT NULL AND master_place IS DISTINCT FROM {process_segment_expr}",
    }
    return (
        with_job_result(jobs, tables)
        .selectExpr("*", f"{entries_expr} AS entries")
        .selectExpr(
            *JOB, f"{explode_matching_labels(problem_conditions)} AS problem", "state"
        )
    )


def master_state_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find masters whose state, copied from the latest job, differs from their jobs' aggregate."""
    masters, jobs = read_tables(spark, source, "job_masters", "job_subs").values()
    derived_states = jobs.groupBy("job_master_id").agg(
        *exprs(
            """CASE
                WHEN count_if(state = 'COMPLETE') = count(*) THEN 'COMPLETE'
                WHEN bool_or(state = 'PROGRESS') THEN 'PROGRESS'
                WHEN bool_or(state = 'FAIL') THEN 'FAIL'
                ELSE 'WAIT'
                END AS derived_state""",
            "count(*) AS job_cnt",
            "count_if(state = 'COMPLETE') AS complete_cnt",
        )
    )
    return (
        masters.filter("process_code = 'STT'")
        .selectExpr("id AS job_master_id", "current_state")
        .join(derived_states, "job_master_id", "left")
        .fillna({"derived_state": "NO_JOBS", "job_cnt": 0, "complete_cnt": 0})
        .filter("current_state IS DISTINCT FROM derived_state")
    )


def _find_orphans(fk: ForeignKey, children: DataFrame, parents: DataFrame) -> DataFrame:
    join_keys = [f"part{n}" for n in range(len(fk.columns))]
    has_null_key = " OR ".join(f"{key} IS NULL" for key in join_keys)
    child_spec = TABLE_SPECS[fk.child]
    parent_spec = TABLE_SPECS[fk.parent]
    children = children.selectExpr(
        *child_spec.key, *(f"{c} AS {key}" for c, key in zip(fk.columns, join_keys))
    )
    if fk.optional:
        children = children.filter(f"NOT ({has_null_key})")
    parents = parents.selectExpr(
        *(f"{c} AS {key}" for c, key in zip(parent_spec.key, join_keys))
    )
    return lookup_join(children, parents, join_keys, "left_anti").selectExpr(
        f"'{fk.child}' AS child_table",
        f"'{fk.parent}' AS parent_table",
        f"{child_spec.row_key} AS row_key",
        f"IF({has_null_key}, 'NULL_REFERENCE', 'NO_PARENT') AS problem",
    )
