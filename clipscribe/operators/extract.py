"""Extraction of only the workflow table rows that the next cycle needs."""

from pyspark.sql import DataFrame

from clipscribe.model import (
    ASSIGNEE_KEY,
    JOB,
    SECTION_KEY,
    SEGMENT_KEY,
    TABLE_SPECS,
    Tables,
)
from clipscribe.operators.joins import matching, union_all, without
from clipscribe.operators.payloads import with_project
from clipscribe.operators.queue import prune_to_backlog, has_project_type, open_jobs
from clipscribe.settings import Settings


def queued_keys(tables: Tables, settings: Settings) -> DataFrame:
    """Return all job keys a cycle could select, with ``pre_job_id`` and ``master_project_id``.

    Includes sibling jobs and jobs that would be rejected. Manifest text is not read.
    """
    tables = prune_to_backlog(tables)
    jobs = with_project(open_jobs(tables["job_subs"]), tables, "inner")
    jobs = jobs.filter(has_project_type(settings)).select(
        *JOB, "pre_job_id", "master_project_id"
    )
    result_keys = tables["job_sub_results"].selectExpr("job_master_id AS pre_job_id")
    return matching(jobs, result_keys, ["pre_job_id"])


def open_work(tables: Tables, queued: DataFrame) -> dict[str, DataFrame]:
    """Return each table's rows needed by ``queued_keys`` or a roll-up, once each and unmodified."""

    def filter_queued(table_name: str, *key_exprs: str) -> DataFrame:
        keys = queued.selectExpr(*key_exprs)
        return matching(tables[table_name], keys, keys.columns)

    def filter_waiting(table_name: str) -> DataFrame:
        return _filter_stt_rows(tables, table_name).filter("current_state = 'WAIT'")

    def filter_by_waiting_parent(
        parent_table: str, child_table: str, join_key: list[str]
    ) -> DataFrame:
        parent_keys = (
            filter_waiting(parent_table)
            .select(TABLE_SPECS[parent_table].key[: len(join_key)])
            .toDF(*join_key)
        )
        return matching(_filter_stt_rows(tables, child_table), parent_keys, join_key)

    selections = {
        "job_subs": (
            filter_queued("job_subs", "job_master_id", "job_sub_id AS id"),
            filter_by_waiting_parent("section_users", "job_subs", ASSIGNEE_KEY),
        ),
        "job_masters": (
            filter_queued("job_masters", "job_master_id AS id"),
            filter_by_waiting_parent("segments", "job_masters", SEGMENT_KEY),
        ),
        "job_sub_results": (
            filter_queued("job_sub_results", "pre_job_id AS job_master_id"),
            filter_queued("job_sub_results", *JOB),
        ),
        "segments": (
            filter_waiting("segments"),
            filter_by_waiting_parent("sections", "segments", SECTION_KEY),
        ),
    }
    return {
        name: union_selections(name, *parts) for name, parts in selections.items()
    } | {
        "job_sub_histories": filter_queued("job_sub_histories", *JOB),
        "projects": filter_queued("projects", "master_project_id AS id"),
        "sections": filter_waiting("sections"),
        "section_users": filter_waiting("section_users"),
    }


def union_selections(table_name: str, left: DataFrame, right: DataFrame) -> DataFrame:
    """Union two subsets of a table, skipping ``right`` rows whose key is already in ``left``."""
    return union_all([left, without(right, left, TABLE_SPECS[table_name].key)])


def _filter_stt_rows(tables: Tables, table_name: str) -> DataFrame:
    process_col = (
        "process_code"
        if "process_code" in TABLE_SPECS[table_name].columns
        else "current_process"
    )
    return tables[table_name].filter(f"{process_col} = 'STT'")
