"""Lookup and parsing of the manifests and transcripts in ``job_sub_results``."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from clipscribe.functions.languages import language_code
from clipscribe.functions.manifests import parse_manifest
from clipscribe.functions.transcripts import parse_transcript
from clipscribe.model import JOB, JOB_ATTRIBUTES, Tables
from clipscribe.operators.joins import lookup_join, matching

RECORDING_TABLES = ["job_sub_results", "job_masters"]
TRANSCRIPT_TABLES = ["job_subs", "job_sub_results"]

_IS_ARRAY = r"value RLIKE r'^\s*\['"


def select_jobs(job_subs: DataFrame) -> DataFrame:
    """Select the declared job columns, aliasing ``id`` to ``job_sub_id`` to match other tables."""
    return job_subs.selectExpr(
        "job_master_id", "id AS job_sub_id", *JOB_ATTRIBUTES, "updated_datetime"
    )


def select_stt_jobs(job_subs: DataFrame, *states: str) -> DataFrame:
    """Return the transcription jobs from ``select_jobs``, optionally filtered by state."""
    condition = "process_code = 'STT'"
    if states:
        condition += f" AND state IN ({', '.join(map(repr, states))})"
    return select_jobs(job_subs).filter(condition)


def prune_to_jobs(
    tables: Tables,
    condition: str,
    materialize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> dict[str, DataFrame]:
    """Prune the tables to jobs matching a condition and their masters, manifests and history.

    Completed work grows without bound, so this keeps it out of the shuffles for pending work.
    ``materialize`` can persist the jobs and masters, which are used to filter the other tables.
    """
    jobs = materialize(tables["job_subs"].filter(condition))
    masters = materialize(
        matching(tables["job_masters"], jobs.selectExpr("job_master_id AS id"), ["id"])
    )
    keys_by_table = {
        "job_sub_results": masters.selectExpr("pre_job_id AS job_master_id"),
        "job_sub_histories": jobs.selectExpr("job_master_id", "id AS job_sub_id"),
    }
    pruned = {
        name: matching(tables[name], keys, keys.columns)
        for name, keys in keys_by_table.items()
        if name in tables
    }
    return {**tables, "job_subs": jobs, "job_masters": masters, **pruned}


def parse_recordings(
    tables: Tables, clip_columns: Iterable[str] = ("url",)
) -> DataFrame:
    """Parse recording masters' results into ``manifest``, keeping ``raw_text`` if parsing fails.

    Results are parsed before the join, so only the required fields are shuffled.
    """
    json_candidate = f"IF(contains(value, '{{') AND NOT {_IS_ARRAY}, value, NULL)"
    results = (
        tables["job_sub_results"]
        .selectExpr(
            *JOB, "value", f"{parse_manifest(json_candidate, clip_columns)} AS manifest"
        )
        .selectExpr(*JOB, "manifest", "IF(manifest IS NULL, value, NULL) AS raw_text")
    )
    masters = (
        tables["job_masters"]
        .filter("process_code = 'REC'")
        .selectExpr("id AS job_master_id")
    )
    return lookup_join(results, masters, ["job_master_id"], "inner")


def explode_clips(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode ``clips`` into rows with the job key, ``extra_columns``, ``pos`` and clip fields."""
    return df.selectExpr(
        *JOB, *extra_columns, "posexplode(clips) AS (pos, clip)"
    ).selectExpr(*JOB, *extra_columns, "pos", "clip.*")


def recording_clips(
    tables: Tables, clip_columns: Iterable[str] = ("url",)
) -> DataFrame:
    """Return the clips of all parseable recording manifests."""
    return explode_clips(
        parse_recordings(tables, clip_columns).selectExpr(*JOB, "manifest.clips")
    )


def with_job_result(jobs: DataFrame, tables: Tables, how: str = "left") -> DataFrame:
    """Add each job's stored result ``value`` and its timestamp, ``result_updated``."""
    results = tables["job_sub_results"]
    return jobs.join(
        results.selectExpr(*JOB, "value", "updated_datetime AS result_updated"),
        JOB,
        how,
    )


def stored_transcripts(tables: Tables) -> DataFrame:
    """Return completed STT jobs whose result is a transcript, with its parsed ``entries``."""
    array_results = {"job_sub_results": tables["job_sub_results"].filter(_IS_ARRAY)}
    return (
        with_job_result(
            select_stt_jobs(tables["job_subs"], "COMPLETE"), array_results, "inner"
        )
        .selectExpr("*", f"{parse_transcript('value')} AS entries")
        .filter("entries IS NOT NULL")
    )


def with_master(
    jobs: DataFrame, tables: Tables, *columns: str, how: str = "left"
) -> DataFrame:
    """Add columns from each job's master, specified as SQL expressions."""
    masters = tables["job_masters"].selectExpr("id AS job_master_id", *columns)
    return lookup_join(jobs, masters, ["job_master_id"], how)


def with_project(jobs: DataFrame, tables: Tables, how: str = "left") -> DataFrame:
    """Add the master's ``pre_job_id`` and the language and type of the master's project.

    The join key is ``master_project_id``, even if the job references a different project.
    """
    projects = tables["projects"].selectExpr(
        "id AS master_project_id",
        "true AS has_project",
        "project_type_code",
        "to_lang",
        f"{language_code('to_lang')} AS language_code",
    )
    master_columns = (
        "true AS has_master",
        "pre_job_id",
        "project_id AS master_project_id",
    )
    jobs = with_master(jobs, tables, *master_columns, how=how)
    return lookup_join(jobs, projects, ["master_project_id"], how)


def with_manifest_text(jobs: DataFrame, tables: Tables, how: str = "left") -> DataFrame:
    """Add each job's manifest row: the result with the lowest job id for its ``pre_job_id``.

    The added columns are ``pre_sub_id``, ``manifest_text`` and ``manifest_updated``. The row is
    selected using only key columns, so the manifest text goes through a single join.
    """
    results = tables["job_sub_results"].selectExpr(
        "job_master_id AS pre_job_id",
        "job_sub_id AS pre_sub_id",
        "value AS manifest_text",
        "updated_datetime AS manifest_updated",
    )
    manifest_keys = results.groupBy("pre_job_id").agg(
        expr("min(pre_sub_id) AS pre_sub_id")
    )
    jobs = lookup_join(jobs, manifest_keys, ["pre_job_id"], how)
    return lookup_join(jobs, results, ["pre_job_id", "pre_sub_id"], how)


def with_manifest(jobs: DataFrame, tables: Tables, how: str = "left") -> DataFrame:
    """Add the ``with_manifest_text`` columns and the parsed ``manifest``."""
    manifest_expr = f"{parse_manifest('manifest_text')} AS manifest"
    return with_manifest_text(jobs, tables, how).selectExpr("*", manifest_expr)
