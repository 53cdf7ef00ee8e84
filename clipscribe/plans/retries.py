"""Follow-up cycles: retries, draining the backlog, and backfills."""

from datetime import timedelta
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from clipscribe.concurrency import run_concurrently
from clipscribe.functions import exprs
from clipscribe.model import JOB, TABLE_SPECS, Tables
from clipscribe.operators.audio import locate_clips, with_content_columns
from clipscribe.operators.completion import (
    cascade_promotions_over_cycles,
    promotion_changes,
)
from clipscribe.operators.joins import matching, union_all
from clipscribe.operators.keyed import MergeSpec, apply_changes, latest_per_key
from clipscribe.operators.payloads import (
    select_stt_jobs,
    with_manifest,
    with_manifest_text,
    with_job_result,
    with_project,
)
from clipscribe.operators.queue import prune_to_backlog, has_project_type, open_jobs
from clipscribe.operators.recording import attempt_changes, with_updated_datetime
from clipscribe.operators.standing import job_records
from clipscribe.operators.transcription import REQUEST_KEY, clip_requests, job_outcomes
from clipscribe.plans.cycle import CYCLE_TABLES, run_cycle
from clipscribe.plans.steps import (
    TranscriptionResult,
    with_audio_table,
    materialize_backlog,
    recognize_requests,
    report_totals,
    get_or_create_queue,
    build_step_reports,
    transcribe_queue,
)
from clipscribe.settings import Settings, get_settings
from clipscribe.sources.output import JobOutput, begin_run
from clipscribe.sources.scratch import pin
from clipscribe.sources.tables import read_table

CYCLE_INTERVAL = timedelta(minutes=10)


def retry_after_cycle(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Run a cycle on a previous cycle's output and compare each job's outcome across the two.

    Failed jobs have no retry limit; a successful retry overwrites their ``ERROR`` result.
    """
    settings = settings or get_settings()
    first_outcomes = read_table(spark, source, "outcomes").selectExpr(
        *JOB, "state AS first_state"
    )
    tables = run_cycle(spark, source, target, settings).tables
    second_outcomes = tables["outcomes"].selectExpr(*JOB, "state AS second_state")
    return job_records(
        first_outcomes.join(second_outcomes, JOB, "full"), tables
    ).selectExpr(
        *JOB, "first_state", "second_state", "value", "history_cnt", "updated_datetime"
    )


def drain_queue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Run cycles until one completes no jobs, and return an attempt summary per claimed job.

    With a fixed run time, cycle timestamps are ten minutes apart. Each cycle processes only the
    remaining backlog and publishes only its outcomes and counts; the full tables are written once,
    at the end. Clips are located once, and successful transcripts are reused in the next cycle.
    Audio not transcribed in the first cycle is cached so that later cycles do not scan the store.
    """
    settings = settings or get_settings()
    output = JobOutput(spark, "drain_queue", source, target, settings)
    source_tables = output.source.read_all(*with_audio_table(CYCLE_TABLES, settings))
    first_run_time = output.draft(1).run_time(settings)
    tables = materialize_backlog(source_tables)
    backlog_history = tables["job_sub_histories"]
    # Sibling jobs share their master's manifest, so the first queue covers every cycle's clips.
    requests = clip_requests(
        get_or_create_queue(output.draft(1), tables, settings, narrowed=True)
    )
    if not settings.download:
        tables["clip_places"] = pin(
            matching(locate_clips(source_tables["audio_files"]), requests, ["url"])
        )
    cached_transcripts = None
    outcomes = []
    summaries = []
    for cycle in count(1):
        run = output.draft(cycle)
        transcription = transcribe_queue(
            run, tables, settings, cached_transcripts, narrowed=True
        )
        outcomes.append(transcription.outcomes.selectExpr("*", f"{cycle} AS cycle"))
        summary = run.save_all(
            build_step_reports(transcription, source_tables, settings)
        )["run_summary"]
        summaries.append(summary.selectExpr(f"{cycle} AS cycle", "*"))
        totals = report_totals(summary)
        run.publish(**totals)
        if not totals["complete_cnt"]:
            break
        tables = _remaining_backlog(tables, transcription, settings)
        cached_transcripts = tables["heard"]
        if "clip_places" in tables:
            tables = _filter_untranscribed_audio(tables, requests, transcription.texts)
        if settings.run_time:
            settings = settings.but(run_time=settings.run_time + CYCLE_INTERVAL)

    run = output.draft(cycle + 1)
    attempts = union_all(outcomes)
    last_attempts, promotions = run.save_all(
        {
            "last_attempts": latest_per_key(attempts, JOB, "cycle"),
            "promotions": cascade_promotions_over_cycles(
                source_tables, attempts, first_run_time
            ),
        }
    ).values()
    changes = attempt_changes(attempts, last_attempts) | promotion_changes(promotions)
    table_name = "job_sub_histories"
    build_history = partial(
        changes.pop(table_name).appended_to,
        source_tables[table_name],
        TABLE_SPECS[table_name].key,
        backlog_history,
    )
    extra_tables = {table_name: build_history, "run_summary": union_all(summaries)}
    output_tables = run.finish_all(apply_changes(source_tables, changes) | extra_tables)
    attempt_stats = attempts.groupBy(*JOB).agg(
        *exprs(
            "min(cycle) AS first_cycle",
            "max(cycle) AS last_cycle",
            "count(*) AS attempt_cnt",
        )
    )
    return job_records(attempt_stats, output_tables).selectExpr(
        *attempt_stats.columns, "state", "value", "history_cnt", "updated_datetime"
    )


def retranscribe_stale_jobs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Retranscribe completed jobs whose manifest changed after their transcript was stored.

    Applies to all project types. The stored value is overwritten only on success; job states and
    histories are unchanged.
    """
    settings = settings or get_settings()
    run = begin_run(spark, "retranscribe_stale_jobs", source, target, settings)
    table_names = ["job_subs", "job_masters", "job_sub_results", "projects"]
    tables = run.base.read_all(*with_audio_table(table_names, settings))
    stale_jobs = run.save("stale_jobs", lambda: _find_stale_jobs(tables))

    runnable_jobs = stale_jobs.filter("is_runnable")
    transcripts = recognize_requests(
        run, clip_requests(runnable_jobs), tables, settings
    )
    outcomes = run.save(
        "outcomes",
        with_updated_datetime(
            job_outcomes(runnable_jobs, transcripts), run.run_time(settings)
        ),
    )
    result_updates = MergeSpec(
        outcomes.filter("state = 'COMPLETE'"), ("value", "updated_datetime")
    )
    output_tables = run.finish_all(
        apply_changes(tables, {"job_sub_results": result_updates})
    )

    stale_outcomes = stale_jobs.join(outcomes.selectExpr(*JOB, "state"), JOB, "left")
    return with_job_result(stale_outcomes, output_tables).selectExpr(
        *JOB,
        "coalesce(state, 'REJECTED') AS outcome",
        "old_value",
        "value",
        "result_updated",
    )


def _remaining_backlog(
    tables: Tables, transcription: TranscriptionResult, settings: Settings
) -> Tables:
    """Prune the tables and cached transcripts (``heard``) to jobs eligible for the next cycle."""
    jobs = with_project(open_jobs(tables["job_subs"]), tables, "inner")
    jobs = (
        jobs.filter(has_project_type(settings))
        .join(transcription.outcomes.filter("state = 'COMPLETE'"), JOB, "left_anti")
        .withColumnRenamed("job_sub_id", "id")
        .selectExpr(*TABLE_SPECS["job_subs"].columns)
    )
    changes = attempt_changes(transcription.outcomes)
    # Skip these updates: queue selection ignores master state and treats WAIT and FAIL alike.
    del changes["job_subs"], changes["job_masters"]
    backlog = prune_to_backlog(
        {**tables, **apply_changes(tables, changes), "job_subs": pin(jobs)}
    )
    remaining_queue = matching(
        transcription.queue, backlog["job_subs"], ["job_master_id"]
    )
    transcripts = transcription.texts.filter("error_code IS NULL")
    backlog["heard"] = matching(
        transcripts, clip_requests(remaining_queue), REQUEST_KEY
    )
    table_names = [*changes, "job_masters", "heard"]
    return backlog | run_concurrently(
        jobs.sparkSession, table_names, lambda name: pin(backlog[name])
    )


def _filter_untranscribed_audio(
    tables: Tables, requests: DataFrame, transcripts: DataFrame
) -> Tables:
    """Return the tables with ``audio_files`` filtered to requested clips that lack a transcript.

    Failing clips are spread across nearly all data files, so each retry would otherwise scan the
    whole store.
    """
    tables = dict(tables)
    pending_requests = requests.join(
        transcripts.filter("error_code IS NULL"), REQUEST_KEY, "left_anti"
    )
    urls = pending_requests.select("url").distinct()
    clip_locations = tables.pop("clip_places")
    return tables | {
        "audio_files": with_content_columns(
            tables["audio_files"], urls, "content", places=clip_locations
        )
    }


def _find_stale_jobs(tables: Tables) -> DataFrame:
    """Identify stale jobs by timestamp, then load manifests and results for only those jobs."""
    jobs = with_job_result(
        select_stt_jobs(tables["job_subs"], "COMPLETE"), tables, "inner"
    )
    jobs = pin(
        with_manifest_text(with_project(jobs, tables), tables, "inner")
        .filter("manifest_updated > result_updated")
        .selectExpr(*JOB, "pre_job_id", "language_code")
    )
    master_ids = jobs.selectExpr(
        "explode(array(job_master_id, pre_job_id)) AS job_master_id"
    )
    pruned_tables = {
        "job_sub_results": matching(
            tables["job_sub_results"], master_ids, ["job_master_id"]
        )
    }
    return with_job_result(
        with_manifest(jobs, pruned_tables, "inner"), pruned_tables, "inner"
    ).selectExpr(
        *JOB,
        "language_code",
        "manifest.clips AS clips",
        "manifest IS NOT NULL AND language_code IS NOT NULL AS is_runnable",
        "value AS old_value",
    )
