"""Train models on historical jobs to predict failures and rejections.

Both pipelines train on jobs created before a cutoff and score those created at or after it, so
the returned labels can be used for holdout evaluation. The model is saved to the target. To
score other jobs with it: ``RiskModel.load(spark, target).score(failure_examples(tables))``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipscribe.functions.times import timestamp_literal
from clipscribe.model import JOB, JOB_TABLES, Tables
from clipscribe.operators.payloads import (
    TRANSCRIPT_TABLES,
    stored_transcripts,
    select_stt_jobs,
    with_manifest,
    with_master,
)
from clipscribe.operators.risk import RiskModel
from clipscribe.settings import Settings, get_settings
from clipscribe.sources.output import Draft, begin_run
from clipscribe.sources.scratch import pin

_GROUP_COLUMNS = ["project_id", "user_id"]

# Failure risk grows with the clip count, and some manifests always fail.
_MANIFEST_FEATURES = {
    "log_clip_cnt": "log1p(array_size(manifest.clips))",
    "has_one_clip": "array_size(manifest.clips) = 1",
    "has_no_clips": "coalesce(array_size(manifest.clips), 0) = 0",
    "has_no_list": "manifest IS NOT NULL AND manifest.clips IS NULL",
    "has_odd_url": "exists(manifest.clips.url, url -> startswith(url, 'https://') IS NOT TRUE)",
}

_TRANSCRIPT_FEATURES = {
    "blank_share": "array_size(filter(entries.stt_text, text -> text = '')) / array_size(entries)",
    "log_entry_cnt": "ln(array_size(entries))",
    "log_entry_length": "log1p(length(array_join(entries.stt_text, '')) div array_size(entries))",
}


def predict_first_attempt_failure(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
    *,
    held_out_days: int = 31,
) -> DataFrame:
    """Predict a job's first-attempt failure probability from its manifest, project and user."""
    settings = settings or get_settings()
    job_name = "predict_first_attempt_failure"
    run = begin_run(
        spark, job_name, source, target, settings, held_out_days=held_out_days
    )
    examples = failure_examples(run.base.read_all(*JOB_TABLES))
    cutoff = _cutoff_expr(run.run_time(settings), held_out_days)
    return _train_and_score(
        run, examples, list(_MANIFEST_FEATURES), cutoff, "first_failed"
    )


def predict_transcript_rejection(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    settings: Settings | None = None,
    *,
    held_out_days: int = 31,
) -> DataFrame:
    """Predict a transcript's probability of rejection in review from its text, project and user."""
    settings = settings or get_settings()
    job_name = "predict_transcript_rejection"
    run = begin_run(
        spark, job_name, source, target, settings, held_out_days=held_out_days
    )
    examples = rejection_examples(run.base.read_all(*TRANSCRIPT_TABLES))
    cutoff = _cutoff_expr(run.run_time(settings), held_out_days)
    return _train_and_score(
        run, examples, list(_TRANSCRIPT_FEATURES), cutoff, "rejected"
    )


def failure_examples(tables: Tables) -> DataFrame:
    """Build features per transcription job, labelled by whether its first finished attempt failed."""
    labels = (
        tables["job_sub_histories"]
        .filter("state IN ('COMPLETE', 'FAIL')")
        .groupBy(*JOB)
        .agg(F.expr("min_by(state = 'FAIL', id) AS label"))
    )
    jobs = with_manifest(
        with_master(select_stt_jobs(tables["job_subs"]), tables, "pre_job_id"), tables
    )
    return _select_features(jobs, _MANIFEST_FEATURES).join(labels, JOB, "left")


def rejection_examples(tables: Tables) -> DataFrame:
    """Build features per non-empty transcript, labelled by whether it was rejected."""
    transcripts = stored_transcripts(tables).filter("array_size(entries) > 0")
    label_expr = "CASE reject_state WHEN '1' THEN true WHEN '0' THEN false END AS label"
    return _select_features(transcripts, _TRANSCRIPT_FEATURES, label_expr)


def _select_features(
    jobs: DataFrame, features: dict[str, str], *extra_exprs: str
) -> DataFrame:
    feature_exprs = (
        f"coalesce(double({expr}), 0) AS {name}" for name, expr in features.items()
    )
    return jobs.selectExpr(
        *JOB, "created_datetime", *_GROUP_COLUMNS, *feature_exprs, *extra_exprs
    )


def _cutoff_expr(run_time: datetime, days: int) -> str:
    return f"{timestamp_literal(run_time)} - INTERVAL {days} DAYS"


def _train_and_score(
    run: Draft,
    examples: DataFrame,
    feature_columns: list[str],
    cutoff: str,
    label_name: str,
) -> DataFrame:
    examples = pin(examples)
    training_df = examples.filter(f"created_datetime < {cutoff} AND label IS NOT NULL")
    model = RiskModel.train(run, training_df, feature_columns, _GROUP_COLUMNS)
    predictions = model.score(examples.filter(f"created_datetime >= {cutoff}"))
    return predictions.selectExpr(*JOB, f"label AS {label_name}", "probability")
