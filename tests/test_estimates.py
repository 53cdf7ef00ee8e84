"""Validate sketches against exact values, models on held-out jobs, and edit distances."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean

import numpy as np
import pytest

from clipscribe.model import JOB_TABLES
from clipscribe.operators.risk import RiskModel
from clipscribe.plans.change_feed import approx_active_users
from clipscribe.plans.forecast import forecast_job_arrivals
from clipscribe.plans.long_running import recognizer_agreement
from clipscribe.plans.manifests import approx_frequent_clips
from clipscribe.plans.predictions import (
    failure_examples,
    predict_first_attempt_failure,
    predict_transcript_rejection,
    rejection_examples,
)
from clipscribe.plans.recognizer_load import approx_latency_quantiles
from clipscribe.sources.tables import read_tables
from clipscribe.statements import build_statement
from tests.odd_workflow import make_edge_case_workflow
from tests.support import assert_same_rows, collect_rows, run_sql, write_tables

MODELS = [
    (predict_first_attempt_failure, failure_examples, "log_clip_cnt"),
    (predict_transcript_rejection, rejection_examples, "blank_share"),
]


@pytest.fixture(scope="module", params=["sf0.1", "odd rows", "no rows"])
def source(request, data_dir, tmp_path_factory) -> str:
    if request.param == "sf0.1":
        return str(data_dir / request.param)
    tables = make_edge_case_workflow(seed=7) if request.param == "odd rows" else {}
    return write_tables(tmp_path_factory.mktemp("tables"), **tables)


def roc_auc(rows, score_col: str) -> float:
    negatives = np.sort([row[score_col] for row in rows if not row["label"]])
    positives = [row[score_col] for row in rows if row["label"]]
    rank_sum = sum(
        np.searchsorted(negatives, positives, side).mean() for side in ("left", "right")
    )
    return rank_sum / 2 / len(negatives)


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b):
            costs.append(
                min(prev_costs[j] + (x != y), prev_costs[j + 1] + 1, costs[j] + 1)
            )
    return costs[-1]


def test_approx_active_users_and_jobs_are_within_tolerance(spark, source):
    users, jobs = defaultdict(set), defaultdict(set)
    for row in run_sql("FROM job_sub_changes", source):
        job_key, day = (row["job_master_id"], row["job_sub_id"]), row[
            "changed_at"
        ].date()
        if None not in (row["project_id"], *job_key):
            jobs[row["project_id"], day].add(job_key)
            users[row["project_id"], day] |= {row["user_id"]} - {None}
    estimates = collect_rows(approx_active_users(spark, source))
    assert sorted((row["project_id"], row["work_date"]) for row in estimates) == sorted(
        jobs
    )
    for row in estimates:
        week = [(row["project_id"], row["work_date"] - timedelta(n)) for n in range(7)]
        for name, daily_ids in (("users", users), ("jobs", jobs)):
            for period, days in (("day", week[:1]), ("week", week)):
                exact = len(set().union(*(daily_ids[day] for day in days)))
                assert row[f"{period}_{name}"] == pytest.approx(exact, rel=0.05, abs=1)


def test_approx_frequent_clips_finds_heavy_hitters(spark, source):
    urls = [clip["url"] for clip in run_sql(build_statement("manifest_clips"), source)]
    exact = Counter(url for url in urls if url is not None)
    total = exact.total()
    estimates = {
        row["url"]: row for row in collect_rows(approx_frequent_clips(spark, source))
    }
    assert {
        url for url, count in exact.items() if count >= 0.002 * total
    } <= estimates.keys()
    for url, row in estimates.items():
        assert exact[url] >= 0.001 * total and row["total_clips"] == total
        assert abs(row["clip_estimate"] - exact[url]) <= 0.001 * total


def test_approx_latency_quantiles_are_within_rank_error(spark, source):
    groups = defaultdict(list)
    for row in run_sql(build_statement("operation_results"), source):
        start, end = row["submitted_at"], row["done_at"]
        if start and end and end >= start:
            monday = start.date() - timedelta(start.weekday())
            groups[row["language_code"], monday].append(
                (end - start) // timedelta(milliseconds=1)
            )
    estimates = collect_rows(approx_latency_quantiles(spark, source))
    assert len(estimates) == len(groups)
    for row in estimates:
        latencies = sorted(groups[row["language_code"], row["week_start"]])
        n = len(latencies)
        assert row["operation_cnt"] == n
        for percent in (50, 90, 99):
            ranks = [
                rank
                for rank, ms in enumerate(latencies, 1)
                if ms == row[f"p{percent}_ms"]
            ]
            assert any(abs(rank - n * percent / 100) <= 0.005 * n + 1 for rank in ranks)


def test_agreement_matches_code_point_edit_distance(spark, source):
    pairs_sql = f"""
        SELECT job_master_id, job_sub_id, pos, operation_id,
               stored.stt_text AS stored, heard.stt_text AS heard
        FROM ({build_statement("transcript_entries")}) stored
        JOIN ({build_statement("master_clips")}) USING (job_master_id, pos)
        JOIN ({build_statement("first_answers")}) heard USING (url, language_code)"""
    expected = run_sql(pairs_sql, source)
    for row in expected:
        reference = row.pop("stored")
        hypothesis = row.pop("heard")
        distance = edit_distance(reference, hypothesis)
        row.update(
            stored_chars=len(reference),
            heard_chars=len(hypothesis),
            edit_distance=distance,
        )
        row.update(error_rate=distance / len(reference) if reference else None)
    assert_same_rows(collect_rows(recognizer_agreement(spark, source)), expected)


@pytest.mark.parametrize(("job", "examples_of", "baseline"), MODELS)
def test_saved_model_beats_baselines_on_held_out_jobs(
    spark, data_dir, tmp_path, job, examples_of, baseline
):
    source = str(data_dir / "sf0.1")
    predictions = job(spark, source, str(tmp_path))
    examples = examples_of(read_tables(spark, source, *JOB_TABLES))
    scored = RiskModel.load(spark, str(tmp_path)).score(examples)
    is_held_out = "created_datetime >= TIMESTAMP_NTZ '2029-12-01'"
    cols = ["job_master_id", "job_sub_id", "probability"]
    assert_same_rows(
        collect_rows(scored.where(is_held_out)[cols]), collect_rows(predictions[cols])
    )

    labelled = scored.where("label IS NOT NULL")
    base_rate = fmean(
        row["label"] for row in collect_rows(labelled.where(f"NOT {is_held_out}"))
    )
    held_out = collect_rows(labelled.where(is_held_out))
    assert roc_auc(held_out, "probability") > roc_auc(held_out, baseline) > 0.55
    brier_score = fmean((row["probability"] - row["label"]) ** 2 for row in held_out)
    assert brier_score < fmean((base_rate - row["label"]) ** 2 for row in held_out)


@pytest.mark.parametrize("job", [model[0] for model in MODELS])
def test_models_score_every_job_even_without_training_data(spark, tmp_path, job):
    source = write_tables(tmp_path, **make_edge_case_workflow(seed=7))
    scores = [row["probability"] for row in collect_rows(job(spark, source))]
    assert scores and all(0 < score < 1 for score in scores)
    untrained = collect_rows(job(spark, source, held_out_days=999))
    assert {row["probability"] for row in untrained} == {0.5}


def squared_error(forecast, actuals) -> float:
    return ((forecast - actuals.actual_cnt) ** 2).sum()


def count_daily_arrivals(source) -> Counter:
    jobs = run_sql(
        "FROM job_subs WHERE process_code = 'STT' AND project_id IS NOT NULL", source
    )
    dated = [job for job in jobs if job["created_datetime"]]
    start = date(2029, 12, 18)
    return Counter(
        (j["project_id"], (j["created_datetime"].date() - start).days) for j in dated
    )


def test_forecast_covers_every_known_project_and_day(spark, source):
    arrivals = count_daily_arrivals(source)
    rows = collect_rows(forecast_job_arrivals(spark, source))
    assert all(0 <= row.pop("forecast_cnt") < 1e6 for row in rows)
    expected = [
        {"project_id": project, "work_date": date(2029, 12, 18 + day)}
        | {"actual_cnt": arrivals[project, day]}
        for project in {project for project, day in arrivals if day < 0}
        for day in range(14)
    ]
    assert_same_rows(rows, expected)


def test_forecast_beats_seasonal_naive_and_mean_baselines(spark, data_dir):
    source = str(data_dir / "sf0.1")
    arrivals = count_daily_arrivals(source)
    forecast = forecast_job_arrivals(spark, source).toPandas()
    days = [(day - date(2029, 12, 18)).days for day in forecast.work_date]
    last_week = [
        arrivals[project, day % 7 - 7]
        for project, day in zip(forecast.project_id, days)
    ]
    assert squared_error(forecast.forecast_cnt, forecast) < squared_error(
        last_week, forecast
    )

    history = [(day, count) for (_, day), count in arrivals.items() if day < 0]
    mean = sum(count for _, count in history) / -min(history)[0]
    totals = forecast.groupby("work_date").sum()
    assert squared_error(totals.forecast_cnt, totals) < squared_error(mean, totals)
