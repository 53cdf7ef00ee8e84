"""Test quality rule counts against the reference SQL, and test host-level filtering."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clipscribe.llm.host_rules import fit_beta_prior, evaluate_quality_rules
from clipscribe.llm.queries import rule_verdicts
from clipscribe.llm.statements import RULE_COUNTS_SQL
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_docs,
    generate_text,
    run_sql,
    make_docs_table,
)
from tests.support import assert_same_rows, collect_rows


def assert_counts_match(evaluated_df, table):
    expected = run_sql(RULE_COUNTS_SQL, documents=table)
    assert_same_rows(collect_rows(evaluated_df.select(*expected[0])), expected)
    assert evaluated_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()


def test_edge_case_counts_match_reference_sql(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b\n", "a\t", "#|é ", "\n"]
    docs = [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(80)
    ] + make_edge_case_docs()
    assert_counts_match(
        evaluate_quality_rules(make_docs_df(spark, docs)), make_docs_table(docs)
    )


def test_sample_corpus_counts_match_reference_sql(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.001" / "documents.parquet")
    assert_counts_match(rule_verdicts(spark, str(data_dir / "sf0.001")), table)


@pytest.mark.usefixtures("both_plans")
def test_drops_passing_pages_of_large_but_not_small_low_quality_hosts(spark):
    source_stats = {f"site{n}.example": (n % 3, 30) for n in range(40)}
    source_stats |= {
        "HTTPS://www.Spam.example:80/page": (21, 30),
        "new.example": (2, 3),
        None: (9, 10),
    }
    pages = [
        (source, n < n_failed)
        for source, (n_failed, n_docs) in source_stats.items()
        for n in range(n_docs)
    ]
    docs = [
        (n, "short" if should_fail else generate_text(n, 25))
        for n, (_, should_fail) in enumerate(pages)
    ]
    evaluated_df = evaluate_quality_rules(
        make_docs_df(spark, docs, source=[source for source, _ in pages])
    )
    passing = {
        row["host"]: row for row in collect_rows(evaluated_df.filter("NOT base_failed"))
    }
    assert [host for host, row in passing.items() if not row["kept"]] == [
        "spam.example"
    ]
    assert (
        0.1 < passing["new.example"]["host_rate"] < 0.5
        and passing[""]["host_rate"] is None
    )


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 200, 5000)
    hosts = pa.table(
        {"docs": doc_counts, "failures": rng.binomial(doc_counts, rng.beta(2, 8, 5000))}
    )
    assert fit_beta_prior(spark.createDataFrame(hosts)) == pytest.approx(
        (2, 8), rel=0.1
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality_rules(make_docs_df(spark, [])).isEmpty()
