"""Test the license scan's filtered join against brute-force matching of blocks to templates."""

import random
import re

import pyarrow.parquet as pq
import pytest

from clipscribe.llm.license_scan import PHRASES, TEMPLATES, scan_licenses
from clipscribe.llm.queries import license_labels
from tests.llm.corpus import (
    make_docs_df,
    make_edge_case_docs,
    generate_text,
    make_docs_table,
)
from tests.support import assert_same_rows, collect_rows


def tokenize(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def expected_row(doc_id, text, threshold):
    words = tokenize(text)
    mentions = sorted(
        (pos, label)
        for label, phrase in ((label, tokenize(phrase)) for label, phrase in PHRASES)
        for pos in range(len(words))
        if words[pos : pos + len(phrase)] == phrase
    )
    matches = sorted(
        (pos, label, containment)
        for label, template in (
            (label, set(tokenize(notice))) for label, notice in TEMPLATES
        )
        for pos in range(0, len(words), 24)
        if (containment := len(template & set(words[pos : pos + 48])) / len(template))
        >= threshold
    )
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "mentions": [dict(zip(["word", "label"], hit)) for hit in mentions],
        "matches": [
            dict(zip(["word", "label", "containment"], hit)) for hit in matches
        ],
        "labels": sorted({hit[1] for hit in mentions + matches}),
        "score": 1.0 if mentions else max((hit[2] for hit in matches), default=0.0),
    }


@pytest.mark.parametrize("threshold", [0.5, 0.85, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    # The corrupted license notices are synthetic test data.
    rng = random.Random(0)
    docs = make_edge_case_docs()
    for n in range(200):
        notices = " ".join(text for _, text in rng.sample(TEMPLATES + PHRASES, 2))
        words = [word for word in notices.split() if rng.random() > n % 4 / 10]
        docs.append(
            (
                n,
                rng.choice(" \n").join(
                    [generate_text(n, n % 50), *words, generate_text(-n, 9)]
                ),
            )
        )
    actual = collect_rows(scan_licenses(make_docs_df(spark, docs), threshold=threshold))
    assert sum(bool(row["matches"]) for row in actual) > 50
    assert_same_rows(actual, (expected_row(*doc, threshold) for doc in docs))


def test_report_counts_phrases_and_includes_notice_labels(spark, tmp_path):
    # The license notices are synthetic test data.
    docs = [
        (1, "See MIT_license; CC BY-NC, cc\nby."),
        (2, "MİT license, émit license"),
        (3, None),
    ]
    pq.write_table(make_docs_table(docs), tmp_path / "documents.parquet")
    assert sorted(map(tuple, license_labels(spark, str(tmp_path)).collect())) == [
        (1, 8, 3, 1, 6, "cc-by,mit", "cc-by,cc-by-nc,mit", 1.0),
        (2, 4, 0, None, None, "", "", 0.0),
        (3, 0, 0, None, None, "", "", 0.0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_docs_df(spark, [])).isEmpty()
