"""Test line deduplication against the reference SQL, and index updates against a full rebuild."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from clipscribe.llm.cuckoo import CuckooFilter
from clipscribe.llm.line_dedup import LineIndex, drop_common_lines
from clipscribe.llm.queries import common_lines
from clipscribe.llm.statements import COMMON_LINES_SQL
from tests.llm.corpus import (
    preserves_extra_columns,
    make_docs_df,
    make_edge_case_docs,
    generate_text,
    run_sql,
    make_docs_table,
)
from tests.support import assert_same_rows, collect_rows


def make_documents(doc_ids, line_pool_size):
    rng = random.Random(line_pool_size)
    return [
        (
            n,
            "\n".join(
                generate_text(rng.randrange(line_pool_size), 4) for _ in range(6)
            ),
        )
        for n in doc_ids
    ]


def assert_matches_sql(cleaned_df, docs):
    digest_expr = "sha2(coalesce(text, ''), 256) AS kept_sha256"
    actual_df = cleaned_df.selectExpr(
        "doc_id", "n_lines", "size(dropped_lines) AS n_dropped", digest_expr
    )
    assert_same_rows(
        collect_rows(actual_df),
        run_sql(COMMON_LINES_SQL, documents=make_docs_table(docs)),
    )


def test_cuckoo_filter_supports_insert_lookup_and_delete():
    keys, absent_keys = np.random.default_rng(0).integers(
        0, 2**64, (2, 30_000, 2), np.uint64
    )
    cuckoo = CuckooFilter.of(keys[:10_000])
    assert cuckoo.add(keys[10_000:]) and cuckoo.may_hold(keys).all()
    assert cuckoo.may_hold(absent_keys).mean() < 0.001
    cuckoo = CuckooFilter(cuckoo.to_bytes())
    cuckoo.remove(keys[::2])
    assert (
        cuckoo.may_hold(keys[1::2]).all() and cuckoo.may_hold(keys[::2]).mean() < 0.001
    )
    assert not cuckoo.add(absent_keys)


@pytest.mark.usefixtures("both_plans")
def test_line_keys_normalize_only_ascii_and_use_document_frequency(spark):
    line = "Twenty code points é"
    docs = [
        (1, f"{line}\n{line}"),
        (2, f"own\n \t{line.replace('code', 'CODE')}\r\n"),
        (3, line),
    ]
    docs += [
        (4, f"{line}\nx\n{line}"),
        (5, line.upper()),
        (6, f"\xa0{line}"),
        (None, line),
    ]
    docs += [(n, "é" * 19) for n in (7, 8, 9)] + [
        (n, "z" * 30) for n in (10, 10, 11, None)
    ]
    docs += [
        (1, f"another text\n{line}"),
        *make_edge_case_docs(),
        *make_documents(range(20, 60), 90),
    ]
    cleaned_df = drop_common_lines(make_docs_df(spark, docs))
    assert_matches_sql(cleaned_df, docs)
    rows = collect_rows(cleaned_df.filter("doc_id IN (2, 4, 9001)").orderBy("doc_id"))
    assert [row["text"] for row in rows] == ["own\n", docs[3][1], None]
    assert preserves_extra_columns(rows)


def test_incremental_inserts_and_deletes_match_full_rebuild(spark, tmp_path):
    old_docs = make_documents(range(10), 20)
    new_docs = make_documents(range(10, 150), 200)
    LineIndex.build(make_docs_df(spark, old_docs), shards=3).save(str(tmp_path))
    updated_index = LineIndex.load(spark, str(tmp_path)).insert(
        make_docs_df(spark, new_docs + old_docs[:3])
    )
    assert_matches_sql(
        updated_index.apply(make_docs_df(spark, old_docs + new_docs)),
        old_docs + new_docs,
    )

    reverted_index = updated_index.delete(
        make_docs_df(spark, [*new_docs, (777, None), (None, None)])
    )
    assert_matches_sql(reverted_index.apply(make_docs_df(spark, old_docs)), old_docs)
    assert_same_rows(
        collect_rows(reverted_index.counts),
        collect_rows(LineIndex.load(spark, str(tmp_path)).counts),
    )
    filter_bytes = b"".join(
        row["cuckoo"] for row in collect_rows(reverted_index.filters)
    )
    n_common_lines = reverted_index.counts.filter("n_docs >= 3").count()
    assert (
        np.count_nonzero(np.frombuffer(filter_bytes, np.uint16)) == n_common_lines > 0
    )


def test_sample_corpus_matches_reference_sql(spark, data_dir):
    table = pq.read_table(data_dir / "sf0.01" / "documents.parquet")
    actual = collect_rows(common_lines(spark, str(data_dir / "sf0.01")))
    assert_same_rows(actual, run_sql(COMMON_LINES_SQL, documents=table))


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(make_docs_df(spark, [])).isEmpty()
