"""Test that each pipeline stage removes exactly the content it targets."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import length

import corpus_pipeline
from clipscribe.sources.scratch import pin
from tests.llm.corpus import (
    preserves_extra_columns,
    make_edge_case_docs,
    generate_text,
    make_docs_table,
)
from tests.support import collect_rows


def write_corpus(output_dir, docs, labels):
    pq.write_table(make_docs_table(docs), output_dir / "documents.parquet")
    schema = pa.schema({"doc_id": "int64", "quality": "int32"})
    labels_table = pa.table([list(labels), list(labels.values())], schema=schema)
    pq.write_table(labels_table, output_dir / "labels.parquet")
    return str(output_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    line = generate_text("line", 6)
    passage = generate_text("passage", 60)
    texts = {n: generate_text(n, 30 + 9 * n) for n in range(40)}
    texts |= {n: f"{texts[n]}\n{line}" for n in (1, 2, 3)}
    texts |= {
        50: texts[20],
        51: f"new {texts[21]}",
        52: f"{passage}.{generate_text(52, 99)}",
    }
    texts |= {53: f"{generate_text(53, 99)}:{passage}"}
    # The spam documents are synthetic test data.
    spam = {n: f"BUY{n}!! " * 80 for n in range(100, 130)}
    labels = dict.fromkeys([*texts, 9001, 9004], 1) | dict.fromkeys(range(100, 125), 0)
    sf_dir = write_corpus(
        tmp_path, [*(texts | spam).items(), *make_edge_case_docs()], labels
    )

    expected = [texts, texts | {n: texts[n].removesuffix(f"\n{line}") for n in (1, 2)}]
    expected.append({n: text for n, text in expected[-1].items() if n not in (50, 51)})
    expected.append(expected[-1] | {53: texts[53].removesuffix(passage)})
    docs_df = spark.read.parquet(f"{sf_dir}/documents.parquet").withColumn(
        "n_chars", length("text")
    )
    input_dtypes = docs_df.dtypes
    for (_, stage), expected_texts in zip(corpus_pipeline.STAGES, expected):
        docs_df = pin(stage(spark, docs_df, sf_dir))
        rows = collect_rows(docs_df)
        assert {
            row["doc_id"]: row["text"] for row in rows if row["doc_id"] in range(200)
        } == expected_texts
        assert docs_df.dtypes == input_dtypes and preserves_extra_columns(rows)
        assert all(
            row["n_chars"] == len(row["text"])
            for row in rows
            if row["text"] is not None
        )
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, sf_dir)
    assert packed_df.filter("piece = 0").count() == len(rows)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], {})).isEmpty()
