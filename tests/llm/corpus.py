"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Docs = list[tuple[int | None, str | None]]

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "score",
    "computed",
    "row",
    "shard",
    "id",
    "head",
    "key",
    "length",
    "odd.name",
)

_SYLLABLES = "an be ci do ë fu ga hi jo ka lu mé no 音 pa ri so tu".split()


def generate_text(seed: object, n_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(n_words))


def make_edge_case_docs() -> Docs:
    """Return edge-case documents.

    Covers nulls, blanks, duplicate rows and IDs, extreme IDs, control characters and a long text.
    """
    duplicate_text = generate_text("twice", 40)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\n"),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9005, generate_text("one id", 30)),
        (9005, generate_text("two texts", 30)),
        (None, duplicate_text),
        (None, None),
        (-(2**63), "\0 a\x85b\xa0c\u2028d 🙂\r\nİ K"),
        (2**63 - 1, "x"),
        (9006, "\n".join(generate_text(("long", n), 400) for n in range(60))),
    ]


def make_docs_df(
    spark: SparkSession, docs: Iterable[tuple], **columns: list
) -> DataFrame:
    """Build a multi-partition documents DataFrame that includes ``CONFLICTING_COLUMNS``."""
    return spark.createDataFrame(make_docs_table(docs, **columns)).repartition(3)


def make_docs_table(docs: Iterable[tuple], **columns: list) -> pa.Table:
    docs = list(docs)
    string_cols = {
        "text": [text for _, text in docs],
        "source": [None] * len(docs),
    } | columns
    string_cols |= {name: [name] * len(docs) for name in CONFLICTING_COLUMNS}
    id_col = {"doc_id": pa.array([doc_id for doc_id, _ in docs], pa.int64())}
    return pa.table(
        id_col
        | {name: pa.array(values, pa.string()) for name, values in string_cols.items()}
    )


def run_sql(sql: str, **tables: pa.Table) -> list[dict]:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table().to_pylist()


def preserves_extra_columns(rows: list[dict]) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
