"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage. All stages except the last preserve
the document schema and keep ``n_chars`` in sync with the text.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from clipscribe.llm.frames import unique_column_name
from clipscribe.llm.line_dedup import drop_common_lines
from clipscribe.llm.order_minhash import drop_near_duplicates
from clipscribe.llm.packing import pack_pieces
from clipscribe.llm.quality_classifier import score_quality
from clipscribe.llm.queries import (
    MIN_QUALITY,
    SEQUENCE_TOKENS,
    quality_model,
    training_pieces,
)
from clipscribe.llm.suffix_dedup import remove_duplicate_substrings
from clipscribe.sources.scratch import pin
from clipscribe.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with a quality classifier trained on the labels in ``sf_dir``.

    All rows are kept if there are no labels.
    """
    score_col = unique_column_name(docs, "score")
    scored_df = score_quality(docs, quality_model(spark, sf_dir), score_col)
    return scored_df.filter(col(score_col) >= MIN_QUALITY).drop(score_col)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents.

    Each such line is retained in only one document. No rows are dropped.
    """
    return _recompute_char_counts(drop_common_lines(docs, details=False))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest ID per cluster.

    Rows with a null ID are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of at least 50 bytes that also occur in a document with a lower ID.

    No rows are dropped.
    """
    return _recompute_char_counts(remove_duplicate_substrings(docs, details=False))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into pieces and assign each piece a position in a training sequence."""
    return pack_pieces(training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_boilerplate),
    ("minhash_near_dedup", keep_one_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = pin(stage(spark, docs, sf_dir))
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )
