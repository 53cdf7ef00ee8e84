"""Queries that run each operator on a full source table and report counts and digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    crc32,
    expr,
    sort_array,
    struct,
)

from clipscribe.llm.boosted_trees import Forest
from clipscribe.llm.chat_windows import WindowConfig, format_windows, parse_windows
from clipscribe.llm.frames import get_tokenizer_path
from clipscribe.llm.host_rules import evaluate_quality_rules
from clipscribe.llm.license_scan import scan_licenses
from clipscribe.llm.line_dedup import drop_common_lines
from clipscribe.llm.neighbours import find_nearest_neighbours
from clipscribe.llm.order_minhash import cluster_near_duplicates
from clipscribe.llm.packing import pack_pieces
from clipscribe.llm.quality_classifier import (
    fit_quality_model,
    is_held_out,
    score_quality,
)
from clipscribe.llm.sentence_pieces import encode_pieces
from clipscribe.llm.suffix_dedup import remove_duplicate_substrings
from clipscribe.llm.token_pieces import tokenize_into_pieces
from clipscribe.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
MIN_QUALITY = 0.3


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents with BPE and split them into pieces that each fit in one sequence."""
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    return tokenize_into_pieces(docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS)


def quality_model(spark: SparkSession, source_dir: str) -> Forest:
    """Train the quality model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, source_dir, "labels").filter(~is_held_out())
    return fit_quality_model(read_table(spark, source_dir, "documents"), labels)


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each piece's position in the training sequences and a checksum of its token IDs."""
    pieces = training_pieces(read_table(spark, source_dir, "documents"))
    pieces = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = score_quality(
        read_table(spark, source_dir, "documents"), quality_model(spark, source_dir)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the lowest ID in each document's near-duplicate cluster and whether it has that ID."""
    clusters = cluster_near_duplicates(read_table(spark, source_dir, "documents"))
    return clusters.selectExpr("doc_id", "class_id", "doc_id <=> class_id AS kept")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier ones, with a digest of the remainder."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return remove_duplicate_substrings(docs).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality rule metrics and whether it and its host pass the rules."""
    return evaluate_quality_rules(
        read_table(spark, source_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
        "host",
        "host_rate",
    )


def license_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's license mentions, their positions and any matched license notices."""
    return scan_licenses(read_table(spark, source_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "bigint(array_min(mentions.word)) AS first_word",
        "bigint(array_max(mentions.word)) AS last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def conversation_digests(
    turns: DataFrame, config: WindowConfig = WindowConfig()
) -> DataFrame:
    """Format conversations into windows, parse them back, and hash the turns and loss texts.

    Unlike ``format_windows``, computing a conversation's SHA-256 requires all of it in one task.
    Only the text of split conversations is shuffled for this; the others are hashed locally.
    """
    block_keys = ["conv_id", "block", "is_split"]
    text_cols = ["turns", "loss"]
    windows = parse_windows(format_windows(turns, config)).selectExpr(
        *block_keys,
        "size(new_turns) AS n_turns",
        "length(text) AS formatted_chars",
        "length(concat_ws('', loss_texts)) AS loss_chars",
        "1 AS n_windows",
        "first_turn",
        r"concat_ws('', transform(new_turns, t -> concat(t.role, '\n', t.text, '\n'))) AS turns",
        "concat_ws('', loss_texts) AS loss",
    )

    def aggregate_parts(
        df: DataFrame, group_keys: list[str], hash_condition: str
    ) -> DataFrame:
        count_cols = ("n_turns", "formatted_chars", "loss_chars", "n_windows")
        sorted_parts = sort_array(collect_list(struct("first_turn", *text_cols)))
        df = df.groupBy(*group_keys).agg(
            F.min("first_turn").alias("first_turn"),
            *(F.sum(name).alias(name) for name in count_cols),
            *(concat_ws("", sorted_parts[name]).alias(name) for name in text_cols),
        )
        return df.withColumns(
            {
                name: expr(f"IF({hash_condition}, sha2({name}, 256), {name})")
                for name in text_cols
            }
        )

    blocks = aggregate_parts(windows, block_keys, "NOT is_split")
    return aggregate_parts(blocks, ["conv_id", "is_split"], "is_split").selectExpr(
        "conv_id",
        "n_turns",
        "turns AS turns_sha256",
        "loss_chars",
        "loss AS loss_sha256",
        "formatted_chars",
        "n_windows",
    )


def common_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the common lines dropped from each document, with a digest of the remaining text."""
    return drop_common_lines(read_table(spark, source_dir, "documents")).selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(dropped_lines)) AS n_dropped",
        "sha2(coalesce(text, ''), 256) AS kept_sha256",
    )


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SentencePiece token IDs and whether the round trip is lossless."""
    docs = read_table(spark, source_dir, "documents")
    return encode_pieces(
        docs, get_tokenizer_path("piece_bpe_32k.model"), verify=True
    ).selectExpr(
        "doc_id", "bigint(size(token_ids)) AS n_tokens", "is_lossless", "token_ids"
    )


def similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each vector whose ID is divisible by 50."""
    vectors = read_table(spark, source_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)
