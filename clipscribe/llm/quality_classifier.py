"""Score document quality with boosted trees trained on text statistics."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, crc32, xxhash64

from clipscribe.llm.arrays import (
    get_bytes_and_offsets,
    to_list_array,
    parent_indices,
    run_start_mask,
    segment_sums,
)
from clipscribe.llm.boosted_trees import BoostingParams, Forest, fit_forest
from clipscribe.llm.frames import with_kernel_columns
from clipscribe.llm.shingles import hash_shingles, words_of

# Byte classes whose relative frequencies are used as features. All other bytes form an extra class.
_BYTE_CLASSES = (
    b"\n",
    b" \t",
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".",
    b",;:",
    b"!?",
    b"#*$%&@^~",
    b"|/\\_=+-",
    b"<>{}[]()",
    bytes(range(0x80, 0x100)),
)
# Word n-gram sizes used to measure repetition.
_REPEAT_NGRAM_SIZES = (1, 2, 5)


def is_held_out(num_folds: int = 5) -> Column:
    """Return whether a row's ``doc_id`` is in the holdout fold, or false if it is null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(0)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a model to predict ``labels.quality`` using only text statistics as features.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Multiple labels
    for the same ``doc_id`` are averaged. With no valid labels, the model scores every text 0.5.

    Args:
        max_rows: Maximum number of training rows, sampled by a hash of ``doc_id``. Limits both the
            broadcast labels and the features collected to the driver.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    training_data = (
        with_kernel_columns(
            labelled_docs, "statistics array<float>", lambda: _statistics_column
        )
        .select("doc_id", "quality", "statistics")
        .orderBy(xxhash64("doc_id"), "doc_id", "statistics")
        .limit(max_rows)
        .toArrow()
    )
    features = np.array(training_data["statistics"].to_numpy().tolist())
    return fit_forest(features, training_data["quality"].to_numpy(), params)


def score_quality(
    docs: DataFrame, model: Forest, output_col: str = "score"
) -> DataFrame:
    """Add each row's predicted probability of label 1, without a shuffle.

    Scores depend only on the text, so null and duplicate IDs have no effect and identical texts get
    identical scores. All features are zero for a null or empty text.
    """

    def score_batch(texts: pa.Array) -> dict[str, pa.Array]:
        return {
            output_col: pa.array(model.probabilities(compute_text_statistics(texts)))
        }

    return with_kernel_columns(docs, f"`{output_col}` double", lambda: score_batch)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: size, byte class ratios, word lengths and repeat ratios."""
    data, offsets = get_bytes_and_offsets(texts)
    num_classes = len(_BYTE_CLASSES) + 1
    byte_to_class = np.full(256, num_classes - 1, np.uint8)
    for class_idx, class_bytes in enumerate(_BYTE_CLASSES):
        byte_to_class[list(class_bytes)] = class_idx
    bin_indices = (
        np.repeat(np.arange(len(texts)) * num_classes, np.diff(offsets))
        + byte_to_class[data]
    )
    class_counts = (
        np.bincount(bin_indices, minlength=len(texts) * num_classes)
        .reshape(-1, num_classes)
        .T
    )

    words = words_of(texts)
    num_words = np.diff(words.offsets)
    word_metrics = (words.sizes, words.sizes**2, words.sizes <= 3, words.sizes >= 16)
    features = [
        num_words,
        num_words / (class_counts[byte_to_class[ord("\n")]] + 1),
        *(class_counts / np.maximum(np.diff(offsets), 1)),
        *(
            segment_sums(metric, words.offsets) / np.maximum(num_words, 1)
            for metric in word_metrics
        ),
    ]
    for ngram_size in _REPEAT_NGRAM_SIZES:
        shingles, shingle_offsets = hash_shingles(
            words.hashes, words.offsets, ngram_size
        )
        features.append(
            _repeat_counts(shingles, shingle_offsets) / np.diff(shingle_offsets)
        )
    return np.stack(features, axis=1).astype(np.float32)


def _repeat_counts(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count duplicate hashes per text, excluding first occurrences.

    The text index is stored in the high bits of each key so that sorting keeps texts separate.
    """
    index_bits = len(offsets).bit_length()
    keys = (parent_indices(offsets).astype(np.uint64) << (64 - index_bits)) | (
        hashes >> index_bits
    )
    return segment_sums(~run_start_mask(np.sort(keys)), offsets)


def _statistics_column(texts: pa.Array) -> dict[str, pa.Array]:
    features = compute_text_statistics(texts)
    return {
        "statistics": to_list_array(
            features.ravel(), np.arange(len(features) + 1) * features.shape[1]
        )
    }
