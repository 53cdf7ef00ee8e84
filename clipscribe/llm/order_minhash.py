"""Near-duplicate detection with Order MinHash (Marçais et al., 2019) and banded alignment.

Each text is represented as a sequence of word shingles. Two texts *match* if they share a sketch
and their edit similarity, ``1 - edit_distance / max_length``, is at least the threshold. A cluster
is a connected component of the match graph.

Sketch buckets are never expanded into all pairs or collected into a single task:

1. Deduplicate identical texts.
2. Align each text with one leader, the text that leads most of its buckets. This resolves most of
   a near-duplicate cluster, regardless of its size, with one alignment per member.
3. In buckets that still contain several groups, align texts from different groups if they share
   one of their rarest shingles. Every pair that meets the threshold does, so no match is lost.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    min_by,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    transform,
    xxhash64,
)

from clipscribe.errors import SetupError
from clipscribe.functions import exprs
from clipscribe.llm.alignment import within_edits
from clipscribe.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    get_bytes_and_offsets,
    to_list_array,
    mix64,
    iter_slices,
)
from clipscribe.llm.frames import text_digest, unique_column_name, with_kernel_columns
from clipscribe.llm.shingles import occurrence_numbers, hash_shingles, words_of
from clipscribe.llm.worker_memory import releases_memory
from clipscribe.operators.chains import connected_components
from clipscribe.operators.joins import lookup_join
from clipscribe.sources.scratch import pin

_TAKEN_SENTINEL = np.iinfo(np.uint64).max
_BITMAP_COLUMNS = [f"bits{n}" for n in range(16)]


@dataclass(frozen=True)
class OrderMinHash:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Long texts at the threshold collide on a given sketch with a probability of at least
    ``(threshold / (2 - threshold)) ** picks``. With the defaults, the false negative rate is about
    1 in 75,000 at the threshold, and 1 in 100 billion at a similarity of 0.9.

    Attributes:
        picks: Number of shingles per sketch. Those with the lowest hashes are used, in text order.
        sketches: Number of sketches per text, each using a different hash function.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    picks: int = 3
    sketches: int = 32

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.picks, self.sketches) < 1
        ):
            raise SetupError("the threshold must be in (0, 1] and all sizes at least 1")

    def labelled_shingles(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash each shingle with its occurrence number so that repeats get distinct hashes."""
        shingles, offsets = hash_shingles(word_hashes, offsets, self.shingle_words)
        return mix64(shingles + occurrence_numbers(shingles, offsets)), offsets

    def sketch(self, texts: pa.Array) -> np.ndarray:
        """Return the signature matrix, with one row per text and one hash per sketch."""
        words = words_of(texts)
        shingles, offsets = self.labelled_shingles(words.hashes, words.offsets)
        # Each key packs a hash into the high 32 bits and a position into the low 32 bits.
        high_bits = shingles << 32
        positions = np.arange(len(shingles), dtype=np.uint64)
        # This extra entry pads the sketches of texts with fewer shingles than picks.
        shingles = np.append(shingles, np.uint64(0))
        sketches = []
        for multiplier in mix64(np.arange(1, self.sketches + 1)) | 1:
            keys = high_bits * multiplier + positions
            selected = []
            for _ in range(self.picks):
                min_positions = np.minimum.reduceat(keys, offsets[:-1]) & 0xFFFFFFFF
                selected.append(np.minimum(min_positions, len(keys)))
                keys[min_positions[min_positions < len(keys)]] = _TAKEN_SENTINEL
            sketch = np.full(len(texts), multiplier)
            for position in np.sort(selected, axis=0):
                sketch = sketch * GOLDEN_RATIO_64 + shingles[position]
            sketches.append(sketch)
        return np.stack(sketches, axis=1).view(np.int64)

    def max_edits(self, num_shingles: Column) -> Column:
        """Return the maximum edit distance for a pair, given the longer text's shingle count."""
        return floor(num_shingles * (1 - self.threshold) + 1e-9)


def cluster_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the lowest ``doc_id`` in its cluster.

    Words are compared in lowercase. A text shorter than one shingle only matches texts with the
    same words, so all null, empty and blank texts form one cluster. Rows with the same ``doc_id``
    are clustered independently by text. Rows with a null ``doc_id`` are excluded from clustering
    and get a null ``class_id``.
    """
    clusters = _assign_clusters(docs, minhash).selectExpr(
        "doc_id", "head.doc_id AS class_id"
    )
    null_id_rows = docs.filter("doc_id IS NULL").selectExpr(
        "doc_id", "doc_id AS class_id"
    )
    return clusters.unionByName(null_id_rows)


def drop_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each cluster, plus all rows with a null ID."""
    key_col = unique_column_name(docs, "head")
    row_num_col = unique_column_name(docs, "number")
    canonical_keys = (
        _assign_clusters(docs, minhash)
        .filter("head = struct(doc_id, digest)")
        .select("head")
        .distinct()
    )
    return (
        docs.filter("doc_id IS NOT NULL")
        .withColumn(key_col, struct("doc_id", text_digest().alias("digest")))
        .withColumn(
            row_num_col,
            row_number().over(Window.partitionBy(key_col).orderBy("doc_id")),
        )
        .filter(col(row_num_col) == 1)
        .join(canonical_keys.toDF(key_col), key_col, "left_semi")
        .drop(key_col, row_num_col)
        .union(docs.filter("doc_id IS NULL"))
    )


def _assign_clusters(docs: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Map each row's ``(doc_id, digest)`` key to ``head``, its cluster's canonical (lowest) key."""

    def compute_sketches(texts: pa.Array) -> dict[str, pa.Array]:
        offsets = np.arange(len(texts) + 1) * minhash.sketches
        return {"sketches": to_list_array(minhash.sketch(texts).ravel(), offsets)}

    docs = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", "text", text_digest().alias("digest")
    )
    signatures = pin(
        with_kernel_columns(
            docs, "sketches array<long>", lambda: compute_sketches
        ).select(
            monotonically_increasing_id().alias("id"), "doc_id", "digest", "sketches"
        )
    )
    unique_texts = pin(
        signatures.groupBy("digest").agg(
            min_by("id", "doc_id").alias("id"), F.min("doc_id").alias("doc_id")
        )
    )
    members = pin(_bucket_members(signatures.join(unique_texts.select("id"), "id")))
    word_hashes = pin(
        _with_word_hashes(docs, members.join(unique_texts, "id"), minhash)
    )

    leader_matches = pin(_verify_pairs(_leader_pairs(members), word_hashes, minhash))
    candidate_pairs = _rare_shingle_pairs(
        _find_cross_group_candidates(members, leader_matches).join(word_hashes, "id"),
        minhash,
    )
    components = connected_components(
        leader_matches.unionByName(_verify_pairs(candidate_pairs, word_hashes, minhash))
    )

    matched = components.selectExpr(
        "explode(array(id, group_id)) AS id", "group_id"
    ).distinct()
    matched = matched.join(unique_texts, "id")
    canonical_keys = matched.groupBy("group_id").agg(
        F.min(struct("doc_id", "digest")).alias("head")
    )
    assignments = lookup_join(
        matched.select("id", "group_id"), canonical_keys, ["group_id"], "inner"
    )
    clusters = unique_texts.join(assignments, "id", "left").select(
        "digest", coalesce("head", struct("doc_id", "digest")).alias("head")
    )
    return lookup_join(
        signatures.select("doc_id", "digest"), clusters, ["digest"], "inner"
    )


def _explode_sketches(df: DataFrame, *columns: str | Column) -> DataFrame:
    return df.select(explode("sketches").alias("sketch"), "id", *columns)


def _bucket_members(signatures: DataFrame) -> DataFrame:
    """Return texts that share a bucket, with their shared sketches and total bucket size."""
    entries = _explode_sketches(signatures)
    shared_buckets = entries.groupBy("sketch").count().filter("count > 1")
    return (
        lookup_join(entries, shared_buckets, ["sketch"], "inner")
        .groupBy("id")
        .agg(
            collect_list("sketch").alias("sketches"), F.sum("count").alias("centrality")
        )
    )


def _with_word_hashes(
    docs: DataFrame, members: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return bucket members with their word hashes (``words``) and shingle count (``size``)."""

    def hash_words(texts: pa.Array) -> dict[str, pa.Array]:
        words = words_of(texts)
        num_shingles = np.maximum(np.diff(words.offsets) - minhash.shingle_words + 1, 1)
        return {
            "words": to_binary_array(words.hashes, words.offsets),
            "size": pa.array(num_shingles),
        }

    row_num = row_number().over(
        Window.partitionBy("doc_id", "digest").orderBy("doc_id")
    )
    deduplicated = docs.withColumn("number", row_num).filter("number = 1")
    texts = deduplicated.join(members, ["doc_id", "digest"]).select(
        "id", "sketches", "text"
    )
    return with_kernel_columns(
        texts, "words binary, size long", lambda: hash_words
    ).drop("text")


def _leader_pairs(members: DataFrame) -> DataFrame:
    """Pair each text ``a`` with ``b``, the text with the highest centrality in most of its buckets.

    Voting by bucket avoids choosing a leader whose centrality comes only from a common passage.
    """
    entries = _explode_sketches(members, "centrality")
    leaders = entries.groupBy("sketch").agg(
        F.max(struct("centrality", "id")).alias("leader")
    )
    return (
        lookup_join(entries, leaders, ["sketch"], "inner")
        .repartition("id")
        .groupBy("id", "leader")
        .count()
        .groupBy(col("id").alias("a"))
        .agg(F.max(struct("count", "leader"))["leader"]["id"].alias("b"))
        .filter("a != b")
    )


def _find_cross_group_candidates(
    members: DataFrame, leader_matches: DataFrame
) -> DataFrame:
    """Return texts that share a sketch with a text in a different group.

    A text's ``group`` is the ID of its matched leader, or its own ID if it has none.
    """
    with_leader = members.join(
        leader_matches.withColumnRenamed("a", "id"), "id", "left"
    )
    entries = _explode_sketches(with_leader, coalesce("b", "id").alias("group"))
    buckets = entries.groupBy("sketch").agg(
        (F.min("group") < F.max("group")).alias("is_mixed")
    )
    candidates = lookup_join(
        entries, buckets.filter("is_mixed"), ["sketch"], "left_semi"
    )
    return candidates.select("id", "group").distinct()


def _rare_shingle_pairs(texts: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return cross-group candidate pairs whose rarest shingles overlap (prefix filtering).

    Two lower bounds on edit distance prune nearly all false positives: the number of shingles rarer
    than the shared one, and the Hamming distance between the bitmaps (Sandes et al., 2020).
    """
    texts = pin(_rarest_shingles(texts, minhash))
    rare_shingles = texts.select("*", inline("rarest")).drop("rarest")
    group_stats = rare_shingles.groupBy("shingle", "frequency", "group").agg(
        count("*").alias("count"), bit_xor(xxhash64("id")).alias("holders")
    )
    # Shingles that occur in the same set of texts produce the same pairs, so keep only the rarest.
    cross_group_shingles = (
        group_stats.groupBy("shingle", "frequency")
        .agg(
            count("*").alias("groups"),
            F.max(struct("count", "group"))["group"].alias("largest"),
            bit_xor("holders").alias("holders"),
        )
        .filter("groups > 1")
        .groupBy("holders", "largest")
        .agg(F.min(struct("frequency", "shingle"))["shingle"].alias("shingle"))
    )
    # Exclude each shingle's largest group from the left side to avoid joining it with itself.
    left = lookup_join(
        rare_shingles, cross_group_shingles, ["shingle"], "inner"
    ).filter("group != largest")
    right = rare_shingles.select(
        "shingle", struct(*rare_shingles.drop("shingle").columns).alias("other")
    )
    max_size = greatest("size", "other.size")
    hamming_sql = " + ".join(
        f"bit_count({name} ^ other.{name})" for name in _BITMAP_COLUMNS
    )
    mismatch_bound = expr(
        f"unique + other.unique + {hamming_sql} + abs(size - other.size)"
    )
    return (
        lookup_join(left, right, ["shingle"], "inner")
        .filter("group != other.group")
        # Pairs that also share the previous shingle were already generated for that shingle.
        .filter("(previous = other.previous) IS NOT TRUE")
        .filter(max_size - least("rest", "other.rest") <= minhash.max_edits(max_size))
        .filter(mismatch_bound <= 2 * minhash.max_edits(max_size))
        .selectExpr("least(id, other.id) AS a", "greatest(id, other.id) AS b")
        .distinct()
    )


def _rarest_shingles(texts: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Select each text's rarest shingles, dropping texts with too many ``unique`` ones to match.

    ``rarest`` holds the ``max_edits + 1 - unique`` least frequent shared shingles. Each entry
    includes the ``previous`` shingle and the number remaining, itself included (``rest``). Every
    shared shingle toggles one bit in the text's bitmap.
    """

    @arrow_udf("array<long>")
    @releases_memory
    def label_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch, 1 << 20):
                shingles, offsets = minhash.labelled_shingles(
                    *_unpack_word_hashes(chunk)
                )
                yield to_list_array(shingles.view(np.int64), offsets)

    shingles = texts.select(
        "id", "group", "size", explode(label_shingles("words")).alias("shingle")
    )
    shingles = pin(shingles)
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    mask_sql = "shiftleft(1L, int(shingle & 63))"
    index_sql = f"pmod(shingle >> 6, {len(_BITMAP_COLUMNS)})"
    bitmap_aggs = (
        f"bit_xor(IF({index_sql} = {i}, {mask_sql}, 0)) AS {name}"
        for i, name in enumerate(_BITMAP_COLUMNS)
    )

    def add_position_fields(entry: Column, position: Column) -> Column:
        previous = get("shared", position - 1)["shingle"]
        return entry.withField("previous", previous).withField(
            "rest", size("shared") - position
        )

    prefix_length = (minhash.max_edits(col("size")) + 1 - col("unique")).cast("int")
    return (
        lookup_join(shingles, shared_shingles, ["shingle"], "inner")
        .repartition("id")
        .groupBy("id", "group", "size")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(frequency, shingle))) AS shared",
                *bitmap_aggs,
            )
        )
        .withColumn("unique", col("size") - size("shared"))
        .filter(prefix_length > 0)
        .withColumn(
            "rarest",
            transform(F.slice("shared", 1, prefix_length), add_position_fields),
        )
        .drop("shared")
    )


def _verify_pairs(
    pairs: DataFrame, word_hashes: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Keep the pairs ``(a, b)`` that share a sketch and are within the maximum edit distance."""

    def iter_shingle_sequences(column: pa.Array) -> Iterator[np.ndarray]:
        for chunk in iter_slices(column, 1 << 20):
            shingles, offsets = hash_shingles(
                *_unpack_word_hashes(chunk), minhash.shingle_words
            )
            yield from np.split(shingles, offsets[1:-1])

    @arrow_udf("boolean")
    @releases_memory
    def is_within_edit_distance(
        left: pa.Array, right: pa.Array, max_edits: pa.Array
    ) -> pa.Array:
        sequences = iter_shingle_sequences(left), iter_shingle_sequences(right)
        return pa.array(
            map(within_edits, *sequences, max_edits.to_pylist()), pa.bool_()
        )

    for side in "ab":
        texts = word_hashes.selectExpr(
            f"id AS {side}", f"struct(words, size, sketches) AS text_{side}"
        )
        pairs = lookup_join(pairs, texts, [side], "inner")
    max_edits = minhash.max_edits(greatest("text_a.size", "text_b.size"))
    return (
        pairs.filter(arrays_overlap("text_a.sketches", "text_b.sketches"))
        .filter(is_within_edit_distance("text_a.words", "text_b.words", max_edits))
        .select("a", "b")
    )


def _unpack_word_hashes(packed_hashes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(packed_hashes)
    return data.view(np.uint32), offsets // 4
