"""Cross-document line deduplication, with an index that supports inserts and deletes.

The index has three tables. ``holders`` maps line keys to the documents containing them, ``counts``
stores each key's exact reference count, and ``filters`` stores a cuckoo filter of common keys per
shard. The filters eliminate most lines before the join with the much larger ``counts`` table. The
index never stores or modifies text, so deleting a document exactly reverses its insertion.
"""

from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from clipscribe.llm.arrays import (
    get_bytes_and_offsets,
    to_list_array,
    parent_indices_at,
)
from clipscribe.llm.cuckoo import CuckooFilter
from clipscribe.llm.frames import (
    index_range,
    let,
    get_shuffle_partitions,
    unique_column_name,
    sanitized_text,
    with_kernel_columns,
)
from clipscribe.operators.joins import lookup_join
from clipscribe.sources.files import Folder
from clipscribe.sources.scratch import pin, materialize_and_count

_KEYS_PER_SHARD = 1 << 20
_INDEX_TABLES = ("holders", "counts", "filters")


@dataclass(frozen=True)
class LineRule:
    """Thresholds for classifying a line as common.

    Lines are normalized by trimming ASCII whitespace and lowercasing A-Z, then keyed by a 128-bit
    hash. A normalized line is common if it has at least ``min_chars`` code points and appears in
    at least ``min_docs`` documents.
    """

    min_chars: int = 20
    min_docs: int = 3


def drop_common_lines(
    docs: DataFrame, rule: LineRule = LineRule(), details: bool = True
) -> DataFrame:
    """Index the documents and run ``LineIndex.apply`` on them, hashing each line only once."""
    lines, num_lines = materialize_and_count(_extract_line_keys(docs, rule))
    return LineIndex._of_lines(lines, num_lines, rule, None)._apply(
        docs, lines, num_lines, details
    )


@dataclass(frozen=True)
class LineIndex:
    """An immutable index of the common lines in a corpus. Updates return a new index.

    Rows with the same ``doc_id`` count as one document. Rows with a null ``doc_id`` are ignored.
    """

    rule: LineRule
    shards: int
    holders: DataFrame
    counts: DataFrame
    filters: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, rule: LineRule = LineRule(), shards: int | None = None
    ) -> "LineIndex":
        """Index the documents.

        ``shards`` defaults to one per million lines, and at least the number of shuffle partitions.
        """
        return cls._of_lines(
            *materialize_and_count(_extract_line_keys(docs, rule)), rule, shards
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        folder = Folder(spark, path)
        metadata = folder.read_json("index.json")
        tables = (spark.read.parquet(folder / name) for name in _INDEX_TABLES)
        return cls(LineRule(**metadata["rule"]), metadata["shards"], *tables)

    def save(self, path: str) -> None:
        """Write the index to a new directory. It cannot be loaded until the write completes."""
        folder = Folder(self.holders.sparkSession, path)
        for name in _INDEX_TABLES:
            getattr(self, name).write.parquet(folder / name)
        folder.write_json_once(
            "index.json", {"rule": asdict(self.rule), "shards": self.shards}
        )

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Add documents to the index. Reinserting the same document is a no-op."""
        incoming = _distinct_key_docs(_extract_line_keys(docs, self.rule))
        added = pin(incoming.join(self.holders, ["key", "doc_id"], "left_anti"))
        return self._recount(pin(self.holders.unionByName(added)), added)

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Remove documents from the index by ``doc_id``. Unknown ids are ignored."""
        removed, remaining = (
            pin(self.holders.join(docs.select("doc_id").distinct(), "doc_id", how))
            for how in ("left_semi", "left_anti")
        )
        return self._recount(remaining, removed)

    def apply(self, docs: DataFrame, details: bool = True) -> DataFrame:
        """Drop each common line everywhere except in the highest ``doc_id`` indexed for it.

        Returns all input rows and columns, with those lines removed from ``text``. If ``details``
        is true, adds ``n_lines`` (original line count) and ``dropped_lines`` (zero-based line
        numbers). Null text stays null and, like empty text, counts as one empty line. Rows with a
        null ``doc_id`` have all common lines removed.
        """
        return self._apply(
            docs, *materialize_and_count(_extract_line_keys(docs, self.rule)), details
        )

    @classmethod
    def _of_lines(
        cls, lines: DataFrame, num_lines: int, rule: LineRule, shards: int | None
    ) -> "LineIndex":
        shards = shards or max(
            get_shuffle_partitions(lines), num_lines // _KEYS_PER_SHARD
        )
        postings = _distinct_key_docs(lines)
        counts = pin(_count_docs_per_key(postings))
        filters = _build_filters(counts.filter(col("n_docs") >= rule.min_docs), shards)
        return cls(rule, shards, postings, counts, pin(filters))

    def _recount(self, postings: DataFrame, changed_postings: DataFrame) -> "LineIndex":
        """Recount the changed keys and update the filters for those that cross ``min_docs``."""
        changed_keys = changed_postings.select("key").distinct()
        new_counts = pin(
            _count_docs_per_key(
                lookup_join(postings, changed_keys, ["key"], "left_semi")
            )
        )
        counts = pin(
            self.counts.join(changed_keys, "key", "left_anti").unionByName(new_counts)
        )
        old_common = (
            self._common(self.counts)
            .join(changed_keys, "key")
            .selectExpr("key", "true AS was")
        )
        updates = (
            old_common.join(self._common(new_counts), "key", "full")
            .filter("was IS NULL OR n_docs IS NULL")
            .select(_shard_id(self.shards), "key", col("was").isNull().alias("enters"))
        )
        new_filters = pin(
            self.filters.groupBy("shard")
            .cogroup(updates.groupBy("shard"))
            .applyInArrow(_update_shard_filter, self.filters.schema)
        )
        full_shards = new_filters.filter("cuckoo IS NULL").select("shard")
        rebuild_keys = (
            self._common(counts)
            .select(_shard_id(self.shards), "key")
            .join(full_shards, "shard")
        )
        filters = new_filters.filter("cuckoo IS NOT NULL").union(
            _build_filters(rebuild_keys, self.shards)
        )
        return replace(self, holders=postings, counts=counts, filters=pin(filters))

    def _apply(
        self, docs: DataFrame, lines: DataFrame, num_lines: int, details: bool
    ) -> DataFrame:
        common_keys = self._passing_keys(lines, num_lines).join(
            self._common(self.counts), "key"
        )
        row_col = unique_column_name(docs, "row")
        dropped_col = unique_column_name(docs, "lost")
        dropped = (
            lookup_join(lines, common_keys, ["key"], "inner")
            .filter("NOT row.doc_id <=> keeper")
            .groupBy(col("row").alias(row_col))
            .agg(sort_array(collect_set("line")).alias(dropped_col))
        )

        def join_remaining_lines(text_lines: Column) -> Column:
            line_numbers = array_except(index_range(size(text_lines)), dropped_col)
            return array_join(transform(line_numbers, lambda i: text_lines[i]), "\n")

        deduped = let(split(sanitized_text(), "\n"), join_remaining_lines)
        columns = {
            "text": when(col(dropped_col).isNull(), col("text")).otherwise(deduped)
        }
        if details:
            columns["n_lines"] = size(split(sanitized_text(), "\n")).cast("long")
            columns["dropped_lines"] = coalesce(dropped_col, array())
        joined = docs.withColumn(row_col, _row_key()).join(dropped, row_col, "left")
        return joined.withColumns(columns).drop(row_col, dropped_col)

    def _passing_keys(self, lines: DataFrame, num_lines: int) -> DataFrame:
        """Return the distinct keys that pass their shard's filter, probed in bounded partitions."""
        num_partitions = num_lines // (self.shards * _KEYS_PER_SHARD) + 1
        partition_id = pmod(F.hash("key"), lit(num_partitions)).alias("part")
        keys = (
            lines.select("key")
            .distinct()
            .select(_shard_id(self.shards), partition_id, "key")
        )
        filters = self.filters.withColumn(
            "part", explode(index_range(lit(num_partitions)))
        )
        cogrouped = filters.groupBy("shard", "part").cogroup(
            keys.groupBy("shard", "part")
        )
        return cogrouped.applyInArrow(_probe_filter, "key binary")

    def _common(self, counts: DataFrame) -> DataFrame:
        return counts.filter(col("n_docs") >= self.rule.min_docs)


def _row_key() -> Column:
    return struct("doc_id", xxhash64(sanitized_text()).alias("text_hash"))


def _shard_id(shards: int) -> Column:
    return pmod(xxhash64("key"), lit(shards)).alias("shard")


def _extract_line_keys(docs: DataFrame, rule: LineRule) -> DataFrame:
    """Return the ``row``, ``line`` number and ``key`` of each line that meets ``min_chars``."""

    def hash_lines(texts: pa.Array) -> dict[str, pa.Array]:
        lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
        keys = pc.ascii_trim(lines.flatten(), " \t\n\v\f\r")
        offsets = lines.offsets.to_numpy()
        indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= rule.min_chars)
        hashes = map(
            xxhash.xxh3_128_digest, keys.take(indices).cast(pa.binary()).to_pylist()
        )
        line_numbers = (indices - offsets[parent_indices_at(indices, offsets)]).astype(
            np.int32
        )
        entries = pa.StructArray.from_arrays(
            [line_numbers, pa.array(hashes, "binary")], ["line", "key"]
        )
        return {"lines": to_list_array(entries, np.searchsorted(indices, offsets))}

    schema = "lines array<struct<line int, key binary>>"
    hashed = with_kernel_columns(
        docs.select(_row_key().alias("row"), "text"), schema, lambda: hash_lines
    )
    return hashed.select("row", inline("lines"))


def _distinct_key_docs(lines: DataFrame) -> DataFrame:
    return lines.select("key", "row.doc_id").filter("doc_id IS NOT NULL").distinct()


def _count_docs_per_key(postings: DataFrame) -> DataFrame:
    return postings.groupBy("key").agg(
        count("*").alias("n_docs"), F.max("doc_id").alias("keeper")
    )


def _build_filters(keys: DataFrame, shards: int) -> DataFrame:
    def build_shard_filter(shard: tuple, shard_keys: pa.Table) -> pa.Table:
        return _serialize_filter(shard, CuckooFilter.of(_keys_to_numpy(shard_keys)))

    sharded = keys.select(_shard_id(shards), "key").groupBy("shard")
    return sharded.applyInArrow(build_shard_filter, "shard long, cuckoo binary")


def _update_shard_filter(shard: tuple, stored: pa.Table, moves: pa.Table) -> pa.Table:
    """Apply key inserts and deletes to a shard's filter. Return a null filter if it overflows."""
    keys = _keys_to_numpy(moves)
    is_insert = moves["enters"].to_numpy()
    if not len(stored):
        return _serialize_filter(shard, CuckooFilter.of(keys))
    cuckoo = CuckooFilter(stored["cuckoo"][0].as_py())
    cuckoo.remove(keys[~is_insert])
    return _serialize_filter(shard, cuckoo if cuckoo.add(keys[is_insert]) else None)


def _probe_filter(stored: pa.Table, keys: pa.Table) -> pa.Table:
    keys = keys.select(["key"])
    if not len(stored):
        return keys[:0]
    return keys.filter(
        CuckooFilter(stored["cuckoo"][0].as_py()).may_hold(_keys_to_numpy(keys))
    )


def _serialize_filter(shard: tuple, cuckoo: CuckooFilter | None) -> pa.Table:
    serialized = pa.array([cuckoo and cuckoo.to_bytes()], pa.binary())
    return pa.table({"shard": [shard[0].as_py()], "cuckoo": serialized})


def _keys_to_numpy(keys: pa.Table) -> np.ndarray:
    return (
        get_bytes_and_offsets(keys["key"].combine_chunks())[0]
        .view("<u8")
        .reshape(-1, 2)
    )
