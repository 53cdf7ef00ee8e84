"""Exact substring deduplication: remove passages that also occur in a document with a lower id.

A *window* is a substring of the minimum match length, and its *anchor* (minimizer) is the smallest
hash among its substrings of half that length. Equal windows share an anchor, as do most adjacent
ones. Documents are shuffled once, into shards of a few megabytes, which then exchange only:

1. Their distinct anchors, for counting. An anchor that occurs once cannot belong to a duplicate.
2. The route of each remaining anchor: the destination shard for all of its windows.
3. The text excerpts containing those windows, which are suffix-sorted at the destination.
4. The positions of the windows that the sort matched to a document with a lower id.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from clipscribe.errors import SetupError
from clipscribe.functions import quoted
from clipscribe.llm.arrays import (
    get_bytes_and_offsets,
    to_list_array,
    merge_spans,
    mix64,
    parent_indices_at,
    concat_ranges,
    run_start_mask,
)
from clipscribe.llm.frames import get_shuffle_partitions
from clipscribe.llm.suffix_sort import (
    find_earlier_matches,
    rolling_reduce,
    window_hashes,
)
from clipscribe.llm.worker_memory import releases_memory

_ADDRESS_SCHEMA = "shard int, sender int"
_ANCHORS_SCHEMA = f"{_ADDRESS_SCHEMA}, tag array<int>, count array<int>"
_ROUTES_SCHEMA = f"{_ADDRESS_SCHEMA}, tag array<int>, route array<int>"
_REPEATS_SCHEMA = (
    f"{_ADDRESS_SCHEMA}, start array<int>, windows array<int>, twin array<int>"
)
_EXCERPTS_SCHEMA = f"{_REPEATS_SCHEMA}, doc_id array<long>, text array<binary>"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_bytes long, "
    "removed array<struct<start long, end long>>, kept_bytes binary"
)

# Sentinel route for an anchor whose windows are routed individually.
_ROUTE_BY_WINDOW = -1
# Sentinel `twin` for known duplicates. Other windows inherit the result at their `twin` offset.
_CONFIRMED_REPEAT = -1

_ROW_OVERHEAD_BYTES = 64
_SHARDS_PER_TASK = 4
_WINDOWS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning and skew settings. None of them affects the result.

    Attributes:
        shard_bytes: Target bytes of text per shard. A task needs about 50 times this in memory.
        crowded: Anchors with at most this many occurrences are routed by their set of source
            shards, keeping a copied passage in one excerpt. More frequent ones are routed per anchor.
        hot: Anchors with more occurrences than this are routed per window.
    """

    shard_bytes: int = 3 << 20
    crowded: int = 64
    hot: int = 20_000


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    sharding: ShardingConfig = ShardingConfig(),
    details: bool = True,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` UTF-8 bytes also found under a lower ``doc_id``.

    Matches are found against the original input, and all rows and columns are returned. ``text``
    holds the remaining text, without fragments of split characters. ``details`` adds ``n_bytes``
    (original size), ``removed`` (maximal byte spans, end-exclusive) and ``kept_bytes`` (the exact
    remaining bytes).

    Null text stays null and counts as zero bytes. Matches never span rows, and rows with the same
    ``doc_id`` are not deduplicated against each other. Rows with a null id are never matched.
    """
    if min_bytes < 2:
        raise SetupError("min_bytes must be at least 2")
    text = col("text").cast("string").cast("binary")
    total_bytes = docs.agg(
        F.sum(coalesce(length(text), lit(0)) + _ROW_OVERHEAD_BYTES)
    ).first()[0]
    num_shards = max(
        get_shuffle_partitions(docs), (total_bytes or 0) // sharding.shard_bytes + 1
    )
    num_partitions = max(get_shuffle_partitions(docs), num_shards // _SHARDS_PER_TASK)
    processor = _ShardProcessor(min_bytes, num_shards, sharding)

    def group_by_shard(df: DataFrame) -> GroupedData:
        return df.repartition(num_partitions, "shard").groupBy("shard")

    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    detail_columns = result_schema.names[2:] if details else []
    input_columns = [
        name for name in docs.columns if name.lower() not in detail_columns
    ]
    passthrough_columns = (
        name for name in input_columns if name.lower() not in ("doc_id", "text")
    )
    aliases = {name: f"carried{n}" for n, name in enumerate(passthrough_columns)}
    sharded_docs = docs.select(
        pmod(xxhash64("doc_id", text), lit(num_shards)).cast("int").alias("shard"),
        col("doc_id").cast("long").alias("doc_id"),
        text.alias("text"),
        *(col(quoted(name)).alias(alias) for name, alias in aliases.items()),
    )
    # All three uses are in one plan, so Spark shuffles the texts once and reuses the exchange.
    grouped_docs = group_by_shard(sharded_docs)
    anchors = grouped_docs.applyInArrow(
        lambda key, rows: processor.list_anchors(key, rows), _ANCHORS_SCHEMA
    )
    routes = group_by_shard(anchors).applyInArrow(
        lambda key, messages: processor.route(key, messages), _ROUTES_SCHEMA
    )
    excerpts = grouped_docs.cogroup(group_by_shard(routes)).applyInArrow(
        lambda key, rows, messages: processor.cut_excerpts(key, rows, messages),
        _EXCERPTS_SCHEMA,
    )
    duplicates = group_by_shard(excerpts).applyInArrow(
        lambda key, messages: processor.sort(key, messages), _REPEATS_SCHEMA
    )
    deduplicated = grouped_docs.cogroup(group_by_shard(duplicates)).applyInArrow(
        lambda rows, messages: processor.remove(rows, messages),
        StructType([*result_schema, *sharded_docs.schema.fields[3:]]),
    )
    return deduplicated.select(
        *(col(aliases.get(name, name)).alias(name) for name in input_columns),
        *detail_columns,
    )


class _Shard:
    """A shard's texts, concatenated in ascending id order so every stage sees the same offsets."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.texts = self.rows["text"].combine_chunks().fill_null(b"")
        self.data, self.offsets = get_bytes_and_offsets(self.texts)
        self.doc_ids = self.rows["doc_id"].drop_null().to_numpy()


@dataclass(frozen=True)
class _ShardProcessor:
    """Per-shard logic for each stage. The grouping ``key`` contains the shard id."""

    width: int
    shards: int
    sharding: ShardingConfig

    @releases_memory
    def list_anchors(self, key: tuple, rows: pa.Table) -> pa.Table:
        anchors, counts = np.unique(
            self._stretches(_Shard(rows))[2], return_counts=True
        )
        return _pack_messages(key, anchors >> 32, tag=anchors, count=counts)

    @releases_memory
    def route(self, key: tuple, messages: pa.Table) -> pa.Table:
        senders, tags, counts = _unpack_messages(messages, "tag", "count")
        anchor_indices = np.unique(tags, return_inverse=True)[1]
        totals = np.bincount(anchor_indices, counts)[anchor_indices]
        sender_set_hashes = np.bincount(
            anchor_indices, mix64(senders << 32 | counts) >> 32
        )[anchor_indices]
        routes = np.select(
            [totals > self.sharding.hot, totals > self.sharding.crowded],
            [_ROUTE_BY_WINDOW, key[0].as_py()],
            sender_set_hashes % self.shards,
        )
        is_repeated = totals > 1
        return _pack_messages(
            key, senders[is_repeated], tag=tags[is_repeated], route=routes[is_repeated]
        )

    @releases_memory
    def cut_excerpts(self, key: tuple, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Send each distinct excerpt to its destination once. Copies only carry a ``twin`` reference."""
        shard = _Shard(rows)
        starts, window_counts, routes = self._excerpts(shard, messages)
        text, first_seen = shard.data.tobytes(), {}
        spans = enumerate(
            zip(starts.data, (starts + window_counts + self.width - 1).data)
        )
        first_indices = np.fromiter(
            (first_seen.setdefault(text[a:b], n) for n, (a, b) in spans), np.int64
        )
        is_copy = first_indices < np.arange(len(first_indices))
        doc_ids = shard.doc_ids[parent_indices_at(starts, shard.offsets)]
        distinct_excerpts = pa.array(list(first_seen), pa.binary())
        return _pack_messages(
            key,
            np.where(is_copy, key[0].as_py(), routes),
            start=starts,
            windows=window_counts,
            twin=np.where(
                doc_ids[first_indices] < doc_ids,
                _CONFIRMED_REPEAT,
                starts[first_indices] * is_copy,
            ),
            doc_id=pa.array(doc_ids * ~is_copy),
            text=distinct_excerpts.take(
                pa.array(np.cumsum(~is_copy) - 1, mask=is_copy)
            ),
        )

    @releases_memory
    def sort(self, key: tuple, messages: pa.Table) -> pa.Table:
        """Return the excerpts' duplicate windows, and any copy references, to their source shards."""
        senders, starts, window_counts, source_starts, doc_ids = _unpack_messages(
            messages, "start", "windows", "twin", "doc_id"
        )
        data, offsets = get_bytes_and_offsets(
            pc.list_flatten(messages["text"]).combine_chunks().fill_null(b"")
        )
        match_starts, lengths = find_earlier_matches(data, offsets, doc_ids, self.width)
        match_starts, match_ends = merge_spans(
            match_starts, match_starts + lengths - self.width + 1
        )
        excerpt_indices = parent_indices_at(match_starts, offsets)
        is_copy = np.diff(offsets) == 0
        return _pack_messages(
            key,
            np.append(senders[excerpt_indices], senders[is_copy]),
            start=np.append(
                match_starts - offsets[excerpt_indices] + starts[excerpt_indices],
                starts[is_copy],
            ),
            windows=np.append(match_ends - match_starts, window_counts[is_copy]),
            twin=np.append(
                np.full(len(match_starts), _CONFIRMED_REPEAT), source_starts[is_copy]
            ),
        )

    @releases_memory
    def remove(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        shard = _Shard(rows)
        row_indices, starts, ends = self._removed_spans(shard, messages)
        span_offsets = np.searchsorted(row_indices, np.arange(len(shard.texts) + 1))
        kept_bytes, texts = [], []
        for text, first_span, end_span in zip(
            shard.texts.to_pylist(), span_offsets, span_offsets[1:]
        ):
            bounds = zip(
                [0, *ends[first_span:end_span]],
                [*starts[first_span:end_span], len(text)],
            )
            parts = [text[a:b] for a, b in bounds]
            kept_bytes.append(b"".join(parts))
            texts.append("".join(part.decode(errors="ignore") for part in parts))
        result = {
            "doc_id": shard.rows["doc_id"],
            "text": pa.array(
                texts, pa.string(), mask=shard.rows["text"].is_null().to_numpy()
            ),
            "n_bytes": np.diff(shard.offsets),
            "removed": to_list_array(
                pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
                span_offsets,
            ),
            "kept_bytes": pa.array(kept_bytes, pa.binary()),
        }
        return pa.table(
            result | {name: shard.rows[name] for name in rows.column_names[3:]}
        )

    def _stretches(self, shard: _Shard) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, window count and anchor of each run of windows sharing an anchor.

        An anchor's high 32 bits identify the shard that counts it; the low 32 are its tag there.
        """
        num_bytes = shard.offsets[len(shard.doc_ids)]
        anchor_bytes = self.width // 2
        is_doc_start = np.zeros(num_bytes + 1, bool)
        is_doc_start[shard.offsets[: len(shard.doc_ids) + 1]] = True
        starts = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        for batch_start in range(0, num_bytes - self.width + 1, _WINDOWS_PER_BATCH):
            batch = shard.data[
                batch_start : min(
                    num_bytes, batch_start + _WINDOWS_PER_BATCH + self.width - 1
                )
            ]
            hashes = window_hashes(batch, anchor_bytes)
            min_hashes = rolling_reduce(
                hashes, self.width - anchor_bytes + 1, lambda a, b, _: np.minimum(a, b)
            )
            is_run_start = (
                run_start_mask(min_hashes)
                | is_doc_start[batch_start : batch_start + len(min_hashes)]
            )
            # Periodic text keeps one anchor. Split at each period so it deduplicates to a few excerpts.
            is_run_start[1:] |= hashes[: len(min_hashes) - 1] == min_hashes[:-1]
            run_starts = np.flatnonzero(is_run_start)
            starts.append(batch_start + run_starts)
            anchors.append(min_hashes[run_starts])
        starts = np.concatenate(starts)
        anchors = mix64(np.concatenate(anchors))
        text_ends = shard.offsets[parent_indices_at(starts, shard.offsets) + 1]
        window_counts = (
            np.minimum(np.append(starts, num_bytes)[1:], text_ends - self.width + 1)
            - starts
        )
        anchors = (((anchors >> 32) % self.shards) << 32 | (anchors & 0xFFFFFFFF)).view(
            np.int64
        )
        return (
            starts[window_counts > 0],
            window_counts[window_counts > 0],
            anchors[window_counts > 0],
        )

    def _excerpts(
        self, shard: _Shard, messages: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, window count and route of each excerpt, in text order."""
        starts, window_counts, anchors = self._stretches(shard)
        senders, tags, routes = _unpack_messages(messages, "tag", "route")
        route_indices = pc.index_in(
            anchors, pa.array(senders << 32 | (tags & 0xFFFFFFFF))
        )
        has_route = route_indices.is_valid().to_numpy(zero_copy_only=False)
        starts = starts[has_route]
        window_counts = window_counts[has_route]
        anchors = anchors[has_route]
        routes = routes[route_indices.drop_null().to_numpy()]

        boundaries = run_start_mask(routes) | ~run_start_mask(anchors)
        boundaries[1:] |= starts[1:] != (starts + window_counts)[:-1]
        boundaries = np.flatnonzero(boundaries)
        starts = starts[boundaries]
        window_counts = np.add.reduceat(window_counts, boundaries)
        routes = routes[boundaries]
        if (routes == _ROUTE_BY_WINDOW).any():
            split_counts = np.where(routes == _ROUTE_BY_WINDOW, window_counts, 1)
            starts = concat_ranges(starts, split_counts)
            routes = routes.repeat(split_counts)
            window_counts = (window_counts // split_counts).repeat(split_counts)
            is_hot = routes == _ROUTE_BY_WINDOW
            hashes = window_hashes(shard.data, self.width)[starts[is_hot]]
            routes[is_hot] = mix64(hashes) % self.shards
        return starts, window_counts, routes

    def _removed_spans(
        self, shard: _Shard, messages: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index and row-relative start and end of each maximal duplicate byte span."""
        _, starts, window_counts, source_starts = _unpack_messages(
            messages, "start", "windows", "twin"
        )
        is_confirmed = source_starts == _CONFIRMED_REPEAT
        is_duplicate = np.zeros(len(shard.data), bool)
        is_duplicate[
            concat_ranges(starts[is_confirmed], window_counts[is_confirmed])
        ] = True
        starts = starts[~is_confirmed]
        window_counts = window_counts[~is_confirmed]
        source_starts = source_starts[~is_confirmed]
        is_duplicate[concat_ranges(starts, window_counts)] = is_duplicate[
            concat_ranges(source_starts, window_counts)
        ]
        edges = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        starts = edges[::2]
        ends = edges[1::2]
        row_indices = parent_indices_at(edges[::2], shard.offsets)
        # Leave a one-byte gap after each row so spans from adjacent rows are not merged.
        offsets = shard.offsets + np.arange(len(shard.offsets))
        starts, ends = merge_spans(
            starts + row_indices, ends + row_indices + self.width - 1
        )
        row_indices = parent_indices_at(starts, offsets)
        return row_indices, starts - offsets[row_indices], ends - offsets[row_indices]


def _pack_messages(
    key: tuple, destinations: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.Table:
    """Pack entries into one row of lists per destination shard. NumPy columns are truncated to int32."""
    order = np.argsort(destinations, kind="stable")
    offsets = np.append(np.flatnonzero(run_start_mask(destinations[order])), len(order))
    shard_ids = destinations[order[offsets[:-1]]].astype(np.int32)
    table = {"shard": shard_ids, "sender": np.full_like(shard_ids, key[0].as_py())}
    for name, values in columns.items():
        values = (
            pa.array(values.astype(np.int32))
            if isinstance(values, np.ndarray)
            else values
        )
        table[name] = to_list_array(values.take(order), offsets)
    return pa.table(table)


def _unpack_messages(messages: pa.Table, *names: str) -> list[np.ndarray]:
    """Flatten messages into int64 arrays: each entry's sender, followed by the named columns."""
    sizes = pc.list_value_length(messages[names[0]]).to_numpy()
    columns = [pc.list_flatten(messages[name]).to_numpy() for name in names]
    senders = messages["sender"].to_numpy().repeat(sizes)
    return [column.astype(np.int64) for column in (senders, *columns)]
