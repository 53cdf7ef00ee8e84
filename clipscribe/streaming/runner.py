"""Shared file source, sinks and query execution helpers for the streaming jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, pmod, sequence, when
from pyspark.sql.streaming import DataStreamWriter

from clipscribe.errors import SetupError
from clipscribe.model import TABLE_SPECS
from clipscribe.operators.joins import matching, union_all
from clipscribe.sources.output import Draft, JobOutput
from clipscribe.sources.scratch import is_local
from clipscribe.sources.tables import (
    TOMBSTONE_COLUMN,
    Snapshot,
    StoredTable,
    append_metadata_path,
)

# Streams have no adaptive query execution, so joins salt skewed keys into this many buckets.
NUM_SALT_BUCKETS = 256
# Any key outside the 1000 most frequent accounts for less than 0.1% of the rows.
_MAX_SKEWED_KEYS = 1000

# Use RocksDB because state for every key ever seen does not fit in executor heap memory.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and input rate limit for a streaming query.

    Attributes:
        every: Processing-time trigger interval, such as ``"10 minutes"``. If set, the job runs
            until stopped. If ``None``, it processes the input available at startup and exits.
        files_per_batch: Maximum number of input files per micro-batch.
    """

    every: str | None = None
    files_per_batch: int = 1000


AVAILABLE_NOW = TriggerConfig()
EVERY_TEN_MINUTES = TriggerConfig(every="10 minutes")


def read_stream(source: Snapshot, table_name: str, pace: TriggerConfig) -> DataFrame:
    """Stream a table's files using its declared schema. At least one file must already exist."""
    if source.has_stored(table_name):
        raise SetupError(
            f"{table_name} must be streamed from a plain folder, not from a job's output"
        )
    schema = source.read(table_name).selectExpr(*TABLE_SPECS[table_name].columns).schema
    reader = source.spark.readStream.schema(schema)
    # The file source requires a directory or a glob; a glob also matches a single file.
    path_glob = f"{source.origin}/{{{table_name}.parquet}}"
    return reader.option("maxFilesPerTrigger", pace.files_per_batch).parquet(path_glob)


def drop_repeats(rows: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by ``id_column``, keeping the first row received for each ID.

    Streaming ``dropDuplicates`` has no map-side combine, so each task deduplicates locally before
    the shuffle. This prevents a spike of redeliveries from overloading a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch[id_column]
            yield batch.take(pc.index_in(ids.unique(), ids))

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates([id_column])


def foreach_batch_sink(
    rows: DataFrame,
    output: JobOutput,
    checkpoint_name: str,
    process_batch: Callable[[Draft, DataFrame], None],
) -> DataStreamWriter:
    """Create a sink that calls ``process_batch`` with each micro-batch and its draft version.

    A batch replayed after a restart uses the same base version as the original attempt.
    """
    return (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", output.folder / f"checkpoints/{checkpoint_name}")
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(
                output.draft(batch_id + 1), batch_df
            )
        )
    )


def upsert_sink(
    updates: DataFrame,
    output: JobOutput,
    table_name: str,
    key_columns: list[str],
    update_derived_tables: Callable[[Draft, DataFrame], object] | None = None,
) -> DataStreamWriter:
    """Create a sink that upserts each micro-batch into a table and publishes the new version.

    ``update_derived_tables`` receives the draft and the changed rows, so it can update other tables
    in the same version.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        # Consume the batch even if its version is already published, so Spark commits its state.
        changed_df = draft.merge(table_name, batch_df, key_columns)
        if update_derived_tables and not draft.is_published():
            update_derived_tables(draft, changed_df)
        draft.publish()

    return foreach_batch_sink(updates, output, table_name, process_batch)


def append_sink(
    rows: DataFrame, output: JobOutput, table_name: str
) -> DataStreamWriter:
    """Create a sink that appends rows exactly once to the output's ``table_name`` Parquet folder."""
    table = StoredTable([output.folder / table_name], rows.schema.jsonValue())
    output.folder.write_json_once(append_metadata_path(table_name), asdict(table))
    return rows.writeStream.format("parquet").options(
        path=output.folder / table_name,
        checkpointLocation=output.folder / f"checkpoints/{table_name}",
    )


def run_streams(
    spark: SparkSession, pace: TriggerConfig, *sinks: DataStreamWriter
) -> None:
    """Run the sinks concurrently until all terminate. If one query fails, stop the others."""
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    active_queries = []
    try:
        with _stream_defaults(spark):
            for sink in sinks:
                active_queries.append(sink.trigger(**trigger).start())
        while active_queries := [
            query for query in active_queries if not query.awaitTermination(1)
        ]:
            pass
    finally:
        for query in active_queries:
            query.stop()


def get_replaced_rows(
    draft: Draft, table_name: str, changed_df: DataFrame, key_columns: list[str]
) -> DataFrame:
    """Return the table's rows for the keys in ``changed_df``, as they were before this batch."""
    if not draft.base.has_stored(table_name):
        return changed_df.limit(0)
    return matching(draft.base.read(table_name), changed_df, key_columns)


def update_totals(
    draft: Draft,
    table_name: str,
    group_columns: list[str],
    count_exprs: dict[str, str],
    added: DataFrame,
    withdrawn: DataFrame,
    finish: Callable[[DataFrame], DataFrame],
) -> None:
    """Incrementally update per-group sums from the rows that a batch adds and retracts.

    Unchanged rows are never rescanned. A group is deleted when its first count drops to 0.
    ``finish`` adds the columns derived from the sums.
    """

    def to_deltas(rows: DataFrame, sign: int) -> DataFrame:
        return rows.selectExpr(
            *group_columns,
            *(f"{sign}L * ({expr}) AS {c}" for c, expr in count_exprs.items()),
        )

    deltas = union_all([to_deltas(added, 1), to_deltas(withdrawn, -1)])
    if draft.base.has_stored(table_name):
        previous_totals = get_replaced_rows(draft, table_name, deltas, group_columns)
        deltas = union_all(
            [deltas, previous_totals.selectExpr(*group_columns, *count_exprs)]
        )
    totals = deltas.groupBy(*group_columns).agg(
        *(F.expr(f"sum({c}) AS {c}") for c in count_exprs)
    )
    tombstone_expr = f"{next(iter(count_exprs))} = 0 AS {TOMBSTONE_COLUMN}"
    draft.merge(
        table_name, finish(totals).selectExpr("*", tombstone_expr), group_columns
    )


def salt_expr(*columns: str) -> str:
    return f"pmod(xxhash64({', '.join(columns)}), {NUM_SALT_BUCKETS}) AS salt"


def salted_stream_static_join(
    stream_df: DataFrame,
    static_df: DataFrame,
    join_key: str,
    salt_by: str,
    snapshot_df: DataFrame,
) -> DataFrame:
    """Join a stream to a static table, salting skewed join keys.

    Skew is estimated from ``snapshot_df``, the stream's input so far. Only static rows with a
    skewed key are replicated to every salt bucket.
    """
    key_counts = (
        snapshot_df.groupBy(join_key).count().filter(f"count > {NUM_SALT_BUCKETS}")
    )
    skewed_keys = [
        row[join_key]
        for row in key_counts.orderBy(desc("count")).limit(_MAX_SKEWED_KEYS).collect()
    ]
    num_buckets = when(col(join_key).isin(skewed_keys), NUM_SALT_BUCKETS).otherwise(1)
    stream_df = stream_df.withColumn("_way", pmod(F.hash(salt_by), num_buckets))
    static_df = static_df.withColumn("_way", explode(sequence(lit(0), num_buckets - 1)))
    return stream_df.join(static_df, [join_key, "_way"]).drop("_way")


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset configs; queries clone the session when they start.

    In local mode, Spark's default of 200 state partitions would only create more checkpoint files.
    """
    local_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    defaults = local_conf if is_local(spark) else ROCKSDB_STATE_STORE_CONF
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
