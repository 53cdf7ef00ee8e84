"""Write tables with atomic multi-table commits and support for resuming interrupted runs.

Every write goes to a new Parquet folder and nothing is overwritten or deleted::

    run.json                  identifies the run that owns the folder
    versions/0.json           snapshot of the tables at the start of the run
    versions/1.json           snapshot after the run, or after a stream's first micro-batch
    data/1/job_subs-5f0c/     Parquet files
    data/1/job_subs.json      success marker showing that the table was fully written

Readers use the highest-numbered version file, which is written last. A folder supports only one
writer process at a time.
"""

import logging
import uuid
from collections.abc import Callable, Mapping
from dataclasses import asdict, replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clipscribe.concurrency import run_concurrently
from clipscribe.errors import SetupError
from clipscribe.model import TABLE_SPECS
from clipscribe.settings import Settings
from clipscribe.sources.files import Folder
from clipscribe.sources.scratch import new_output_path
from clipscribe.sources.tables import Snapshot, StoredTable, version_file_path

log = logging.getLogger(__name__)

# Maximum folders per merged table. Beyond this, all but the base folder are compacted into one.
MAX_LAYERS = 8

# A DataFrame, or a factory for one when just building the DataFrame is expensive.
Rows = DataFrame | Callable[[], DataFrame]


def write_once(folder: Folder, name: str, rows: Rows) -> StoredTable:
    """Write a table to a new subfolder, or reuse an earlier write if its success marker exists."""
    marker_file = f"{name}.json"
    if folder.exists(marker_file):
        return StoredTable(**folder.read_json(marker_file))
    table = _write(folder, name, rows if isinstance(rows, DataFrame) else rows())
    folder.write_json_once(marker_file, asdict(table))
    return table


def begin_run(
    spark: SparkSession,
    job: str,
    source: str,
    target: str | None,
    settings: Settings | None = None,
    **options: Any,
) -> "Draft":
    """Start a batch job in ``target``, or resume an interrupted run of the same job."""
    return JobOutput(spark, job, source, target, settings, **options).draft(1)


class JobOutput:
    """A job's output folder. Raises ``SetupError`` if a run with different arguments owns it."""

    def __init__(
        self,
        spark: SparkSession,
        job: str,
        source: str,
        target: str | None,
        settings: Settings | None = None,
        **options: Any,
    ):
        self.spark = spark
        self.folder = Folder(spark, target or new_output_path(spark, job))
        run = {
            "job": job,
            "source": source,
            **options,
            **(settings.identity() if settings else {}),
        }
        run = {name: str(value) for name, value in run.items()}
        if (stored_run := self.folder.write_json_once("run.json", run)) != run:
            raise SetupError(
                f"{self.folder.uri} holds another run ({stored_run}); use a new folder"
            )
        latest = Snapshot.newest(spark, source)
        workflow_tables = {
            name: table for name, table in latest.stored.items() if name in TABLE_SPECS
        }
        initial = Snapshot(spark, latest.origin, workflow_tables).to_json()
        self.source = Snapshot.from_json(
            spark, self.folder.write_json_once(version_file_path(0), initial)
        )
        log.info("%s writes to %s", job, self.folder.uri)

    def version(self, number: int) -> Snapshot:
        return Snapshot.from_json(
            self.spark, self.folder.read_json(version_file_path(number))
        )

    def newest(self) -> Snapshot:
        return Snapshot.newest(self.spark, self.folder.uri)

    def draft(self, number: int) -> "Draft":
        return Draft(self, number)


class Draft:
    """The staged next version of an output folder, invisible to readers until ``publish``."""

    def __init__(self, output: JobOutput, number: int):
        self.spark = output.spark
        self.number = number
        self.base = output.version(number - 1)
        self.facts: dict[str, Any] = {}
        self._folder = output.folder
        self._data = Folder(self.spark, output.folder / f"data/{number}")
        self._stored: dict[str, StoredTable] = {}

    def is_published(self) -> bool:
        return self._folder.exists(version_file_path(self.number))

    def run_time(self, settings: Settings) -> datetime:
        """Return the timestamp to write to rows, which stays the same across restarts."""
        return settings.run_time or datetime.fromisoformat(
            self._data.write_json_once("run-time.json", settings.now().isoformat())
        )

    def save(self, name: str, rows: Rows) -> DataFrame:
        """Write a full table, unless an earlier attempt already did, and read it back."""
        return self.keep(name, write_once(self._data, name, rows))

    def folder_for(self, name: str) -> Folder:
        """Return a folder for a table that is written incrementally, then passed to ``keep``."""
        return Folder(self.spark, self._data / name)

    def keep(self, name: str, table: StoredTable) -> DataFrame:
        """Register an already written table in this version and return its rows."""
        self._stored[name] = table
        return table.read(self.spark)

    def save_all(self, tables: Mapping[str, Rows]) -> dict[str, DataFrame]:
        return run_concurrently(
            self.spark, tables, lambda name: self.save(name, tables[name])
        )

    def expose(self, name: str, source_table: str, columns: list[str]) -> None:
        """Register a column projection of a saved table as its own table, without rewriting it."""
        table = self._stored[source_table]
        fields = [field for field in table.schema["fields"] if field["name"] in columns]
        self._stored[name] = replace(table, schema=table.schema | {"fields": fields})

    def merge(self, name: str, rows: DataFrame, key: list[str]) -> DataFrame:
        """Upsert rows into a table by key and read the upserted rows back.

        The table's base folder is never rewritten. For a workflow table the base is the source,
        so rows added to the source later are still visible.
        """
        delta = _write(self._data, name, rows)
        current = self._so_far(name)
        table = StoredTable(
            [*current.paths, *delta.paths], delta.schema, key, current.appended
        )
        self._stored[name] = (
            self._fold(name, table) if len(table.paths) > MAX_LAYERS else table
        )
        return delta.read(self.spark, keep_removed=True)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows with new keys to an initially empty table and read them back.

        Appended rows are never rewritten. An upserted row takes precedence even if written earlier.
        """
        table = appended = write_once(self._data, f"new_{name}", rows)
        if self.number > 1:
            previous = self.base.stored[name]
            table = replace(previous, appended=[*previous.appended, *appended.paths])
        self._stored[name] = table
        return appended.read(self.spark)

    def read(self, name: str) -> DataFrame:
        """Read a table, including this draft's unpublished changes."""
        return self._snapshot({}).read(name)

    def publish(self, **facts: Any) -> Snapshot:
        """Atomically commit the written tables and ``facts`` metadata; later calls are no-ops."""
        version = self._snapshot(self.facts | facts).to_json()
        version = self._folder.write_json_once(version_file_path(self.number), version)
        return Snapshot.from_json(self.spark, version)

    def finish(self, name: str, rows: Rows) -> DataFrame:
        """Save the run's final table, publish, and return that table."""
        saved = self.save(name, rows)
        self.publish()
        return saved

    def finish_all(self, tables: Mapping[str, Rows]) -> dict[str, DataFrame]:
        """Save the run's final tables, publish, and return those tables."""
        saved = self.save_all(tables)
        self.publish()
        return saved

    def _snapshot(self, facts: dict[str, Any]) -> Snapshot:
        return replace(self.base, stored=self.base.stored | self._stored, facts=facts)

    def _so_far(self, name: str) -> StoredTable:
        source_paths = (
            [f"{self.base.origin}/{name}.parquet"] if name in TABLE_SPECS else []
        )
        return self._snapshot({}).stored.get(name, StoredTable(source_paths, {}))

    def _fold(self, name: str, table: StoredTable) -> StoredTable:
        base_path, *delta_paths = table.paths
        rows = replace(table, paths=delta_paths, appended=[]).read(
            self.spark, keep_removed=True
        )
        return replace(table, paths=[base_path, *_write(self._data, name, rows).paths])


def _write(folder: Folder, name: str, rows: DataFrame) -> StoredTable:
    path = folder / f"{name}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(path)
    return StoredTable([path], rows.schema.jsonValue())
