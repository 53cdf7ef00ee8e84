"""Read tables from a folder.

A source is either a plain folder with one ``NAME.parquet`` per table, or the output folder of an
earlier job. An output folder contains numbered version files that record each table's location,
so one job's output can be the next job's input and unchanged tables are never copied.
"""

from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, expr, lit
from pyspark.sql.types import StructType

from clipscribe.concurrency import run_concurrently
from clipscribe.errors import SetupError
from clipscribe.model import TABLE_SPECS
from clipscribe.operators.joins import union_all
from clipscribe.operators.keyed import latest_per_key
from clipscribe.sources.files import Folder

# Optional boolean column on upserted rows; true marks the row's key as deleted.
TOMBSTONE_COLUMN = "_removed"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the latest published version of a table."""
    return Snapshot.newest(spark, source).read(name)


def read_tables(spark: SparkSession, source: str, *names: str) -> dict[str, DataFrame]:
    """Read multiple tables from the same published version."""
    return Snapshot.newest(spark, source).read_all(*names)


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Check for required columns and cast them to their declared types, keeping extra columns."""
    expected = TABLE_SPECS[name].columns
    actual = dict(df.dtypes)
    if missing := [column for column in expected if column not in actual]:
        raise SetupError(
            f"table {name} lacks the required column(s) {', '.join(missing)}"
        )
    casts = {
        c: col(c).cast(dtype) for c, dtype in expected.items() if actual[c] != dtype
    }
    return df.withColumns(casts) if casts else df


def version_file_path(version: int) -> str:
    return f"versions/{version}.json"


def append_metadata_path(name: str) -> str:
    """Return the relative metadata path for an unversioned table that a stream appends to."""
    return f"appended/{name}.json"


@dataclass(frozen=True)
class StoredTable:
    """A table's Parquet folders. If ``key`` is set, later folders override earlier ones by key.

    The folders in ``appended`` extend the base (first) folder with new keys.
    """

    paths: list[str]
    schema: dict[str, Any]
    key: list[str] = field(default_factory=list)
    appended: list[str] = field(default_factory=list)

    def read(self, spark: SparkSession, keep_removed: bool = False) -> DataFrame:
        schema = StructType.fromJson(self.schema)
        scan, (base_path, *delta_paths) = spark.read.schema(schema).parquet, self.paths
        if self.key and delta_paths:
            updates = scan(*delta_paths)
            unchanged = scan(base_path, *self.appended).join(
                updates, self.key, "left_anti"
            )
            df = union_all(
                [
                    _deduplicate_by_latest_folder(updates, delta_paths, self.key),
                    unchanged,
                ]
            )
        else:
            df = scan(*self.paths, *self.appended)
        if TOMBSTONE_COLUMN in schema.names and not keep_removed:
            return df.filter(f"NOT {TOMBSTONE_COLUMN}").drop(TOMBSTONE_COLUMN)
        return df

    def read_unmerged(self, spark: SparkSession) -> DataFrame:
        """Read the base and appended rows, ignoring subsequent upserts and deletes."""
        return replace(self, paths=self.paths[:1]).read(spark)


@dataclass(frozen=True)
class Snapshot:
    """A consistent set of tables: job outputs overlaid on the original source folder."""

    spark: SparkSession
    origin: str
    stored: dict[str, StoredTable] = field(default_factory=dict)
    facts: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def newest(cls, spark: SparkSession, source: str) -> "Snapshot":
        folder = Folder(spark, source)
        if not (version_numbers := folder.json_names("versions")):
            return cls(spark, folder.uri)
        version = folder.read_json(version_file_path(max(map(int, version_numbers))))
        for name in folder.json_names("appended"):
            version["tables"][name] = folder.read_json(append_metadata_path(name))
        return cls.from_json(spark, version)

    @classmethod
    def from_json(cls, spark: SparkSession, version: dict[str, Any]) -> "Snapshot":
        stored = {
            name: StoredTable(**table) for name, table in version["tables"].items()
        }
        return cls(spark, version["origin"], stored, version["facts"])

    def to_json(self) -> dict[str, Any]:
        tables = {name: asdict(table) for name, table in self.stored.items()}
        return {"facts": self.facts, "origin": self.origin, "tables": tables}

    def has_stored(self, name: str) -> bool:
        return name in self.stored

    def read(self, name: str) -> DataFrame:
        if self.has_stored(name):
            return self.stored[name].read(self.spark)
        try:
            df = self.spark.read.parquet(f"{self.origin}/{name}.parquet")
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            raise SetupError(f"table {name} is missing from {self.origin}") from None
        return conform_to_schema(df, name) if name in TABLE_SPECS else df

    def read_all(self, *names: str) -> dict[str, DataFrame]:
        return run_concurrently(self.spark, names, self.read)


def _deduplicate_by_latest_folder(
    df: DataFrame, paths: list[str], key: list[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row from the last folder in ``paths`` that has the key."""
    if len(paths) == 1:
        return df
    folder_names = lit([path.rpartition("/")[2] for path in paths])
    folder_pos = array_position(
        folder_names, expr("split_part(_metadata.file_path, '/', -2)")
    )
    return latest_per_key(df.withColumn("_folder", folder_pos), key, "_folder").drop(
        "_folder"
    )
