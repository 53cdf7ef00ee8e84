"""Updates and upserts by key on immutable tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from clipscribe.functions import quoted
from clipscribe.model import TABLE_SPECS, Tables
from clipscribe.operators.joins import (
    anti_join,
    semi_join,
    with_shuffle_hint,
    union_all,
)
from clipscribe.sources.scratch import pin


@dataclass(frozen=True)
class MergeSpec:
    """Specification of a SQL-style ``MERGE`` into one table.

    Attributes:
        rows: Source rows holding the table's key and the new values, one row per key.
        update: The columns to overwrite when the key matches.
        insert: Whether to insert unmatched source rows. Missing columns are set to null.
    """

    rows: DataFrame
    update: tuple[str, ...]
    insert: bool = False

    def applied_to(self, target: DataFrame, key: list[str]) -> DataFrame:
        """Return the full merged table. The target is not shuffled if the source is small."""
        return self._and_inserted(self._joined_with(target, key, "left"), target, key)

    def appended_to(
        self, target: DataFrame, key: list[str], candidates: DataFrame | None = None
    ) -> DataFrame:
        """Merge like ``applied_to``, optimized for many inserts and few updates.

        The updates are materialized first, so Spark sees how small they are and copies the target
        without a shuffle. ``candidates`` is a subset of the target containing every row that may
        be updated.
        """
        updates = pin(
            semi_join(self.rows, target if candidates is None else candidates, key)
        )
        updated = MergeSpec(updates, self.update).applied_to(target, key)
        return union_all([updated, self.rows.join(updates, key, "left_anti")])

    def touched_rows(self, target: DataFrame, key: list[str]) -> DataFrame:
        """Return only the updated and inserted rows, with all of the target's columns.

        The target is scanned once. An upsert shuffles it, so filter a large target first.
        """
        if not self.insert:
            return self._joined_with(target, key, "inner")
        value_columns = [column for column in self.rows.columns if column not in key]

        def build_merge_expr(column: str) -> str:
            if column in self.update:
                return f"_new.{column}"
            if column in value_columns:
                return f"IF(_is_stored, {column}, _new.{column}) AS {column}"
            return quoted(column)

        source = self.rows.selectExpr(
            *key, f"struct({', '.join(value_columns)}) AS _new"
        )
        existing = with_shuffle_hint(target.withColumn("_is_stored", lit(True)))
        return source.join(existing, key, "left").selectExpr(
            *map(build_merge_expr, target.columns)
        )

    def _joined_with(self, target: DataFrame, key: list[str], how: str) -> DataFrame:
        def build_merge_expr(column: str) -> str:
            if column not in self.update:
                return quoted(column)
            return f"IF(_new IS NULL, {column}, _new.{column}) AS {column}"

        source = self.rows.selectExpr(*key, f"struct({', '.join(self.update)}) AS _new")
        return target.join(source, key, how).selectExpr(
            *map(build_merge_expr, target.columns)
        )

    def _and_inserted(
        self, updated: DataFrame, target: DataFrame, key: list[str]
    ) -> DataFrame:
        """Append inserts using a key-only anti join, since a full outer join cannot broadcast."""
        return (
            union_all([updated, anti_join(self.rows, target, key)])
            if self.insert
            else updated
        )


MergeSpecs = Mapping[str, MergeSpec]


def apply_changes(tables: Tables, changes: MergeSpecs) -> dict[str, DataFrame]:
    """Apply the merges and return the full contents of each affected workflow table."""
    return {
        name: change.applied_to(tables[name], TABLE_SPECS[name].key)
        for name, change in changes.items()
    }


def latest_per_key(df: DataFrame, key: list[str], order_by: str) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key, using map-side partial aggregation."""
    value_columns = ", ".join(quoted(name) for name in df.columns if name not in key)
    latest = df.groupBy(*key).agg(
        expr(f"max_by(struct({value_columns}), {order_by}) AS _last")
    )
    return latest.selectExpr(
        *(c if c in key else f"_last.{quoted(c)}" for c in df.columns)
    )
