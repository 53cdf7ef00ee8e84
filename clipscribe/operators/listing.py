"""A combined report of rows from multiple workflow tables."""

from pyspark.sql import DataFrame

from clipscribe.model import TABLE_SPECS, Tables
from clipscribe.operators.joins import union_all

# Source columns included in the report, mapped to their output names.
_COLUMN_ALIASES = {
    "state": "state",
    "current_state": "state",
    "reject_state": "reject_state",
    "value": "value",
    "updated_datetime": "updated_datetime",
}


def get_listing_columns(table_name: str) -> list[str]:
    """Return the non-key columns that ``list_rows`` needs from a table."""
    return [
        column
        for column in TABLE_SPECS[table_name].columns
        if column in _COLUMN_ALIASES
    ]


def list_rows(tables: Tables) -> DataFrame:
    """List each row's ``table_name``, ``row_key`` and any state, value and timestamp columns."""
    return union_all(
        df.selectExpr(
            f"'{name}' AS table_name",
            f"{TABLE_SPECS[name].row_key} AS row_key",
            *(
                f"{column} AS {_COLUMN_ALIASES[column]}"
                for column in get_listing_columns(name)
            ),
        )
        for name, df in tables.items()
    ).select("table_name", "row_key", *dict.fromkeys(_COLUMN_ALIASES.values()))
