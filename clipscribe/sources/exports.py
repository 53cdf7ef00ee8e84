"""Read tables exported by another system as JSON Lines."""

from pyspark.sql import DataFrame, SparkSession

from clipscribe.model import TABLE_SPECS

CORRUPT_RECORD_COLUMN = "_unfit_line"


def read_export(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Parse non-blank lines with the table's schema; fields are matched by name and are optional.

    If a line is not a JSON object or has a type mismatch, its raw text is stored in
    ``CORRUPT_RECORD_COLUMN`` and its other columns are unreliable.
    """
    spec = TABLE_SPECS[table]
    options = "map('columnNameOfCorruptRecord', '_corrupt')"
    # from_json coerces any value in a string field, so check the original type via the variant.
    string_type_checks = (
        f"nvl(schema_of_variant(variant_get(untyped, '$.{name}')), 'VOID') IN ('STRING', 'VOID')"
        for name, dtype in spec.columns.items()
        if dtype == "string"
    )
    is_valid = " AND ".join(
        ["untyped IS NOT NULL", "typed._corrupt IS NULL", *string_type_checks]
    )
    return (
        spark.read.text(path)
        .filter("trim(value) != ''")
        .selectExpr(
            "value AS line",
            f"from_json(value, '{spec.ddl}, _corrupt string', {options}) AS typed",
            "try_parse_json(value) AS untyped",
        )
        .selectExpr(
            *(f"typed.{name}" for name in spec.columns),
            f"IF({is_valid}, NULL, line) AS {CORRUPT_RECORD_COLUMN}",
        )
    )
