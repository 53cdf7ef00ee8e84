"""Spark SQL expressions for the workflow's payloads.

Each function takes SQL expressions, usually column names, and returns an expression for
``selectExpr``, ``where`` or ``F.expr``. All expressions are evaluated in the JVM.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, for methods like ``agg`` that do not accept strings."""
    return [expr(expression) for expression in expressions]


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"


def explode_matching_labels(conditions: dict[str, str]) -> str:
    """Build a generator expression that emits one row per label whose condition is true."""
    labels = ", ".join(
        f"IF({cond}, '{label}', NULL)" for label, cond in conditions.items()
    )
    return f"explode(array_compact(array({labels})))"
