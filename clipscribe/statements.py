"""Reference SQL queries that define the expected output of each job.

The ``sql`` folders next to the jobs contain one DuckDB query per file, written for clarity rather
than speed. Tests compare job output against them. A query can reference other files by name, as if
they were tables, by declaring them in a ``-- uses:`` comment.
"""

import re
from collections.abc import Iterator
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

_SQL_FOLDERS = ("plans/sql", "streaming/sql")


def has_statement(name: str) -> bool:
    return name in _find_sql_files()


def build_statement(name: str) -> str:
    """Build a self-contained query over the workflow tables."""
    return f"{build_with_clause(name)}\nSELECT * FROM {name}"


def build_with_clause(name: str) -> str:
    """Build a ``WITH`` clause that defines the named query and its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_read_sql(cte)})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return f"WITH {ctes}"


def _resolve_dependencies(name: str) -> Iterator[str]:
    for dependencies in re.findall(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE):
        for dependency in dependencies.split(", "):
            yield from _resolve_dependencies(dependency)
    yield name


def _read_sql(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8")


@cache
def _find_sql_files() -> dict[str, Traversable]:
    sql_files = (
        file
        for folder in _SQL_FOLDERS
        for file in (files(__package__) / folder).iterdir()
    )
    return {file.name.removesuffix(".sql"): file for file in sql_files}
