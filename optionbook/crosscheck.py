"""Reference SQL queries for cross-checking job results against another engine (DuckDB).

The queries live in the ``sql`` directories next to the jobs, one file per result, and favor readability
over performance. A query can reference the input tables and any other query by name.
A ``{{name}}`` placeholder inlines another query, whose table names resolve in the enclosing scope.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files


@cache
def _load_statements() -> dict[str, str]:
    sql_dirs = (
        files("optionbook") / package / "sql" for package in ("plans", "streaming")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
        if file.name.endswith(".sql")
    }


def _find_dependencies(sql: str) -> list[str]:
    direct_deps = [
        name
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql)
        if name in _load_statements()
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_find_dependencies(_load_statements()[name]), name)
        )
    )


def with_dependency_ctes(sql: str) -> str:
    """Make a query self-contained by prepending its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{_load_statements()[name]})"
        for name in _find_dependencies(sql)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def has_sql(name: str) -> bool:
    return name in _load_statements()


def get_job_sql(name: str) -> str:
    """Return the self-contained reference query for a job."""
    return re.sub(
        r"{{(\w+)}}",
        lambda match: get_job_sql(match[1]),
        with_dependency_ctes(_load_statements()[name]),
    )
