"""Reference SQL that defines the expected result of each query.

Each package stores these statements in its `sql` directory, to be run in DuckDB against the input
tables. They are not written to scale and share no code with the Spark queries, which are tested
against them. A `{{name}}` placeholder includes another statement from the same package or `plans`.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def get_query_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has no exact SQL equivalent."""
    package = query.__module__.rpartition(".")[0]
    return _load_sql(package, query.__name__) if package else None


def _load_sql(package: str, name: str) -> str | None:
    def expand_include(match: re.Match) -> str:
        sql = _load_sql(package, match[1]) or _load_sql("renalflow.plans", match[1])
        return f"(\n{sql})"

    path = files(package) / "sql" / f"{name}.sql"
    return (
        re.sub(r"\{\{(\w+)\}\}", expand_include, path.read_text("utf-8"))
        if path.is_file()
        else None
    )
