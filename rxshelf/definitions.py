"""Reference SQL, in DuckDB's dialect, used to verify query results in tests.

Each query's SQL file is named after the query and stored in its package's `sql` directory. The SQL
prioritizes clear correctness over performance, and uses the snapshot time as the current time.
`{{package/name}}` includes another statement as a parenthesized subquery.
"""

import re
from collections.abc import Callable
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)/(\w+)\}\}")


def sql_definition(query: Callable) -> str | None:
    """Return the reference SQL for a `queries` function, or None if it has no SQL equivalent."""
    package = query.__module__.split(".")[-2]
    return (
        render_sql(package, query.__name__)
        if _get_sql_path(package, query.__name__).is_file()
        else None
    )


def render_sql(package: str, name: str) -> str:
    """Load a SQL template and recursively expand its includes."""
    template = _get_sql_path(package, name).read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: f"(\n{render_sql(*match.groups())})", template)


def _get_sql_path(package: str, name: str):
    return resources.files(__package__) / package / "sql" / f"{name}.sql"
