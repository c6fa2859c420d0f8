"""Load the reference DuckDB SQL in each package's `sql` directory, which defines the expected query results."""

from collections.abc import Callable
from inspect import getfile
from pathlib import Path


def sql_for(query: Callable) -> str | None:
    """Return the reference SQL for `query` with default arguments, if any. It reads views named after the extracts."""
    path = Path(getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
