"""Independent DuckDB SQL reference implementations of some queries, run on the input tables. Times are in UTC.

Queries that parse messages have no SQL equivalent, because DuckDB's JSON parser is more lenient.
"""

from __future__ import annotations

from importlib.resources import files


def get_statements() -> dict[str, str]:
    """Return the SQL statements keyed by query name."""
    sql_files = {
        file.name: file
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }
    return {
        name.removesuffix(".sql"): sql_files[name].read_text("utf-8")
        for name in sorted(sql_files)
    }
