"""Reference SQL for cross-checking query results against DuckDB.

A query's SQL is stored next to its module as ``sql/<query name>.sql`` and references the input
tables by name. It may also use the shared definitions in ``sources/sql``: the parsed and enriched
versions of the tables, and the constant ``GENERIC_ANSWER``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "sources" / "sql"


def load_crosscheck_sql(query: Callable) -> str | None:
    """Return the query's reference SQL as one DuckDB statement, or None if no exact SQL exists."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    if not sql_path.exists():
        return None
    files = (
        _SHARED_SQL_DIR / "parsed_inputs.sql",
        _SHARED_SQL_DIR / "generic_answer.sql",
        sql_path,
    )
    inputs, generic_device, body = (
        file.read_text(encoding="utf-8").strip() for file in files
    )
    return f"{inputs}\nSELECT * FROM (\n{body}\n)".replace(
        "GENERIC_ANSWER", generic_device
    )
