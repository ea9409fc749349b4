"""Reference SQL for the queries, used to validate results with DuckDB in a UTC session.

Each definition is stored next to the query's module as ``<query>.sql``. It references tables by
name, and the package's other SQL files by their file stem.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path


def sql_definition(query: Callable) -> str | None:
    """Return a single SQL statement equivalent to ``query``, or None if it has no SQL file."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _load_standalone_sql(sql_path) if sql_path.exists() else None


def _load_standalone_sql(sql_path: Path) -> str:
    statement = sql_path.read_text("utf-8")
    referenced_tables = set(re.findall(r"(?:FROM|JOIN) (\w+)", statement))
    for cte_path in sorted(Path(__file__).parent.rglob("*.sql")):
        if cte_path.stem in referenced_tables:
            statement = f"WITH {cte_path.stem} AS (\n{_load_standalone_sql(cte_path)})\nFROM (\n{statement})"
    return statement
