"""Reference SQL that specifies each query's expected result, in DuckDB's dialect.

A query with an exact result has `sql/<query name>.sql` next to its module. The SQL favours
clarity over speed, and the tests validate the Spark implementation against it. A first line of
`-- uses: a, b` declares its dependencies in `plans/sql/shared`. That directory also defines the
ground truth for approximate queries, and the exact parts of the model outputs.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "plans" / "sql" / "shared"
_USES_PREFIX = "-- uses:"


def get_query_sql(query: Callable) -> str | None:
    """Return the standalone reference SQL for `query`, or None if it has no exact spec."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _build_standalone_sql(path) if path.exists() else None


def get_shared_sql(name: str) -> str:
    """Return a shared definition as a standalone SQL statement."""
    return _build_standalone_sql(_SHARED_SQL_DIR / f"{name}.sql")


def _build_standalone_sql(path: Path) -> str:
    statement = path.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{body})"
        for name, body in _resolve_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_dependencies(statement: str) -> dict[str, str]:
    """Return a statement's transitive dependencies in topological order."""
    header = statement.partition("\n")[0]
    definitions: dict[str, str] = {}
    if header.startswith(_USES_PREFIX):
        for name in header.removeprefix(_USES_PREFIX).replace(",", " ").split():
            body = (_SHARED_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
            definitions |= _resolve_dependencies(body) | {name: body}
    return definitions
