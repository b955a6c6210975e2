"""Reference definitions of the queries in DuckDB SQL, used by the tests to verify results.

Each definition is a .sql file next to the code it describes and may use the tables in
`sources/typed_lines.sql`. A `{{name}}` placeholder expands to another definition as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {
    path.stem: path
    for package in ("sources", "plans", "jobs", "streaming")
    for path in Path(__file__).with_name(package).rglob("*.sql")
}
_TYPED_LINES = "typed_lines"


def list_defined_queries() -> list[str]:
    """Return the names of all queries that have a SQL definition."""
    return sorted(_SQL_FILES.keys() - {_TYPED_LINES})


def get_sql_definition(name: str) -> str:
    """Return the named query's reference SQL as a single statement over the archive tables."""
    return f"{_text(_TYPED_LINES)}\nSELECT * FROM (\n{_text(name)})"


def _text(name: str) -> str:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{_text(match[1])})", sql)
