"""Reference SQL statements, in DuckDB's dialect, that specify the expected query results.

Each package stores them in its ``sql`` directory, and the tests compare the Spark results against them. A statement
declares its dependencies in a ``-- uses:`` line; they are prepended as common table expressions (CTEs).
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Load the named SQL statement, including its dependencies."""
    return prepend_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def prepend_dependencies(sql: str) -> str:
    """Prepend the direct and transitive dependencies of ``sql`` as CTEs."""
    dependencies = _resolve_dependencies(sql)
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _resolve_dependencies(sql: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            body = _SQL_FILES[name].read_text(encoding="utf-8")
            dependencies |= _resolve_dependencies(body) | {name: body}
    return dependencies
