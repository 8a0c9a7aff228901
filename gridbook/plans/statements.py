"""Reference implementations of the queries, as DuckDB SQL over views named after the tables.

The statements favor readability over scalability. The tests compare each query with its reference statement.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_DIR = resources.files("gridbook.plans") / "sql"


def list_statement_names() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load `sql/<name>.sql` and expand its subquery placeholders."""
    return expand_subqueries((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace each `{{name}}` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\{\{([\w/]+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
