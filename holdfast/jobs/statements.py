"""Reference SQL implementations of the jobs, in DuckDB's dialect.

They share no code with the jobs and are not designed to scale, so they serve as an independent correctness check.
Each file in ``sql`` is named after its result and can include another as a subquery with ``{{name}}``.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")
_SQL_DIR = resources.files(__package__) / "sql"


def list_sql_jobs() -> list[str]:
    """List the jobs that have a SQL statement. Shared subqueries are in ``sql/shared``."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load a SQL statement and expand its includes. The statement expects views named after the input tables."""
    sql_dir = _SQL_DIR if name in list_sql_jobs() else _SQL_DIR / "shared"
    template = (sql_dir / f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_statement(match[1])})", template
    )
