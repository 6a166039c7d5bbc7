"""Helpers for building safely escaped SQL fragments.

Operators that apply an expression to every column of a wide table build it as a SQL string, which takes
one JVM call instead of one per expression node.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

_PLAIN_TEXT = re.compile(r"[\w <+-]*")


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def number(value: float | None) -> str:
    """Format ``value`` as a SQL double literal that round-trips exactly."""
    if value is None:
        return "double(NULL)"
    return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"


def string(value: str | None) -> str:
    """Format a SQL string literal. Text with special characters is hex-encoded so parser settings cannot alter it."""
    if value is None:
        return "string(NULL)"
    return (
        f"'{value}'"
        if _PLAIN_TEXT.fullmatch(value)
        else f"string(X'{value.encode().hex()}')"
    )


def array_sql(expressions: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(expressions)})"


def double_array_sql(values: Iterable[float]) -> str:
    """Build a constant SQL array of doubles from one delimited string, which parses much faster than many literals."""
    return f"CAST(split('{','.join(repr(float(value)) for value in values)}', ',') AS array<double>)"


def missing_to_null_sql(name: str, dtype: str) -> str:
    """Build SQL that replaces NaN or empty strings with null in a column of Spark type ``dtype``."""
    if dtype in ("double", "float"):
        return f"nanvl({quoted(name)}, {dtype}(NULL))"
    return f"nullif({quoted(name)}, '')" if dtype == "string" else quoted(name)
