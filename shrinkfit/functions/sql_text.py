"""Format SQL identifiers and literals for expressions that are repeated once per model in a wide aggregate.

These expressions are built as SQL strings because Spark can parse each one in a single call from Python.
"""

from __future__ import annotations

import math


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Format a number as a SQL double literal without losing precision."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
