"""Helpers for safely formatting SQL identifiers and numeric literals.

Expressions repeated over dozens of columns are built as SQL strings, which take one JVM call
instead of one call per operator.
"""

from __future__ import annotations


def quoted(name: str) -> str:
    """Quote a column name, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float | None) -> str:
    """Format a double as a SQL expression that round-trips exactly."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def is_finite(name: str) -> str:
    """Build a SQL predicate for finite values. Spark orders NaN above infinity, so it fails too."""
    return f"abs({quoted(name)}) < double('inf')"
