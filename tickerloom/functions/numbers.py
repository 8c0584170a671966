"""Numeric expressions that represent missing, infinite or undefined values as null."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, regexp_extract, try_divide, when

from tickerloom.functions.sqltext import double, is_finite, quoted

# An ASCII decimal with optional sign, point and exponent.
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def replace_non_finite(col_name: str, otherwise: float | None = None) -> Column:
    """Replace null, NaN and infinite values in the column with ``otherwise``."""
    return expr(f"IF({is_finite(col_name)}, {quoted(col_name)}, {double(otherwise)})")


def replace_non_finite_columns(df: DataFrame, col_names: Iterable[str]) -> DataFrame:
    """Overwrite each named column with the result of :func:`replace_non_finite`."""
    return df.withColumns({name: replace_non_finite(name) for name in col_names})


def is_decimal(text: Column) -> Column:
    """Check whether the text is a plain decimal, ignoring leading and trailing spaces."""
    return text.rlike(rf"\A *+{_DECIMAL_PATTERN} *+\z")


def parse_decimal(text: Column, padding: str = " ") -> Column:
    """Parse a plain decimal, ignoring surrounding ``padding`` characters; return null if invalid.

    A direct cast would also accept ``1.5d``, ``0x1p3`` and ``nan``. Values too large for a
    double overflow to infinity.
    """
    pattern = rf"\A[{padding}]*+({_DECIMAL_PATTERN})[{padding}]*+\z"
    return regexp_extract(text, pattern, 1).try_cast("double")


def safe_ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide two columns, returning null when the divisor is zero."""
    return try_divide(dividend, divisor)


def relative_change(new: Column | str, old: Column | str) -> Column:
    """Return ``new / old - 1``. Labels rely on this form's rounding: 100 to 101 is just over 1%."""
    return safe_ratio(new, old) - 1


def gain(change: Column) -> Column:
    """Return the change if positive, otherwise 0 (including for null)."""
    return when(change > 0, change).otherwise(0.0)


def loss(change: Column) -> Column:
    """Return the magnitude of the change if negative, otherwise 0 (including for null)."""
    return gain(-change)


def exceeds_threshold(value: Column | str, threshold: float) -> Column:
    """Return 1 if the absolute value is strictly greater than the threshold, else 0."""
    return (F.abs(value) > threshold).cast("int")
