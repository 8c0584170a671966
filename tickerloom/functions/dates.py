"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, hour, lit, timestamp_add, trunc, when

# yyyy-MM-dd, optionally followed by a space and HH:mm:ss.
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
)
_ISO_TIMESTAMP_PATTERN = r"\A *\d{4}-\d\d-\d\d(?:[ T][\d:.]+)? *\z"


def parse_timestamp(text: Column) -> Column:
    """Parse a date with an optional time as ``timestamp_ntz``, returning null if invalid."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_iso_timestamp(text: Column) -> Column:
    """Like :func:`parse_timestamp`, but allow a ``T`` separator, fractional seconds and padding."""
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date(text: Column) -> Column:
    """Parse with :func:`parse_timestamp` and cast the result to a date."""
    return parse_timestamp(text).cast("date")


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def calendar_day(col_name: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(col_name).cast("date")


def month_start(col_name: str) -> Column:
    """Truncate a timestamp column to the first day of the month."""
    return trunc(calendar_day(col_name), "month")


def hour_start(col_name: str) -> Column:
    """Truncate to the hour; ``date_trunc`` would shift times in the session time zone's DST gap."""
    return timestamp_add(
        "HOUR", hour(col_name), calendar_day(col_name).cast("timestamp_ntz")
    )
