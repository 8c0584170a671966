"""Window functions that ``pyspark.sql.functions`` does not export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.internal import InternalFunction


def exponential_moving_average(col_name: str, alpha: float) -> Column:
    """Return the exponentially weighted moving average with decay factor ``1 - alpha``.

    Uses the built-in behind ``pyspark.pandas.Series.ewm``. Calling it directly lets it share
    a window with other columns and avoids serializing rows to Python.
    """
    return InternalFunction.ewm(col(col_name), float(alpha), False)
