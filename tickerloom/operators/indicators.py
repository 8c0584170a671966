"""Technical indicators for price series. Offsets are measured in rows, not days.

A missing row, a null operand or a zero divisor produces null.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, isnull, when

from tickerloom.functions.numbers import gain, loss, relative_change, safe_ratio
from tickerloom.functions.sqltext import quoted
from tickerloom.operators.series import Offset, KeyedSeries

WINDOW = 5
RSI_WINDOW = 14

# Per-row state that, with the WINDOW rows before a change, allows incremental indicator updates.
STATE_COLUMNS = ("filled_close", "avg_gain", "avg_loss")


def with_returns(
    series: KeyedSeries,
    periods: Sequence[int] = (1, 2, 3),
    window: int = WINDOW,
    value_col: str = "close",
) -> KeyedSeries:
    """Add ``ret_<n>d`` for each period and the simple ratio ``momentum_<window>d``.

    Nulls are forward-filled for the returns, but not for momentum.
    """
    lags = _lag_specs(value_col, {*periods, window})
    series = series.shift(earlier=lags).with_columns(
        {
            f"momentum_{window}d": safe_ratio(value_col, _lag_column_name(window)),
            "_filled": col(value_col),
        }
    )
    series = series.accumulate(filled=["_filled", *map(_lag_column_name, periods)])
    returns = {
        f"ret_{n}d": relative_change("_filled", _lag_column_name(n)) for n in periods
    }
    return series.with_columns(returns).drop("_filled", *lags)


def with_rolling_stats(
    series: KeyedSeries, window: int = WINDOW, value_col: str = "close"
) -> KeyedSeries:
    """Add ``ma_<window>d`` and ``vol_<window>d``: trailing mean and sample standard deviation."""
    if window < 2:
        raise ValueError("a rolling window needs at least two rows")
    lags = _lag_specs(value_col, range(1, window))
    mean, stddev = mean_and_stddev([value_col, *lags])
    columns = {f"ma_{window}d": mean, f"vol_{window}d": stddev}
    return series.shift(earlier=lags).with_columns(columns).drop(*lags)


def with_changes(series: KeyedSeries, value_col: str = "close") -> KeyedSeries:
    """Add ``delta``, its ``gain`` and ``loss``, and the second difference ``accel``."""
    lags = _lag_specs(value_col, (1, 2))
    delta = _delta(value_col)
    columns = {
        "delta": delta,
        "gain": gain(delta),
        "loss": loss(delta),
        "accel": _accel(value_col),
    }
    return series.shift(earlier=lags).with_columns(columns).drop(*lags)


def with_smoothed(
    series: KeyedSeries, alpha: float = 1 / RSI_WINDOW, value_col: str = "close"
) -> KeyedSeries:
    """Add ``smoothed``, the exponential moving average of a column without nulls."""
    series = series.with_columns({"smoothed": col(value_col).cast("double")})
    return series.accumulate(smoothed=["smoothed"], alpha=alpha)


def with_rsi(
    series: KeyedSeries, window: int = RSI_WINDOW, value_col: str = "close"
) -> KeyedSeries:
    """Add ``avg_gain``, ``avg_loss`` and ``rsi_<window>``. RSI is null until the first loss."""
    lags = _lag_specs(value_col, (1,))
    gain_loss_cols = {
        "avg_gain": gain(_delta(value_col)),
        "avg_loss": loss(_delta(value_col)),
    }
    series = series.shift(earlier=lags).with_columns(gain_loss_cols).drop(*lags)
    series = series.accumulate(smoothed=list(gain_loss_cols), alpha=1 / window)
    return series.with_columns({f"rsi_{window}": _rsi()})


def with_indicators(
    series: KeyedSeries, leads: dict[str, Offset] | None = None, has_nulls: bool = True
) -> KeyedSeries:
    """Add the models' seven ``close`` indicators and their ``STATE_COLUMNS`` in a single pass.

    ``leads`` adds lead columns in the same pass. Set ``has_nulls=False`` to skip forward-filling
    when ``close`` has no nulls. If the input includes ``STATE_COLUMNS``, a series whose first
    rows have them populated resumes from that state instead of starting from scratch.
    """
    lags = _lag_specs("close", range(1, WINDOW + 1))
    return_lags = {n: _lag_column_name(n) for n in (1, 2)}
    mean, stddev = mean_and_stddev(["close", *map(_lag_column_name, range(1, WINDOW))])
    delta = _delta("close")
    state_exprs = {
        "filled_close": col("close"),
        "avg_gain": gain(delta),
        "avg_loss": loss(delta),
    }
    if set(STATE_COLUMNS) <= set(series.frame.columns):
        lags |= {"_earlier_key": (series.key, 1)}
        lags |= {f"_filled_{n}": ("filled_close", n) for n in return_lags}
        is_first_row = isnull("_earlier_key")
        state_exprs = {
            name: coalesce(when(is_first_row, col(name)), state_exprs[name])
            for name in STATE_COLUMNS
        }
        state_exprs |= {
            lag: coalesce(lag, f"_filled_{n}") for n, lag in return_lags.items()
        }
    series = series.shift(earlier=lags, later=leads).with_columns(
        {
            "momentum_5d": safe_ratio("close", _lag_column_name(WINDOW)),
            "ma_5d": mean,
            "vol_5d": stddev,
            "accel": _accel("close"),
            **state_exprs,
        }
    )
    series = series.drop(*lags.keys() - return_lags.values()).accumulate(
        filled=["filled_close", *return_lags.values()] if has_nulls else [],
        smoothed=["avg_gain", "avg_loss"],
        alpha=1 / RSI_WINDOW,
    )
    returns = {
        f"ret_{n}d": relative_change("filled_close", lag)
        for n, lag in return_lags.items()
    }
    return series.with_columns(returns | {"rsi_14": _rsi()}).drop(*return_lags.values())


def mean_and_stddev(names: Sequence[str]) -> tuple[Column, Column]:
    """Return the row-wise mean and sample standard deviation, or null if any column is null.

    Deviations are measured from the first column, so equal values give exactly 0.
    """
    columns = [quoted(name) for name in names]
    diffs = [f"({column} - {columns[0]})" for column in columns[1:]]
    sum_diffs = f"({' + '.join(diffs)})"
    sum_squares = " + ".join(f"{diff} * {diff}" for diff in diffs)
    n = len(columns)
    return (
        expr(f"({' + '.join(columns)}) / {n}"),
        expr(f"sqrt(({sum_squares} - {sum_diffs} * {sum_diffs} / {n}) / {n - 1})"),
    )


def _lag_column_name(n: int) -> str:
    return f"_lag_{n}"


def _lag_specs(value_col: str, offsets: Iterable[int]) -> dict[str, Offset]:
    return {_lag_column_name(n): (value_col, n) for n in sorted(offsets)}


def _delta(value_col: str) -> Column:
    return col(value_col) - col(_lag_column_name(1))


def _accel(value_col: str) -> Column:
    return _delta(value_col) - (col(_lag_column_name(1)) - col(_lag_column_name(2)))


def _rsi() -> Column:
    return 100 - 100 / (1 + safe_ratio("avg_gain", "avg_loss"))
