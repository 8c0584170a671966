"""DuckDB reference SQL for the queries on unscaled prices."""

from tickerloom.queries.inputs_sql import (
    BARS_CTE,
    CUTOFF,
    FINITE,
    RATINGS_CTE,
    STRIP,
    format_each,
    smoothing_cte,
)
from tickerloom.schemas import OHLCV_COLUMNS

_KEYS = "price_id, symbol, date"
_SERIES_WINDOW = "WINDOW w AS (PARTITION BY symbol ORDER BY date, price_id)"

PRICE_RETURNS = (
    f"WITH {BARS_CTE} SELECT {_KEYS}, ret_1d, ret_2d, ret_3d, momentum_5d FROM series"
)
ROLLING_PRICE_STATS = f"WITH {BARS_CTE} SELECT {_KEYS}, ma_5d, vol_5d FROM series"
PRICE_CHANGES = f"WITH {BARS_CTE} SELECT {_KEYS}, delta, gain, loss, accel FROM series"
RELATIVE_STRENGTH = (
    f"WITH {BARS_CTE} SELECT {_KEYS}, avg_gain, avg_loss, rsi_14 FROM series"
)
ACTION_LABELS = (
    f"WITH {BARS_CTE} SELECT {_KEYS}, label_date, forward_return, label FROM labelled"
)

DAILY_BARS_BUILD = f"""
WITH counted AS (
    SELECT upper({STRIP.format("symbol")}) AS ticker, date, date::DATE AS trade_day,
        {format_each(FINITE, OHLCV_COLUMNS)}
    FROM prices WHERE ticker != '' AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY price_id DESC) = 1),
grid AS (
    SELECT ticker, trade_day
    FROM (SELECT ticker, min(trade_day) AS first, max(trade_day) AS last FROM counted GROUP BY 1)
    JOIN (SELECT DISTINCT trade_day FROM counted) ON trade_day BETWEEN first AND last),
days AS (
    SELECT ticker AS symbol, trade_day, count(date) AS n_bars, arg_min(open, date) AS open,
        arg_max(close, date) AS own, min(low) AS low, max(high) AS high, sum(volume) AS volume
    FROM grid LEFT JOIN counted USING (ticker, trade_day) GROUP BY ALL)
SELECT symbol, trade_day, n_bars, open,
    last_value(own IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_day) AS close,
    low, high, volume, own IS NULL AND close IS NOT NULL AS close_filled
FROM days"""

SMOOTHED_CLOSE = f"""
WITH {BARS_CTE},
inflows AS (
    SELECT *, row_number() OVER w - 1 AS place, if(place = 0, close, close / 14) AS smoothed
    FROM bars WHERE close IS NOT NULL {_SERIES_WINDOW}),
{smoothing_cte("averages", "inflows", "smoothed")}
SELECT {_KEYS}, close, smoothed FROM averages"""

SERIES_CUSTOM_TRANSFORM = f"""
WITH {BARS_CTE}
SELECT {_KEYS}, max(close) OVER w AS peak, close / nullif(peak, 0) - 1 AS drawdown
FROM bars {_SERIES_WINDOW}"""

TOP_DAILY_MOVERS = f"""
WITH {BARS_CTE},
closing AS (
    SELECT *, date::DATE AS trade_day FROM series
    QUALIFY place = max(place) OVER (PARTITION BY symbol, trade_day))
SELECT trade_day,
    row_number() OVER (PARTITION BY trade_day ORDER BY abs(ret_1d) DESC, symbol)::INT AS rank,
    symbol, price_id, ret_1d
FROM closing WHERE ret_1d IS NOT NULL QUALIFY rank <= 10"""

NEXT_ROW_LABELS = f"""
WITH {BARS_CTE}
SELECT {_KEYS}, lead(close) OVER w / nullif(close, 0) - 1 AS next_return,
    coalesce(abs(next_return) > 0.01, false)::INT AS label
FROM bars {_SERIES_WINDOW}"""

LABEL_BALANCE_SWEEP = f"""
WITH {BARS_CTE},
moves AS (
    SELECT unnest([1, 5, 21]) AS horizon, abs(unnest(later) / nullif(close, 0) - 1) AS move
    FROM (
        SELECT close, [lead(close) OVER w, lead(close, 5) OVER w, lead(close, 21) OVER w] AS later
        FROM bars {_SERIES_WINDOW})),
counts AS (
    SELECT horizon, threshold_pct, label,
        count(*) FILTER ((move > threshold_pct / 100)::INT = label) AS n
    FROM (SELECT *, unnest([1, 1, 5, 5]) AS threshold_pct, unnest([0, 1, 0, 1]) AS label FROM moves)
    GROUP BY ALL)
SELECT *, n / nullif(sum(n) OVER w, 0) AS share, sum(n) OVER w / nullif(2 * n, 0) AS weight
FROM counts WINDOW w AS (PARTITION BY horizon, threshold_pct)"""

EXPANDING_FOLDS = f"""
WITH {BARS_CTE},
numbered AS (
    SELECT *, row_number() OVER (ORDER BY date, price_id) - 1 AS position, count(*) OVER () AS n
    FROM labelled)
SELECT fold, price_id, date, label, position,
    if(position < n - (3 - fold) * (n // 4), 'train', 'test') AS split
FROM (SELECT *, unnest([0, 1, 2]) AS fold FROM numbered)
WHERE n >= 4 AND position < n - (2 - fold) * (n // 4)"""

TIME_SPLIT = f"""
WITH {BARS_CTE}
SELECT {_KEYS}, label_date, label,
    CASE WHEN date >= {CUTOFF} THEN 'test' WHEN label_date < {CUTOFF} THEN 'train' ELSE 'purged' END
    AS split
FROM labelled"""

_BASELINE_CTE = f"""{BARS_CTE},
baseline AS (
    SELECT date, label,
        (abs(close / nullif(lag(close, 21) OVER w, 0) - 1) > 0.01)::INT AS prediction
    FROM series {_SERIES_WINDOW} QUALIFY label + prediction IS NOT NULL)"""

BASELINE_CONFUSION_MATRIX = f"""
WITH {_BASELINE_CTE}
SELECT year(date)::INT AS year, actual AS label, predicted AS prediction,
    count(*) FILTER (label = actual AND prediction = predicted) AS n
FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM baseline)
GROUP BY 1, actual, predicted"""

BASELINE_CLASSIFICATION_REPORT = f"""
WITH {_BASELINE_CTE},
classes AS (
    SELECT ['Hold', 'Action'][class + 1] AS entry,
        coalesce(avg((label = class)::INT) FILTER (prediction = class), 0) AS precision,
        coalesce(avg((prediction = class)::INT) FILTER (label = class), 0) AS recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
        count(*) FILTER (label = class) AS support
    FROM (SELECT *, unnest([0, 1]) AS class FROM baseline) GROUP BY class)
SELECT *, (SELECT avg((label = prediction)::INT) FROM baseline) AS accuracy,
    (SELECT avg(recall) FROM classes WHERE support > 0) AS balanced_accuracy
FROM (
    FROM classes
    UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
    FROM classes
    UNION ALL SELECT 'weighted avg', weighted_avg(precision, support),
        weighted_avg(recall, support), weighted_avg(f1, support), sum(support)::BIGINT
    FROM classes)"""

ACTION_RATE_BY_SECTOR = f"""
WITH {BARS_CTE}, {RATINGS_CTE}
SELECT coalesce(sector, 'unknown') AS sector, date_trunc('month', date)::DATE AS month,
    count(*) AS n, count(DISTINCT symbol) AS n_symbols, sum(label)::BIGINT AS n_action,
    n_action / n AS action_rate, avg(total_esg) AS mean_total_esg
FROM labelled LEFT JOIN ratings ON symbol = rated GROUP BY 1, 2"""
