"""DuckDB reference SQL for the final results of the streaming queries."""

from tickerloom.queries.inputs_sql import (
    BARS_CTE,
    FINITE,
    FORMS_CTE,
    LINEAR_SCORE,
    MERGED_CTE,
    REQUESTS_CTE,
    UPSERTED_CTE,
    format_each,
    indicators_cte,
)
from tickerloom.queries.serving_sql import LATEST_MODEL, RECOMMENDATION
from tickerloom.schemas import OHLCV_COLUMNS, INDICATORS

STREAM_INDICATORS = f"""
WITH {BARS_CTE} SELECT price_id, symbol, date, close, {", ".join(INDICATORS)} FROM series"""

STREAM_MATURED_LABELS = f"""
WITH {UPSERTED_CTE}, {indicators_cte("series", "upserted", "date")}
SELECT symbol, date, label_date, forward_return, label FROM series
QUALIFY label IS NOT NULL
    AND coalesce(update_id, lead(update_id, 21) OVER (PARTITION BY symbol ORDER BY date)) NOTNULL"""

STREAM_LATEST_PRICES = f"""
SELECT symbol, update_id, date, {format_each(FINITE, OHLCV_COLUMNS)},
    count(DISTINCT update_id) OVER (PARTITION BY symbol) AS n_updates
FROM price_updates WHERE symbol IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC, update_id DESC) = 1"""

STREAM_RECOMMENDATIONS = f"""
WITH {MERGED_CTE}, {REQUESTS_CTE}
SELECT request_id, symbol,
    CASE WHEN symbol IS NULL THEN 'blank' WHEN date IS NULL THEN 'unknown' ELSE 'known' END
    AS status,
    date, {LINEAR_SCORE} AS score, {RECOMMENDATION}
FROM requests LEFT JOIN latest USING (symbol) LEFT JOIN {LATEST_MODEL} ON true"""

STREAM_REQUEST_COUNTS = f"""
WITH {REQUESTS_CTE}
SELECT date_trunc('hour', requested_at) AS hour_start, status, count(*) AS n_requests,
    count(DISTINCT symbol) AS n_symbols
FROM classed GROUP BY ALL"""

STREAM_FORM_ERRORS = f"""
WITH {FORMS_CTE}
SELECT submitted_at::DATE AS submit_day, status, coalesce(bad_field, 'none') AS bad_field,
    count(*) AS n_forms
FROM forms GROUP BY ALL"""
