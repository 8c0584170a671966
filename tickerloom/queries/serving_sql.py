"""DuckDB reference SQL for the request and form queries."""

from tickerloom.queries.inputs_sql import (
    CLEANED_CTE,
    FEATURES_NOT_NULL,
    FEATURE_LIST,
    FEATURE_SELECT_LIST,
    FORMS_CTE,
    LINEAR_SCORE,
    MERGED_CTE,
    REQUESTS_CTE,
    STRIP,
    format_each,
    indicators_cte,
)
from tickerloom.schemas import OHLCV_COLUMNS

LATEST_MODEL = "(FROM linear_models ORDER BY model_id DESC LIMIT 1)"
RECOMMENDATION = (
    "['Hold', 'Action (Buy/Sell)'][(abs(score) > 0.01)::INT + 1] AS recommendation"
)

REQUEST_STATUS = f"WITH {REQUESTS_CTE} SELECT request_id, symbol, status FROM classed"
VALIDATE_FEATURE_FORMS = (
    f"WITH {FORMS_CTE} SELECT form_id, status, bad_field, features FROM forms"
)

REQUESTED_TICKER_HISTORY = f"""
WITH {MERGED_CTE}, {REQUESTS_CTE}
SELECT {FEATURE_SELECT_LIST} FROM features
WHERE symbol = (
    SELECT symbol FROM requests WHERE symbol IN (SELECT symbol FROM features)
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""

SCORE_LINEAR_MODEL = f"""
WITH {MERGED_CTE}
SELECT price_id, report_id, rating_id, symbol, date, {LINEAR_SCORE} AS score,
    (abs(score) > 0.01)::INT AS prediction, {RECOMMENDATION}
FROM features, {LATEST_MODEL}"""

REQUEST_REPLAY_ASOF = f"""
WITH {REQUESTS_CTE},
quotes AS (
    SELECT upper(symbol) AS quoted, date, max(price_id) AS price_id,
        arg_max(close, price_id) AS close
    FROM prices WHERE isfinite(close) GROUP BY 1, 2)
SELECT request_id, symbol, price_id, date, close,
    (requested_at::DATE - date::DATE)::INT AS age_days
FROM requests ASOF LEFT JOIN quotes ON symbol = quoted AND requested_at >= date"""

_MEDIAN_IMPUTED = "coalesce(CASE WHEN isfinite({0}) THEN {0} END, (SELECT median({0}) FROM prices_raw))"
_Z_SCORE = (
    "(SELECT (u.{{0}} - favg({{0}})) / nullif(stddev_pop({{0}}), 0) FROM prices_{0})"
)

# Expected features for the refreshed recommendations, computed by a full rebuild from all prices.
REFRESHED_FEATURES = f"""
WITH {CLEANED_CTE},
valid AS (
    SELECT update_id, symbol, date, {format_each(_MEDIAN_IMPUTED + " AS {0}", OHLCV_COLUMNS)}
    FROM price_updates WHERE symbol IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY update_id DESC) = 1),
patched AS (
    FROM prices_clean ANTI JOIN valid USING (symbol, date)
    UNION ALL BY NAME
    SELECT update_id, symbol, date, {format_each(_Z_SCORE.format("kept") + " AS {0}", OHLCV_COLUMNS)}
    FROM valid u
    WHERE {format_each(f"coalesce(abs({_Z_SCORE.format('filled')}) < 3.5, true)", OHLCV_COLUMNS, " AND ")}),
merged AS (
    SELECT p.*, f.*, e.* EXCLUDE (symbol) FROM patched p
    JOIN fundamentals_clean f ON p.symbol = {STRIP.format("f.ticker_symbol")}
    JOIN esg_ratings_clean e ON p.symbol = {STRIP.format("e.symbol")}),
{indicators_cte("series", "merged", "date, price_id, period_ending, report_id, rating_id")}
SELECT upper(symbol) AS symbol, date, update_id, {FEATURE_LIST}
FROM series WHERE date IS NOT NULL AND {FEATURES_NOT_NULL}
QUALIFY row_number() OVER (PARTITION BY upper(symbol) ORDER BY date DESC, update_id DESC,
    price_id DESC, period_ending DESC NULLS FIRST, report_id DESC, rating_id DESC) = 1"""
