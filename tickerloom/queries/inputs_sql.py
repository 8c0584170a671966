"""CTEs and SQL fragments shared by the DuckDB reference queries."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from tickerloom.schemas import (
    OHLCV_COLUMNS,
    FEATURES,
    LINEAR_FEATURES,
    REPORT_FEATURES,
    REPORT_MEASURES,
    RISK_FEATURES,
    RISK_SCORES,
)

FINITE = "CASE WHEN isfinite({0}) THEN {0} END AS {0}"
STRIP = r"regexp_replace({0}, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')"
DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
CUTOFF = "TIMESTAMP '2020-01-01'"


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Format ``template`` with each name and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def smoothing_cte(name: str, source: str, *columns: str) -> str:
    """Build the CTE ``name`` with an exponentially weighted running sum of each column.

    Weights decay by a factor of 13/14 per row, ordered by ``place``. The closed form is summed
    in blocks of 4,000 rows to avoid floating-point overflow and underflow.
    """
    block_sum_template = """pow(13 / 14, place % 4000) * sum({0} / pow(13 / 14, place % 4000))
        OVER (PARTITION BY symbol, place // 4000 ORDER BY place) AS {0}"""
    carryover_template = """{0} + pow(13 / 14, place % 4000 + 1) * coalesce(last_value(
        CASE WHEN place % 4000 = 3999 THEN {0} END IGNORE NULLS) OVER earlier, 0) AS {0}"""
    return f"""
{name} AS (
    SELECT * REPLACE ({format_each(carryover_template, columns)})
    FROM (SELECT * REPLACE ({format_each(block_sum_template, columns)}) FROM {source})
    WINDOW earlier AS (
        PARTITION BY symbol ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""


def indicators_cte(name: str, source: str, order_by: str) -> str:
    """Build the CTE ``name``, adding all indicators and the 21-row forward label to ``source``."""
    window = f"w AS (PARTITION BY symbol ORDER BY {order_by})"
    return f"""
{name}_steps AS (
    SELECT *, row_number() OVER w - 1 AS place,
        last_value(close IGNORE NULLS) OVER w AS filled,
        close - lag(close) OVER w AS delta,
        greatest(delta, 0) AS gain, greatest(-delta, 0) AS loss,
        gain / 14 AS avg_gain, loss / 14 AS avg_loss
    FROM {source} WINDOW {window}),
{smoothing_cte(f"{name}_smoothed", f"{name}_steps", "avg_gain", "avg_loss")},
{name} AS (
    SELECT *,
        {format_each("filled / nullif(lag(filled, {0}) OVER w, 0) - 1 AS ret_{0}d", "123")},
        close / nullif(lag(close, 5) OVER w, 0) AS momentum_5d,
        CASE WHEN count(close) OVER five = 5 THEN avg(close) OVER five END AS ma_5d,
        CASE WHEN count(close) OVER five = 5 THEN stddev_samp(close) OVER five END AS vol_5d,
        delta - lag(delta) OVER w AS accel,
        100 - 100 / (1 + avg_gain / nullif(avg_loss, 0)) AS rsi_14,
        lead(date, 21) OVER w AS label_date,
        lead(close, 21) OVER w / nullif(close, 0) - 1 AS forward_return,
        (abs(forward_return) > 0.01)::INT AS label
    FROM {name}_smoothed
    WINDOW {window}, five AS (w ROWS 4 PRECEDING))"""


def cleaning_ctes(
    table: str,
    key_cols: Sequence[str],
    string_cols: Sequence[str],
    numeric_cols: Sequence[str],
) -> str:
    """Build one CTE per cleaning stage.

    The stages are ``<table>_raw`` (non-finite values set to null), ``_filled`` (imputed),
    ``_kept`` (outliers removed) and ``_clean`` (standardised).
    """
    impute_mode = f"""coalesce({{0}}, (SELECT {{0}} FROM {table} WHERE {{0}} IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)) AS {{0}}"""
    z_score = "({0} - favg({0}) OVER ()) / nullif(stddev_pop({0}) OVER (), 0)"
    return f"""
{table}_raw AS (SELECT {", ".join(key_cols)}, {format_each(FINITE, numeric_cols)} FROM {table}),
{table}_filled AS (
    SELECT * REPLACE (
        {format_each(impute_mode, string_cols)}, {format_each("coalesce({0}, median({0}) OVER ()) AS {0}", numeric_cols)})
    FROM {table}_raw),
{table}_kept AS (
    SELECT * FROM {table}_filled
    QUALIFY {format_each(f"coalesce(abs({z_score}) < 3.5, true)", numeric_cols, " AND ")}),
{table}_clean AS (
    SELECT * REPLACE ({format_each(f"coalesce({z_score}, {{0}} - {{0}}) AS {{0}}", numeric_cols)})
    FROM {table}_kept)"""


BARS_CTE = f"""
bars AS (
    SELECT price_id, symbol, date, {format_each(FINITE, ["close", "volume"])}
    FROM prices WHERE symbol IS NOT NULL AND date IS NOT NULL),
{indicators_cte("series", "bars", "date, price_id")},
labelled AS (SELECT * FROM series WHERE label IS NOT NULL)"""

CLEANED_CTE = ",".join(
    [
        cleaning_ctes(
            "prices", ["price_id", "symbol", "date"], ["symbol"], OHLCV_COLUMNS
        ),
        cleaning_ctes(
            "fundamentals",
            ["report_id", "ticker_symbol", "period_ending"],
            ["ticker_symbol"],
            REPORT_MEASURES,
        ),
        cleaning_ctes(
            "esg_ratings",
            ["rating_id", "symbol", "sector", "industry"],
            ["symbol", "sector", "industry"],
            RISK_SCORES,
        ),
    ]
)

FEATURE_LIST = ", ".join(FEATURES)
FEATURE_SELECT_LIST = f"price_id, report_id, rating_id, symbol, date, {FEATURE_LIST}"
FEATURES_NOT_NULL = format_each("{0} IS NOT NULL", FEATURES, " AND ")
LINEAR_SCORE = format_each("{0} * w_{0}", LINEAR_FEATURES, " + ")

MERGED_CTE = f"""{CLEANED_CTE},
merged AS (
    SELECT price_id, report_id, rating_id, p.* EXCLUDE (price_id),
        f.* EXCLUDE (report_id, ticker_symbol), e.* EXCLUDE (rating_id, symbol)
    FROM prices_clean p
    LEFT JOIN fundamentals_clean f ON p.symbol = {STRIP.format("f.ticker_symbol")}
    LEFT JOIN esg_ratings_clean e ON p.symbol = {STRIP.format("e.symbol")}),
{indicators_cte("merged_series", "merged", "date, price_id, period_ending, report_id, rating_id")},
features AS (SELECT * REPLACE (upper(symbol) AS symbol) FROM merged_series WHERE {FEATURES_NOT_NULL}),
examples AS (SELECT {FEATURE_SELECT_LIST}, label FROM features WHERE label IS NOT NULL),
latest AS (
    SELECT symbol, date, price_id, report_id, rating_id, {FEATURE_LIST}
    FROM features WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY
        date DESC, price_id DESC, period_ending DESC NULLS FIRST, report_id DESC, rating_id DESC
    ) = 1)"""

RATINGS_CTE = f"""
ratings AS (
    SELECT {STRIP.format("symbol")} AS rated, rating_id, sector, {format_each(FINITE, RISK_FEATURES)}
    FROM esg_ratings QUALIFY row_number() OVER (PARTITION BY rated ORDER BY rating_id DESC) = 1)"""

REPORTS_ASOF_CTE = f"""
reported AS (
    SELECT price_id, symbol, date, report_id, period_ending, {format_each(FINITE, REPORT_FEATURES)}
    FROM prices LEFT JOIN fundamentals
        ON symbol = {STRIP.format("ticker_symbol")} AND period_ending <= date::DATE
    QUALIFY row_number() OVER (
        PARTITION BY price_id ORDER BY period_ending DESC, report_id DESC) = 1)"""

POINT_IN_TIME_CTE = f"""{BARS_CTE}, {RATINGS_CTE}, {REPORTS_ASOF_CTE},
point_in_time AS (
    SELECT * REPLACE (upper(symbol) AS symbol)
    FROM (FROM series JOIN reported USING (price_id, symbol, date) JOIN ratings ON symbol = rated)
    WHERE {FEATURES_NOT_NULL})"""

REQUESTS_CTE = f"""
requests AS (
    SELECT DISTINCT request_id, requested_at, nullif(upper({STRIP.format("ticker")}), '') AS symbol
    FROM ticker_requests),
classed AS (
    SELECT *, CASE WHEN symbol IS NULL THEN 'blank'
        WHEN symbol IN (SELECT upper(symbol) FROM prices) THEN 'known' ELSE 'unknown' END AS status
    FROM requests)"""

FORMS_CTE = f"""
typed AS (
    SELECT DISTINCT form_id, submitted_at, [{format_each(STRIP, FEATURES)}] AS texts FROM feature_forms),
faults AS (
    SELECT *, list_position([
        coalesce(regexp_full_match(t, '{DECIMAL}') AND isfinite(try_cast(t AS DOUBLE)), false)
        FOR t IN texts], false) AS fault
    FROM typed),
forms AS (
    SELECT form_id, submitted_at,
        CASE WHEN fault IS NULL THEN 'ok' WHEN texts[fault] IS NULL THEN 'missing'
            ELSE 'invalid' END AS status,
        {list(FEATURES)}[fault] AS bad_field,
        CASE WHEN fault IS NULL THEN try_cast(texts AS DOUBLE[]) END AS features
    FROM faults)"""

UPSERTED_CTE = f"""
upserted AS (
    SELECT symbol, date, max(price_id) OVER bar AS price_id, update_id, {format_each(FINITE, OHLCV_COLUMNS)}
    FROM (FROM prices UNION ALL BY NAME FROM price_updates)
    WHERE symbol IS NOT NULL AND date IS NOT NULL
    WINDOW bar AS (PARTITION BY symbol, date)
    QUALIFY row_number() OVER (bar ORDER BY update_id DESC NULLS LAST, price_id DESC) = 1)"""
