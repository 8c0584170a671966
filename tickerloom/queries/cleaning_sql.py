"""DuckDB reference SQL for the cleaning and profiling queries."""

from tickerloom.queries.inputs_sql import (
    CLEANED_CTE,
    CUTOFF,
    FINITE,
    STRIP,
    format_each,
)
from tickerloom.schemas import OHLCV_COLUMNS, REPORT_MEASURES, RISK_SCORES

_NUMERIC_COLUMNS = {
    "prices": OHLCV_COLUMNS,
    "fundamentals": REPORT_MEASURES,
    "esg_ratings": RISK_SCORES,
}
_ALL_NUMERIC_COLUMNS = _NUMERIC_COLUMNS | {
    "fundamentals": (*REPORT_MEASURES, "goodwill", "inventory")
}
_FIRST_NUMERIC_COLUMNS = {
    source: columns[:1] for source, columns in _NUMERIC_COLUMNS.items()
}


def _unpivot_sql(
    columns_by_source: dict[str, tuple[str, ...]], stage_suffix: str
) -> str:
    """Build SQL that unpivots a cleaning stage's tables to ``(source, column_name, value)``."""
    return " UNION ALL ".join(
        f"""SELECT '{source}' AS source, unnest({list(columns)}) AS column_name,
            unnest([{", ".join(columns)}]) AS value FROM {source}{stage_suffix}"""
        for source, columns in columns_by_source.items()
    )


CLEAN_PRICES = f"WITH {CLEANED_CTE} SELECT * FROM prices_clean"
CLEAN_FUNDAMENTALS = f"WITH {CLEANED_CTE} SELECT * FROM fundamentals_clean"
CLEAN_ESG = f"WITH {CLEANED_CTE} SELECT * FROM esg_ratings_clean"

CLEAN_ALL_SOURCES = f"""
WITH {CLEANED_CTE}
SELECT * FROM (
    SELECT source, column_name, count(*) AS n_rows, count(*) - count(value) AS n_missing,
        median(value) AS fill_value
    FROM ({_unpivot_sql(_NUMERIC_COLUMNS, "_raw")}) GROUP BY ALL
) JOIN (
    SELECT source, column_name, count(*) AS n_kept, favg(value) AS scale_mean,
        stddev_pop(value) AS scale_sd
    FROM ({_unpivot_sql(_NUMERIC_COLUMNS, "_kept")}) GROUP BY ALL
) USING (source, column_name)"""

_HISTORY_MEDIAN = "coalesce({0}, (SELECT median({0}) FROM prices_raw)) AS {0}"
_HISTORY_SCALE = """coalesce(({0} - (SELECT favg({0}) FROM prices_kept))
    / (SELECT nullif(stddev_pop({0}), 0) FROM prices_kept), {0} - {0}) AS {0}"""
_HISTORY_OUTLIER = """coalesce(abs({0} - (SELECT favg({0}) FROM prices_filled))
    / (SELECT nullif(stddev_pop({0}), 0) FROM prices_filled) >= 3.5, false)"""

CLEAN_UPDATES_WITH_FITTED_STATS = f"""
WITH {CLEANED_CTE},
updates AS (
    SELECT * REPLACE ({format_each(_HISTORY_MEDIAN, OHLCV_COLUMNS)})
    FROM (SELECT DISTINCT update_id, symbol, date, {format_each(FINITE, OHLCV_COLUMNS)} FROM price_updates))
SELECT update_id, symbol, date, {format_each(_HISTORY_SCALE, OHLCV_COLUMNS)},
    {format_each(_HISTORY_OUTLIER, OHLCV_COLUMNS, " OR ")} AS is_outlier
FROM updates"""

PRICE_OUTLIER_AUDIT = f"""
WITH {CLEANED_CTE}
SELECT *, (value - favg(value) OVER w) / nullif(stddev_pop(value) OVER w, 0) AS z
FROM (
    SELECT price_id, p.symbol, p.date, unnest({list(OHLCV_COLUMNS)}) AS column_name,
        unnest([{format_each("f.{0}", OHLCV_COLUMNS)}]) AS value
    FROM prices_filled f JOIN prices p USING (price_id))
WINDOW w AS (PARTITION BY column_name)
QUALIFY abs(z) >= 3.5"""

_PRE_CUTOFF_MEDIAN = f"median({{0}}) FILTER (period_ending < {CUTOFF}) OVER ()"

IMPUTE_REPORT_MEDIANS = f"""
WITH {CLEANED_CTE}
SELECT * REPLACE ({format_each(f"coalesce({{0}}, {_PRE_CUTOFF_MEDIAN}) AS {{0}}", REPORT_MEASURES)}),
    {format_each(f"({{0}} IS NULL AND {_PRE_CUTOFF_MEDIAN} IS NOT NULL)::INT", REPORT_MEASURES, " + ")}
    AS n_filled
FROM fundamentals_raw"""

_PROFILED_CTE = f"profiled AS (FROM ({_unpivot_sql(_FIRST_NUMERIC_COLUMNS, '_clean')}) WHERE value IS NOT NULL)"

PROFILE_HISTOGRAMS = f"""
WITH {CLEANED_CTE}, {_PROFILED_CTE},
ranges AS (
    SELECT source, column_name,
        min(value) - (min(value) = max(value))::INT / 2 AS low,
        max(value) + (min(value) = max(value))::INT / 2 AS high
    FROM profiled GROUP BY ALL),
counts AS (
    SELECT source, least(floor(50 * (value - low) / (high - low) + 1e-9), 49)::INT AS bin,
        count(*) AS n
    FROM profiled JOIN ranges USING (source) GROUP BY ALL)
SELECT source, bin, column_name, low + (high - low) * bin / 50 AS lo,
    low + (high - low) * (bin + 1) / 50 AS hi, coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(50))::INT AS bin FROM ranges) LEFT JOIN counts USING (source, bin)"""

PROFILE_BOX_STATS = f"""
WITH {CLEANED_CTE}, {_PROFILED_CTE},
fenced AS (
    SELECT *, quantile_cont(value, 0.25) OVER w AS q1, median(value) OVER w AS median,
        quantile_cont(value, 0.75) OVER w AS q3,
        value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM profiled WINDOW w AS (PARTITION BY source))
SELECT source, column_name, count(*) AS n, q1, median, q3,
    least(q1, min(value) FILTER (inside)) AS whisker_low,
    greatest(q3, max(value) FILTER (inside)) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY source, column_name, q1, median, q3"""

SOURCE_COLUMN_PROFILE = f"""
SELECT source, column_name, count(value) AS n, count(*) - count(value) AS n_missing,
    min(value) AS min_value, quantile_cont(value, 0.25) AS q1, median(value) AS median,
    quantile_cont(value, 0.75) AS q3, max(value) AS max_value, favg(value) AS mean,
    stddev_pop(value) AS sd
FROM (SELECT source, column_name, {FINITE.format("value")} FROM ({_unpivot_sql(_ALL_NUMERIC_COLUMNS, "")}))
GROUP BY ALL"""

SYMBOL_COVERAGE = f"""
SELECT upper({STRIP.format("written")}) AS symbol,
    count(*) FILTER (source = 1) AS n_prices, count(*) FILTER (source = 2) AS n_reports,
    count(*) FILTER (source = 3) AS n_ratings, count(DISTINCT written) AS n_spellings,
    n_prices * greatest(n_reports, 1) * greatest(n_ratings, 1) AS merged_rows,
    n_prices * n_reports * n_ratings > 0 AS complete
FROM (
    SELECT symbol AS written, 1 AS source FROM prices
    UNION ALL SELECT ticker_symbol, 2 FROM fundamentals
    UNION ALL SELECT symbol, 3 FROM esg_ratings)
WHERE symbol != '' GROUP BY 1"""
