"""DuckDB reference SQL for the export and update queries."""

from tickerloom.queries.inputs_sql import (
    FINITE,
    UPSERTED_CTE,
    format_each,
    indicators_cte,
)
from tickerloom.schemas import OHLCV_COLUMNS, INDICATORS

SORTED_PRICE_EXPORT = f"""
SELECT row_number() OVER (ORDER BY symbol, date, price_id) - 1 AS position,
    price_id, symbol, date, {format_each(FINITE, OHLCV_COLUMNS)}
FROM prices"""

PRICES_UPSERT = f"WITH {UPSERTED_CTE} SELECT * FROM upserted"

INDICATORS_INCREMENTAL_REFRESH = f"""
WITH {UPSERTED_CTE}, {indicators_cte("series", "upserted", "date")}
SELECT symbol, date, close, {", ".join(INDICATORS)} FROM series"""
