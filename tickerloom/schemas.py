"""Source table schemas and model feature sets."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

OHLCV_COLUMNS = ("open", "close", "low", "high", "volume")

# The 22 company report measures retained after cleaning.
REPORT_MEASURES = (
    "eps",
    "estimated_shares_outstanding",
    "net_income",
    "total_revenue",
    "total_assets",
    "total_liabilities",
    "current_ratio",
    "quick_ratio",
    "operating_margin",
    "gross_margin",
    "research_and_development",
    "cash_and_cash_equivalents",
    "capital_expenditures",
    "common_stocks",
    "retained_earnings",
    "treasury_stock",
    "total_equity",
    "short_term_investments",
    "long_term_debt",
    "interest_expense",
    "net_cash_flow",
    "net_cash_flow_operating",
)

RISK_FEATURES = ("total_esg", "env_risk", "social_risk", "gov_risk")
RISK_SCORES = (*RISK_FEATURES, "controversy_score")
REPORT_FEATURES = ("eps", "total_revenue", "net_income")
INDICATORS = ("ret_1d", "ret_2d", "momentum_5d", "ma_5d", "vol_5d", "accel", "rsi_14")

# Feature columns, in the order each model expects them.
FEATURES = ("close", "volume", *INDICATORS, *REPORT_FEATURES, *RISK_FEATURES)
LINEAR_FEATURES = (
    "ret_1d",
    "momentum_5d",
    "ma_5d",
    "rsi_14",
    "net_income",
    "total_esg",
)
LOGISTIC_INDICATORS = ("ret_1", "ret_3", "ma5", "std5")
LOGISTIC_FEATURES = (
    "open",
    "low",
    "high",
    "volume",
    *REPORT_MEASURES,
    *RISK_FEATURES,
    *LOGISTIC_INDICATORS,
)

LINEAR_WEIGHTS = tuple(f"w_{feature}" for feature in LINEAR_FEATURES)

# Composite key of a merged row, which joins one price to one report and one rating.
MERGED_IDS = ("price_id", "report_id", "rating_id")

# Raw file headers that are not simply the column name spelled with spaces or hyphens.
SOURCE_HEADERS = {
    "eps": "Earnings Per Share",
    "total_esg": "Total ESG Risk score",
    "env_risk": "Environment Risk Score",
    "social_risk": "Social Risk Score",
    "gov_risk": "Governance Risk Score",
}

# Report headers that are not the column name in title case.
_REPORT_HEADER_OVERRIDES = {
    "research_and_development": "Research and Development",
    "cash_and_cash_equivalents": "Cash and Cash Equivalents",
    "short_term_investments": "Short-Term Investments",
    "long_term_debt": "Long-Term Debt",
    "net_cash_flow_operating": "Net Cash Flow-Operating",
}


def source_header(table: str, column: str) -> str:
    """Return the header used for a column in the table's raw files."""
    if table == "prices":
        return column
    return (SOURCE_HEADERS | _REPORT_HEADER_OVERRIDES).get(column) or column.replace(
        "_", " "
    ).title()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _double_fields(names: Iterable[str]) -> dict[str, DataType]:
    return dict.fromkeys(names, DoubleType())


_BAR_FIELDS = {
    "symbol": StringType(),
    "date": TimestampNTZType(),
    **_double_fields(OHLCV_COLUMNS),
}

# Required columns for each source table. The first column is the row ID.
TABLE_SCHEMAS = {
    "prices": _build_schema(price_id=LongType(), **_BAR_FIELDS),
    "price_updates": _build_schema(
        update_id=LongType(), sent_at=TimestampNTZType(), **_BAR_FIELDS
    ),
    "fundamentals": _build_schema(
        report_id=LongType(),
        ticker_symbol=StringType(),
        period_ending=DateType(),
        **_double_fields(REPORT_MEASURES),
    ),
    "esg_ratings": _build_schema(
        rating_id=LongType(),
        symbol=StringType(),
        sector=StringType(),
        industry=StringType(),
        **_double_fields(RISK_SCORES),
    ),
    "csv_lines": _build_schema(
        line_id=LongType(),
        dataset=StringType(),
        file_name=StringType(),
        line=StringType(),
    ),
    "ticker_requests": _build_schema(
        request_id=LongType(), requested_at=TimestampNTZType(), ticker=StringType()
    ),
    "feature_forms": _build_schema(
        form_id=LongType(),
        submitted_at=TimestampNTZType(),
        **dict.fromkeys(FEATURES, StringType()),
    ),
    "linear_models": _build_schema(
        model_id=LongType(), **_double_fields(LINEAR_WEIGHTS)
    ),
}

MARKET_SOURCES = ("prices", "fundamentals", "esg_ratings")
