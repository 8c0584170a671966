"""Column name normalization, schema validation and column selection."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tickerloom.functions.numbers import replace_non_finite
from tickerloom.functions.sqltext import quoted
from tickerloom.schemas import (
    FEATURES,
    LOGISTIC_FEATURES,
    MARKET_SOURCES,
    SOURCE_HEADERS,
    TABLE_SCHEMAS,
)

_COMPATIBLE_TYPES = (NumericType, (DateType, TimestampType, TimestampNTZType))
# Column names reserved by the jobs that join, label and score prices.
_RESERVED_COLUMNS = frozenset().union(
    *(TABLE_SCHEMAS[name].names for name in MARKET_SOURCES),
    FEATURES,
    LOGISTIC_FEATURES,
    ("update_id", "is_outlier", "forward_return", "label_date", "label"),
    ("split", "p_action", "prediction"),
)


class SchemaError(ValueError):
    """Raised when a column is missing, is duplicated or has an incompatible type."""


def snake_case(header: str) -> str:
    """Convert a header to snake case, stripping any byte-order mark and surrounding whitespace."""
    return (
        header.removeprefix("\ufeff")
        .strip()
        .lower()
        .replace(" ", "_")
        .replace("-", "_")
    )


def canonical_names(headers: Iterable[str]) -> list[str]:
    """Map headers to canonical column names, raising ``SchemaError`` on duplicates."""
    aliases = {snake_case(header): name for name, header in SOURCE_HEADERS.items()}
    names = [aliases.get(name, name) for name in map(snake_case, headers)]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise SchemaError(f"several headers stand for: {', '.join(duplicates)}")
    return names


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename all columns to their canonical names."""
    names = canonical_names(df.columns)
    return df if names == df.columns else df.toDF(*names)


def require_columns(
    available: Collection[str], required: Iterable[str], table_name: str
) -> None:
    """Raise ``SchemaError`` if required columns are missing, listing them with the table name."""
    missing = [name for name in required if name not in available]
    if missing:
        raise SchemaError(f"{table_name} lacks the columns: {', '.join(missing)}")


def conform_to_schema(
    df: DataFrame, schema: StructType, table_name: str, parse_text: bool = False
) -> DataFrame:
    """Select the schema's columns in order, casting among numeric types and among date/time types.

    Strings are cast only if ``parse_text`` is set; any other mismatch raises ``SchemaError``.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    require_columns(source_types, schema.names, table_name)
    select_exprs = []
    for field in schema:
        name = quoted(field.name)
        source_type = source_types[field.name]
        actual = source_type.simpleString()
        expected = field.dataType.simpleString()
        if actual == expected:
            select_exprs.append(name)
        elif _are_types_compatible(source_type, field.dataType) or (
            parse_text and source_type == StringType()
        ):
            select_exprs.append(f"CAST({name} AS {expected}) AS {name}")
        else:
            raise SchemaError(
                f"{table_name}.{field.name} is {actual}, expected {expected}"
            )
    return df.selectExpr(*select_exprs)


def conform_source(df: DataFrame, table_name: str) -> DataFrame:
    """Conform a source table to its declared schema. The prices table also keeps extra columns.

    Extra columns are cast to double if numeric, and prefixed ``extra_`` if their name is reserved.
    """
    schema = StructType([*TABLE_SCHEMAS[table_name]])
    extra_fields = (
        [f for f in df.schema if f.name not in schema.names]
        if table_name == "prices"
        else []
    )
    for field in extra_fields:
        schema.add(
            field.name,
            "double" if isinstance(field.dataType, NumericType) else field.dataType,
        )
    conflicts = [
        f.name
        for f in extra_fields
        if f.name in _RESERVED_COLUMNS or f.name.startswith("_")
    ]
    return conform_to_schema(df, schema, table_name).withColumnsRenamed(
        {n: f"extra_{n}" for n in conflicts}
    )


def extra_price_columns(
    df: DataFrame, data_type: type[DataType] = DataType
) -> list[str]:
    """List the undeclared columns of a given type in prices or examples derived from them."""
    return columns_of_type(df, data_type, exclude=_RESERVED_COLUMNS)


def columns_of_type(
    df: DataFrame, data_type: type[DataType], exclude: Collection[str] = ()
) -> list[str]:
    """List the columns of a given type, such as ``NumericType`` or ``StringType``, in order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, data_type) and f.name not in exclude
    ]


def unpivot_numeric_columns(
    df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one ``(column, value)`` row per cell, where ``column`` indexes into ``names``.

    NaN and infinities become null. In long format, one aggregation handles any number of columns.
    """
    values_sql = ", ".join(f"double({quoted(name)})" for name in names)
    unpivoted_df = df.selectExpr(
        *map(quoted, keep),
        f"posexplode(CAST(array({values_sql}) AS array<double>)) AS (column, value)",
    )
    return unpivoted_df.withColumn("value", replace_non_finite("value"))


def _are_types_compatible(left: DataType, right: DataType) -> bool:
    return any(
        isinstance(left, family) and isinstance(right, family)
        for family in _COMPATIBLE_TYPES
    )
