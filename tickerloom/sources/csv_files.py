"""CSV I/O: a lossless dialect for library output and a lenient reader for external files.

Spark cannot split a file across tasks in ``multiLine`` mode, so that mode is enabled only when a
field contains a line break.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, every, when
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from tickerloom.functions.numbers import is_decimal
from tickerloom.functions.sqltext import quoted
from tickerloom.operators.columns import (
    canonical_names,
    conform_to_schema,
    require_columns,
)
from tickerloom.session import FILE_ROWS, get_setting
from tickerloom.sources.filesystem import HadoopPath
from tickerloom.sources.text_files import has_open_quote

# Strings that represent a missing value in raw files.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null")

_RFC_4180_OPTIONS = {"header": True, "escape": '"'}
_LOSSLESS_OPTIONS = {
    **_RFC_4180_OPTIONS,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# An unquoted empty field is always read as null. Setting nullValue to Unicode noncharacters
# preserves quoted empty fields as empty strings.
_UNMATCHABLE_TOKEN = "\uffff\uffff"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of CSV files, with headers, that round-trips through :func:`read_csv`."""
    timestamp_cols = [
        field.name for field in df.schema if field.dataType == TimestampNTZType()
    ]
    output_df = df.withColumns(
        {name: col(quoted(name)).cast("string") for name in timestamp_cols}
    )
    max_rows_per_file = get_setting(df.sparkSession, FILE_ROWS)
    output_df.write.options(
        **_LOSSLESS_OPTIONS, maxRecordsPerFile=max_rows_per_file
    ).csv(path)


def publish_csv(df: DataFrame, folder: str, name: str) -> None:
    """Create or replace ``folder/name`` as a plain folder of CSV part files containing ``df``.

    Output is written to a staging folder and then renamed. Existing output is archived under
    ``_earlier``.
    """
    spark = df.sparkSession
    write_id = uuid.uuid4().hex
    write_csv(df, f"{folder}/_drafts/{write_id}")
    target = HadoopPath(spark, f"{folder}/{name}")
    if target.exists():
        target.move_to(f"{folder}/_earlier/{write_id}")
    HadoopPath(spark, f"{folder}/_drafts/{write_id}").move_to(f"{folder}/{name}")


def has_line_breaks(spark: SparkSession, path: str | list[str]) -> bool:
    """Check whether any file has a quoted field spanning multiple lines, without parsing the CSV."""
    return spark.read.text(path).filter(has_open_quote(col("value"))).count() > 0


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType,
    multiline: bool | None = None,
) -> DataFrame:
    """Read CSV files against a declared schema, failing on malformed records.

    Columns are matched by header regardless of order, case or surrounding whitespace. Extra columns
    are ignored. Pass ``multiline`` when known to skip the :func:`has_line_breaks` scan.
    """
    multiline = has_line_breaks(spark, path) if multiline is None else multiline
    csv_options = {**_LOSSLESS_OPTIONS, "multiLine": multiline}
    headers = spark.read.options(**csv_options).csv(path).columns
    names = canonical_names(headers)
    require_columns(names, schema.names, str(path))
    # Casting strings to timestamps is several times faster than the reader's pattern parser.
    data_types = {
        f.name: f.dataType for f in schema if f.dataType != TimestampNTZType()
    }
    read_schema = StructType(
        [
            StructField(header, data_types.get(name, StringType()))
            for header, name in zip(headers, names)
        ]
    )
    reader = spark.read.schema(read_schema).options(
        **csv_options,
        nullValue=_UNMATCHABLE_TOKEN,
        enforceSchema=False,
        mode="FAILFAST",
    )
    df = reader.csv(path).withColumnsRenamed(dict(zip(headers, names)))
    return conform_to_schema(df, schema, str(path), parse_text=True)


def read_raw_csv(
    spark: SparkSession, path: str, dates: Sequence[str] = ()
) -> DataFrame:
    """Read CSV files with an unknown schema, inferring each column's type from all its values.

    Headers are normalised and missing-value tokens become null. A column is cast to ``bigint``
    or ``double`` if all its values allow it, and otherwise remains a string. Columns in ``dates``
    are parsed as timestamps; an invalid date raises an error.
    """
    text_df = read_text_fields(spark, path)
    require_columns(text_df.columns, dates, path)
    inferred_types = text_df.agg(
        *(infer_narrowest_type(col(quoted(name))) for name in text_df.columns)
    ).first()
    data_types = dict(zip(text_df.columns, inferred_types)) | dict.fromkeys(
        dates, "timestamp_ntz"
    )
    return text_df.withColumns(
        {
            name: col(quoted(name)).cast(data_type)
            for name, data_type in data_types.items()
        }
    )


def read_text_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a header as strings, normalising names and nulling missing values."""
    reader = spark.read.options(
        **_RFC_4180_OPTIONS, multiLine=has_line_breaks(spark, path)
    )
    text_df = reader.csv(path, mode="FAILFAST")
    text_df = text_df.toDF(*canonical_names(text_df.columns))
    return text_df.withColumns(
        {name: null_if_missing(col(quoted(name))) for name in text_df.columns}
    )


def null_if_missing(column: Column) -> Column:
    """Replace values in ``MISSING_TOKENS`` with null."""
    return when(~column.isin(*MISSING_TOKENS), column)


def infer_narrowest_type(column: Column) -> Column:
    """Return an aggregate giving 'bigint' or 'double' if all non-null values fit, else 'string'."""
    is_integer = column.rlike(r"\A *[+-]?\d{1,18} *\z")
    has_non_numeric = ~every(is_decimal(column))
    return (
        when(has_non_numeric, "string")
        .when(every(is_integer), "bigint")
        .otherwise("double")
    )
