"""Streaming jobs over visitor input: ticker requests and feature forms."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tickerloom.functions.dates import calendar_day, hour_start
from tickerloom.functions.text import normalize_ticker
from tickerloom.operators.forms import unpack_features, validate_fields
from tickerloom.plans.features import latest_features
from tickerloom.plans.linear import (
    DEFAULT_SCORE_THRESHOLD,
    get_latest_model,
    with_scores,
)
from tickerloom.plans.requests import get_known_symbols, with_status
from tickerloom.plans.serving import failed_forms
from tickerloom.schemas import FEATURES
from tickerloom.session import run_concurrently
from tickerloom.sources.scratch import materialize, materialized
from tickerloom.sources.table import BatchMarker, Table
from tickerloom.streaming.runtime import deduplicate_stream, start


def answer_stream(
    requests: DataFrame,
    features: DataFrame,
    models: DataFrame,
    output_dir: str,
    cut: float = DEFAULT_SCORE_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Append one row per request to ``answers``, using the features and model as of startup."""
    scored_df = with_scores(latest_features(features), get_latest_model(models), cut)
    symbol_scores_df = materialize(
        scored_df.select("symbol", "date", "score", "recommendation")
    )
    table = Table(requests.sparkSession, f"{output_dir}/answers")

    def process_batch(batch_df: DataFrame, batch: BatchMarker) -> None:
        answers_df = with_status(batch_df, symbol_scores_df)
        columns = ("request_id", "symbol", "status", "date", "score", "recommendation")
        table.append(answers_df.select(*columns), batch)

    return start(_deduplicate_requests(requests), process_batch, output_dir, every)


def count_requests(
    requests: DataFrame, prices: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``hourly_counts``: request and distinct symbol counts per hour and status.

    Distinct counts are not additive, so the job also records the symbols seen in each hour in
    ``hourly_symbols``, and counts a symbol only the first time it appears in that hour.
    """
    known_symbols_df = get_known_symbols(prices)
    seen_table, counts_table = (
        Table(prices.sparkSession, f"{output_dir}/{name}", bucket_by="date(hour_start)")
        for name in ("hourly_symbols", "hourly_counts")
    )
    dedup_keys = ["hour_start", "symbol"]
    group_keys = ["hour_start", "status"]

    def process_batch(batch_df: DataFrame, batch: BatchMarker) -> None:
        symbol_counts_df = batch_df.groupBy(
            hour_start("requested_at").alias("hour_start"), "symbol"
        ).count()
        with materialized(
            with_status(symbol_counts_df, known_symbols_df)
        ) as classified_df:
            new_symbols_df = classified_df.filter("symbol IS NOT NULL")
            if seen_table.exists():
                new_symbols_df = new_symbols_df.join(
                    seen_table.read(touched_by=classified_df), dedup_keys, "left_anti"
                )
            increments_df = classified_df.selectExpr(
                *group_keys, "count AS n_requests", "0 AS n_symbols"
            ).unionByName(
                new_symbols_df.selectExpr(
                    *group_keys, "0 AS n_requests", "1 AS n_symbols"
                )
            )
            # Commit the counts first, or a replay could treat this batch's symbols as already seen.
            counts_table.upsert(
                _sum_by_key(
                    counts_table.with_stored_rows(increments_df, group_keys), group_keys
                ),
                group_keys,
                batch,
            )
            seen_table.append(new_symbols_df.select(*dedup_keys), batch)

    return start(_deduplicate_requests(requests), process_batch, output_dir, every)


def route_forms(
    forms: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append forms to ``valid_forms`` or ``failed_forms``, and count both in ``daily_counts``."""
    spark = forms.sparkSession
    valid_table, failed_table, counts_table = (
        Table(spark, f"{output_dir}/{name}")
        for name in ("valid_forms", "failed_forms", "daily_counts")
    )
    group_keys = ["submit_day", "status", "bad_field"]

    def process_batch(batch_df: DataFrame, batch: BatchMarker) -> None:
        dated_df = batch_df.withColumn("submit_day", calendar_day("submitted_at"))
        increments_df = dated_df.fillna({"bad_field": "none"}).select(
            *group_keys, lit(1).alias("n_forms")
        )
        totals_df = _sum_by_key(
            counts_table.with_stored_rows(increments_df, group_keys), group_keys
        )
        run_concurrently(
            spark,
            [
                partial(valid_table.append, unpack_features(batch_df, FEATURES), batch),
                partial(failed_table.append, failed_forms(batch_df), batch),
                partial(counts_table.upsert, totals_df, group_keys, batch),
            ],
        )

    validated_df = validate_fields(deduplicate_stream(forms, "form_id"), FEATURES)
    return start(validated_df, process_batch, output_dir, every)


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    symbol = normalize_ticker("ticker").alias("symbol")
    return deduplicate_stream(
        requests.select("request_id", "requested_at", symbol), "request_id"
    )


def _sum_by_key(df: DataFrame, key: list[str]) -> DataFrame:
    return df.groupBy(key).agg(*(F.sum(c).alias(c) for c in df.columns if c not in key))
