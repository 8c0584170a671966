"""Command-line interface. All jobs share one input folder and one output folder."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence
from dataclasses import fields
from datetime import datetime
from functools import partial
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from tickerloom.models.linear import Descent
from tickerloom.models.search import draw_candidates
from tickerloom.models.settings import ForestSettings
from tickerloom.operators.cleaning import Z_LIMIT
from tickerloom.operators.labels import LabelRule
from tickerloom.operators.metrics import classification_report
from tickerloom.operators.splits import DEFAULT_CUTOFF, Holdout
from tickerloom.plans import (
    backtests,
    cleaning,
    daily,
    end_to_end,
    features,
    history,
    ingest,
    linear,
    plain_csv,
    profiling,
    refresh,
    serving,
    training,
)
from tickerloom.queries.features import feature_drift_report
from tickerloom.schemas import MARKET_SOURCES, TABLE_SCHEMAS
from tickerloom.session import build_session, create_local_df
from tickerloom.sources.catalog import load, load_market
from tickerloom.sources.table import Table
from tickerloom.streaming import prices as price_streams
from tickerloom.streaming import visitors
from tickerloom.streaming.runtime import read_stream

Settings = TypeVar("Settings")


def import_csv(spark: SparkSession, args: Namespace) -> None:
    """Create a source table in the input folder from raw CSV files."""
    ingest.import_files(spark, args.path, args.source, args.input)


def ingest_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest one dataset from the csv_lines table, quarantining malformed records."""
    lines_df = load(spark, args.input, "csv_lines")
    records_df = ingest.ingest_lines(lines_df, args.dataset, f"{args.output}/ingested")
    return records_df.groupBy("status").count()


def clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Impute missing values, drop outliers and standardise the three source tables."""
    return cleaning.clean_sources(
        spark, args.input, _cleaned_path(args), args.z_limit, args.format
    )


def clean_csv(spark: SparkSession, args: Namespace) -> None:
    """Clean an input folder of raw CSV files into three plain CSV tables."""
    plain_csv.clean_raw_folder(spark, args.input, f"{args.output}/csv", args.z_limit)


def export_cleaned(spark: SparkSession, args: Namespace) -> None:
    """Export the three cleaned tables as plain CSV for external tools."""
    plain_csv.write_cleaned_files(
        cleaning.read_cleaned(spark, _cleaned_path(args)), f"{args.output}/csv"
    )


def daily_bars(spark: SparkSession, args: Namespace) -> None:
    """Write one bar per symbol and trading day."""
    daily.build_daily_bars(
        load(spark, args.input, "prices"), f"{args.output}/daily_bars"
    )


def profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write histograms and box-plot statistics alongside the cleaned tables."""
    profiling.write_histograms(spark, _cleaned_path(args))
    return profiling.write_box_stats(spark, _cleaned_path(args))


def build_features(spark: SparkSession, args: Namespace) -> None:
    """Build the serving feature table from the cleaned tables."""
    features.build_feature_table(
        _load_cleaned_tables(spark, args), f"{args.output}/features"
    )


def train_forest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train, evaluate and save the random forest, with optional hyperparameter search."""
    output_dir = f"{args.output}/forest"
    settings = _build_settings(ForestSettings, args)
    examples_df = _build_training_set(spark, args)
    holdout = _build_settings(Holdout, args)
    if args.search:
        candidates = draw_candidates(settings, args.search)
        training.tune_forest(
            examples_df, output_dir, candidates, holdout, args.max_fold_rows
        )
    else:
        training.train_forest(
            examples_df, output_dir, settings, holdout, score_train_rows=False
        )
    return Table(spark, f"{output_dir}/report").read()


def train_linear(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the six-feature linear model with mini-batch gradient descent and evaluate it."""
    output_dir = f"{args.output}/linear"
    sgd_settings = _build_settings(Descent, args)
    decision_threshold = (
        _build_settings(LabelRule, args).threshold if args.cut is None else args.cut
    )
    linear.train_linear(
        _build_training_set(spark, args),
        output_dir,
        sgd_settings,
        _build_settings(Holdout, args),
        decision_threshold,
    )
    return Table(spark, f"{output_dir}/report").read()


def train_logistic(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and evaluate a logistic regression model that predicts the next row's price move."""
    output_dir = f"{args.output}/logistic"
    examples_df = features.build_logistic_set(_load_cleaned_tables(spark, args))
    training.train_logistic(examples_df, output_dir, _build_settings(Holdout, args))
    return Table(spark, f"{output_dir}/report").read()


def recommend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score the given tickers (default: the ticker_requests table) with the saved random forest."""
    if args.tickers:
        request_rows = [
            (request_id, None, ticker) for request_id, ticker in enumerate(args.tickers)
        ]
        requests_df = create_local_df(
            spark, request_rows, TABLE_SCHEMAS["ticker_requests"]
        )
    else:
        requests_df = load(spark, args.input, "ticker_requests")
    paths = (
        f"{args.output}/{name}" for name in ("features", "forest/model", "answers")
    )
    return serving.answer_requests(requests_df, *paths)


def run_all(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean, build features, train and recommend for every symbol, reusing completed stages."""
    settings = (
        _build_settings(cls, args) for cls in (LabelRule, ForestSettings, Holdout)
    )
    return end_to_end.run_all(spark, args.input, args.output, args.z_limit, *settings)


def refresh_recommendations(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply the price_updates table to the run-all output and report changed recommendations."""
    recommendations = refresh.LiveRecommendations(spark, args.output)
    recommendations.apply(load(spark, args.input, "price_updates"))
    return (
        recommendations.read()
        .filter("changed")
        .select("symbol", "date", "previous", "recommendation")
    )


def drift(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report monthly drift for each feature since the cutoff date."""
    report_df = feature_drift_report(spark, args.input, args.cut_date)
    return (
        Table(spark, f"{args.output}/drift")
        .replace(report_df)
        .read()
        .sort("psi", ascending=False)
    )


def backtest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a walk-forward backtest, scoring each year with a forest trained on prior years only."""
    output_dir = f"{args.output}/backtest"
    settings = _build_settings(ForestSettings, args)
    return classification_report(
        backtests.walk_forward(
            _build_point_in_time_examples(spark, args), output_dir, settings
        )
    )


def compare_models(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate the three model types on the same out-of-time holdout and save the best."""
    output_dir = f"{args.output}/comparison"
    settings = _build_settings(ForestSettings, args)
    return backtests.compare_models(
        _build_point_in_time_examples(spark, args), output_dir, args.cut_date, settings
    )


def merge_updates(spark: SparkSession, args: Namespace) -> None:
    """Merge the price_updates table into the stored price history."""
    price_history = history.PriceHistory(spark, f"{args.output}/history")
    price_history.initialize(load(spark, args.input, "prices"))
    price_history.merge(load(spark, args.input, "price_updates"))


def refresh_indicators(spark: SparkSession, args: Namespace) -> None:
    """Refresh the stored indicator table from the price_updates table."""
    prices_df, updates_df = (
        load(spark, args.input, name) for name in ("prices", "price_updates")
    )
    history.refresh_indicators(prices_df, updates_df, f"{args.output}/indicators")


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on all available data, or at the --every interval until stopped."""
    load_table = partial(load, spark, args.input)
    load_stream = partial(read_stream, spark, args.input)
    read_features = Table(spark, f"{args.output}/features").read
    job, load_inputs = {
        "latest-bars": (
            price_streams.track_latest_bars,
            lambda: [load_stream("price_updates")],
        ),
        "indicators": (price_streams.track_indicators, lambda: [load_stream("prices")]),
        "labels": (
            price_streams.track_labels,
            lambda: [load_stream("price_updates"), load_table("prices")],
        ),
        "answers": (
            visitors.answer_stream,
            lambda: [
                load_stream("ticker_requests"),
                read_features(),
                load_table("linear_models"),
            ],
        ),
        "counts": (
            visitors.count_requests,
            lambda: [load_stream("ticker_requests"), load_table("prices")],
        ),
        "forms": (visitors.route_forms, lambda: [load_stream("feature_forms")]),
    }[args.name]
    job(
        *load_inputs(), f"{args.output}/streams/{args.name}", every=args.every
    ).awaitTermination()


# Omitted options fall back to the defaults of their settings class.
_Z_LIMIT_OPTIONS = {"--z-limit": {"type": float, "default": Z_LIMIT}}
_LABEL_OPTIONS = {"--horizon": {"type": int}, "--threshold": {"type": float}}
_HOLDOUT_OPTIONS = {"--test-share": {"type": float}, "--seed": {"type": int}}
_FOREST_OPTIONS = {
    "--n-trees": {"type": int},
    "--max-depth": {"type": int},
    "--min-leaf": {"type": int},
    "--max-features": {"help": "sqrt, log2 or a number"},
    "--balanced": {"action": "store_true"},
    "--max-train-rows": {"type": int, "help": "most rows to fit on; 0 for all"},
    "--trees-per-grove": {"type": int},
    "--max-bins": {"type": int},
    "--seed": {"type": int},
}
_CLEANED_CSV_OPTIONS = {
    "--cleaned-csv": {
        "metavar": "FOLDER",
        "help": "start from plain cleaned CSV tables",
    }
}
_SEARCH_OPTIONS = {
    "--search": {"type": int, "metavar": "N", "help": "try so many settings first"},
    "--max-fold-rows": {
        "type": int,
        "default": training.MAX_FOLD_ROWS,
        "help": "0 for all",
    },
}
_CUT_DATE_OPTIONS = {
    "--cut-date": {"type": datetime.fromisoformat, "default": DEFAULT_CUTOFF}
}
_GRADIENT_DESCENT_OPTIONS = {
    "--max-draws": {"type": int},
    "--rate": {"type": float},
    "--steps": {"type": int},
    "--batch-size": {"type": int},
    "--class-weights": {"type": float, "nargs": 2, "metavar": ("HOLD", "ACTION")},
    "--cut": {
        "type": float,
        "help": "score beyond which to predict Action; default: threshold",
    },
}
_STREAMS = ("latest-bars", "indicators", "labels", "answers", "counts", "forms")

_COMMANDS: dict[Any, dict[str, dict[str, Any]]] = {
    import_csv: {"source": {"choices": MARKET_SOURCES}, "path": {}},
    ingest_lines: {"dataset": {"choices": list(ingest.DATASETS)}},
    clean: _Z_LIMIT_OPTIONS
    | {"--format": {"choices": ("csv", "parquet"), "default": "csv"}},
    clean_csv: _Z_LIMIT_OPTIONS,
    export_cleaned: {},
    daily_bars: {},
    profile: {},
    build_features: _CLEANED_CSV_OPTIONS,
    train_forest: _CLEANED_CSV_OPTIONS
    | _LABEL_OPTIONS
    | _HOLDOUT_OPTIONS
    | _FOREST_OPTIONS
    | _SEARCH_OPTIONS,
    train_linear: _CLEANED_CSV_OPTIONS
    | _LABEL_OPTIONS
    | _HOLDOUT_OPTIONS
    | _GRADIENT_DESCENT_OPTIONS,
    train_logistic: _CLEANED_CSV_OPTIONS | _HOLDOUT_OPTIONS,
    recommend: {"tickers": {"nargs": "*"}},
    run_all: _Z_LIMIT_OPTIONS | _LABEL_OPTIONS | _HOLDOUT_OPTIONS | _FOREST_OPTIONS,
    backtest: _LABEL_OPTIONS | _FOREST_OPTIONS,
    compare_models: _LABEL_OPTIONS | _FOREST_OPTIONS | _CUT_DATE_OPTIONS,
    refresh_recommendations: {},
    drift: _CUT_DATE_OPTIONS,
    merge_updates: {},
    refresh_indicators: {},
    stream: {"name": {"choices": _STREAMS}, "--every": {"metavar": "INTERVAL"}},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show the first rows of its summary, if it returns one."""
    parser = argparse.ArgumentParser(prog="tickerloom", description=__doc__)
    parser.add_argument("--input", default="data", help="folder of source tables")
    parser.add_argument(
        "--output", default="output", help="folder for everything written"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__
        )
        subparser.set_defaults(job=job)
        for flag, kwargs in options.items():
            subparser.add_argument(flag, **kwargs)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tickerloom").setLevel(logging.INFO)
    summary_df = args.job(
        SparkSession.getActiveSession() or build_session(args.master), args
    )
    if summary_df is not None:
        summary_df.show(40, truncate=False)


def _build_settings(settings_cls: type[Settings], args: Namespace) -> Settings:
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(settings_cls)
    }
    return settings_cls(
        **{name: value for name, value in overrides.items() if value is not None}
    )


def _cleaned_path(args: Namespace) -> str:
    return f"{args.output}/cleaned"


def _load_cleaned_tables(spark: SparkSession, args: Namespace) -> cleaning.MarketTables:
    if args.cleaned_csv:
        return plain_csv.read_cleaned_files(spark, args.cleaned_csv)
    return cleaning.read_cleaned(spark, _cleaned_path(args))


def _build_training_set(spark: SparkSession, args: Namespace) -> DataFrame:
    return features.build_training_set(
        _load_cleaned_tables(spark, args), _build_settings(LabelRule, args)
    )


def _build_point_in_time_examples(spark: SparkSession, args: Namespace) -> DataFrame:
    market = load_market(spark, args.input)
    return features.build_point_in_time_examples(
        market, _build_settings(LabelRule, args)
    )
