"""Incremental refresh of stored recommendations from the price feed, without refitting."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, upper, when

from tickerloom.models.forest import Forest
from tickerloom.operators.joins import lookup_join
from tickerloom.operators.ordering import latest_rows
from tickerloom.plans.cleaning import clean_updates, read_cleaned
from tickerloom.plans.features import latest_features, build_merged_features
from tickerloom.plans.history import BAR_KEY, batch_of, winning_bars
from tickerloom.plans.serving import with_recommendations
from tickerloom.schemas import FEATURES
from tickerloom.session import run_concurrently
from tickerloom.sources.scratch import materialize, materialized
from tickerloom.sources.table import Table, ManifestLog

_RECOMMENDATION_COLUMNS = (
    "symbol",
    "date",
    "update_id",
    *FEATURES,
    "p_action",
    "recommendation",
)


class LiveRecommendations:
    """Incrementally refresh the recommendations that ``run_all`` wrote to ``folder``.

    Maintains two additional tables: ``updates``, the latest cleaned update for each bar, and
    ``answers``, each symbol's latest features and recommendation. Both are scoped to one version
    of the recommendations table, so they are reset when ``run_all`` writes a new version.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._initial = Table(spark, f"{folder}/recommendations")
        live_dir = f"{folder}/live-{ManifestLog(spark, self._initial.path).required()['version']}"
        self.updates = Table(spark, f"{live_dir}/updates", bucket_by="upper(symbol)")
        self.answers = Table(spark, f"{live_dir}/answers", bucket_by="symbol")

    def read(self) -> DataFrame:
        """Return the current recommendations.

        ``previous`` holds the recommendation from ``run_all``, and ``changed`` flags a difference.
        """
        current = (
            self.answers.read() if self.answers.exists() else self._first_answers()
        )
        previous = self._initial.read().selectExpr(
            "symbol", "recommendation AS previous"
        )
        recommendations = current.filter("p_action IS NOT NULL").join(
            previous, "symbol", "left"
        )
        return recommendations.withColumn(
            "changed", expr("recommendation IS DISTINCT FROM previous")
        )

    def apply(self, price_updates: DataFrame) -> None:
        """Upsert a batch of price updates and recompute recommendations for the affected symbols.

        This is idempotent, and batches may arrive out of order. Readers see the previous
        recommendations until all the new ones are written.
        """
        batch_id = batch_of(price_updates)
        if self.answers.has(batch_id):
            return
        cleaned = clean_updates(
            winning_bars(price_updates, "update_id"), f"{self._folder}/cleaned"
        )
        bars = cleaned.select(*BAR_KEY, "update_id", "close", "volume", "is_outlier")
        with materialized(bars) as incoming:
            candidates = self.updates.with_stored_rows(incoming, BAR_KEY)
            self.updates.upsert(
                latest_rows(candidates, BAR_KEY, ["update_id"]), BAR_KEY, batch_id
            )
            with materialized(
                incoming.selectExpr("upper(symbol) AS symbol").distinct()
            ) as affected_symbols:
                load_model = partial(
                    Forest.load, self._spark, f"{self._folder}/forest/model"
                )
                jobs = [
                    partial(self._recompute, affected_symbols),
                    load_model,
                    self._store_first_answers,
                ]
                latest, forest, _ = run_concurrently(self._spark, jobs)
                scored = with_recommendations(latest, forest).select(
                    *_RECOMMENDATION_COLUMNS
                )
                # Symbols that no longer have a complete feature row are upserted with nulls.
                recommendations = affected_symbols.join(
                    materialize(scored), "symbol", "left"
                )
                self.answers.upsert(recommendations, ["symbol"], batch_id)

    def _store_first_answers(self) -> None:
        if not self.answers.exists():
            self.answers.replace(self._first_answers())

    def _first_answers(self) -> DataFrame:
        latest = latest_features(Table(self._spark, f"{self._folder}/features").read())
        scores = self._initial.read().select("symbol", "p_action", "recommendation")
        recommendations = latest.join(scores, "symbol").withColumn(
            "update_id", lit(None).cast("long")
        )
        return recommendations.select(*_RECOMMENDATION_COLUMNS)

    def _recompute(self, affected_symbols: DataFrame) -> DataFrame:
        def filter_to_affected(df: DataFrame) -> DataFrame:
            keyed = df.withColumn("_upper", upper("symbol"))
            return lookup_join(
                keyed, affected_symbols.toDF("_upper"), "_upper", "inner"
            ).drop("_upper")

        market = dict(read_cleaned(self._spark, f"{self._folder}/cleaned"))
        history = filter_to_affected(
            market["prices"].select("price_id", *BAR_KEY, "close", "volume")
        )
        updates = filter_to_affected(self.updates.read(touched_by=affected_symbols))
        # Offset update IDs past the highest historical price_id so updates take precedence in ties.
        max_price_id = history.agg(F.max("price_id")).first()[0] or 0
        id_offset = max_price_id + 1 - (updates.agg(F.min("update_id")).first()[0] or 0)
        new_prices = updates.filter("NOT is_outlier").withColumn(
            "price_id", col("update_id") + id_offset
        )
        joined = lookup_join(history, updates.select(*BAR_KEY, "update_id"), BAR_KEY)
        unchanged_prices = joined.filter("update_id IS NULL").select(*history.columns)
        with materialized(
            unchanged_prices.union(new_prices.select(*history.columns))
        ) as prices:
            latest = latest_features(
                build_merged_features(market | {"prices": prices}), single_pass=True
            )
            update_id = when(
                col("price_id") > max_price_id, col("price_id") - id_offset
            )
            return materialize(latest.withColumn("update_id", update_id))
