"""Labels from forward returns: 1 (Action) for a large move in either direction, else 0 (Hold)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tickerloom.functions.numbers import exceeds_threshold, relative_change
from tickerloom.operators.series import Offset, KeyedSeries

LABELS = (0, 1)


@dataclass(frozen=True)
class LabelRule:
    """Label as Action when the absolute return over ``horizon`` rows exceeds ``threshold``."""

    horizon: int = 21
    threshold: float = 0.01

    def __post_init__(self) -> None:
        if self.horizon < 1 or self.threshold < 0:
            raise ValueError(
                "the horizon must be positive and the threshold not negative"
            )

    def look_ahead(self) -> dict[str, Offset]:
        """Return the ``close`` and ``date`` lead column specs required by :meth:`apply`."""
        return {
            "_later_close": ("close", self.horizon),
            "label_date": ("date", self.horizon),
        }

    def apply(self, df: DataFrame) -> DataFrame:
        """Add ``forward_return`` and ``label``, both null where the outcome is unknown."""
        forward_return = relative_change("_later_close", "close")
        columns = {
            "forward_return": forward_return,
            "label": exceeds_threshold(forward_return, self.threshold),
        }
        return df.withColumns(columns).drop("_later_close")


def action_labels(series: KeyedSeries, rule: LabelRule = LabelRule()) -> DataFrame:
    """Add ``label_date``, ``forward_return`` and ``label``, dropping rows with unknown outcomes."""
    return rule.apply(series.shift(later=rule.look_ahead()).rows).dropna(
        subset=["label"]
    )


def next_row_labels(series: KeyedSeries, threshold: float = 0.01) -> DataFrame:
    """Label every row from its ``next_return``, defaulting to Hold if the outcome is unknown."""
    rule = LabelRule(1, threshold)
    labeled_df = rule.apply(series.shift(later=rule.look_ahead()).rows)
    return labeled_df.withColumnRenamed("forward_return", "next_return").fillna(
        {"label": 0}
    )


def class_counts(examples: DataFrame) -> tuple[int, int]:
    """Return the number of Hold and Action examples, in that order."""
    counts = dict(examples.groupBy("label").count().collect())
    return counts.get(0, 0), counts.get(1, 0)


def balanced_weights(counts: tuple[int, int]) -> tuple[float, float]:
    """Return balanced class weights: ``n / (2 * class count)``, or 0 for an empty class."""
    hold_weight, action_weight = (
        sum(counts) / (2 * count) if count else 0.0 for count in counts
    )
    return hold_weight, action_weight


def value_by_label(values: tuple[float, float]) -> Column:
    """Select the first value for Hold rows and the second for Action rows."""
    return when(col("label") == 1, values[1]).otherwise(values[0])
