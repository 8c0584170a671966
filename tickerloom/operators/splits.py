"""Train/test splits and bootstrap sampling.

All randomness is derived from the seed and the row ids, so results are deterministic regardless
of input order, partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, isnull, lit, pmod, when, xxhash64
from pyspark.sql.types import StructType

from tickerloom.functions.dates import timestamp_ntz_literal
from tickerloom.operators.labels import LABELS, class_counts
from tickerloom.operators.quantiles import values_at_ranks
from tickerloom.operators.resampling import local_draws
from tickerloom.operators.segments import with_positions

# Default boundary between the train and test periods.
DEFAULT_CUTOFF = datetime(2020, 1, 1)

TRAIN_FILTER = "split = 'train'"
TEST_FILTER = "split = 'test'"

_BUCKET_ROWS = 200_000
_MAX_BUCKETS = 500_000


@dataclass(frozen=True)
class Holdout:
    """Hold out ``ceil(test_share * n)`` of ``n`` examples at random."""

    test_share: float = 0.2
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 <= self.test_share <= 1:
            raise ValueError(
                f"the test share must lie between 0 and 1, not {self.test_share}"
            )

    def quotas(self, counts: dict[int, int]) -> dict[int, int]:
        """Allocate test rows to strata proportionally, using the largest remainder method."""
        n = sum(counts.values())
        n_test = math.ceil(Fraction(str(self.test_share)) * n)
        quotas = {stratum: n_test * count // n for stratum, count in counts.items()}
        by_remainder = sorted(
            counts, key=lambda stratum: (-(n_test * counts[stratum] % n), stratum)
        )
        for stratum in by_remainder[: n_test - sum(quotas.values())]:
            quotas[stratum] += 1
        return quotas


def seeded_hash(ids: Sequence[str], seed: int, namespace: str) -> Column:
    """Return a uniform 64-bit hash per row, independent across seeds and namespaces."""
    return xxhash64(lit(f"{namespace}:{seed}"), *ids, *map(isnull, ids))


def random_split(
    examples: DataFrame, ids: Sequence[str], holdout: Holdout = Holdout()
) -> DataFrame:
    """Add a random ``split``, 'train' or 'test'. Scans the input a few times without shuffling it."""
    return _split_by_stratum(examples, ids, holdout, lit(0))


def stratified_split(
    examples: DataFrame, ids: Sequence[str], holdout: Holdout = Holdout()
) -> DataFrame:
    """Like :func:`random_split`, but each label's test count is proportional to within one row."""
    return _split_by_stratum(examples, ids, holdout, col("label"))


def date_split(examples: DataFrame, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Drop rows with null dates and add ``split``: 'train' before ``cutoff``, otherwise 'test'."""
    split = when(col("date") < timestamp_ntz_literal(cutoff), "train").otherwise("test")
    return examples.dropna(subset=["date"]).withColumn("split", split)


def time_split(examples: DataFrame, cutoff: datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Like :func:`date_split`, but earlier rows whose label horizon reaches ``cutoff`` are 'purged'."""
    split = (
        when(col("date") >= timestamp_ntz_literal(cutoff), "test")
        .when(col("label_date") < timestamp_ntz_literal(cutoff), "train")
        .otherwise("purged")
    )
    return examples.withColumn("split", split)


def expanding_folds(
    examples: DataFrame, order: Sequence[str], n_folds: int = 3
) -> DataFrame:
    """Build expanding-window folds: one row per ``fold`` and example, with ``position`` and ``split``.

    Each of the last ``n_folds`` blocks of ``n // (n_folds + 1)`` examples is one fold's test set,
    with all earlier examples as its training set. The input is scanned several times.
    """
    n = examples.count()
    test_size = n // (n_folds + 1)
    test_start = n - (n_folds - col("fold")).cast("long") * test_size
    return (
        with_positions(examples, order, n)
        .withColumn("fold", explode(lit(list(range(n_folds)))))
        .filter((col("position") < test_start + test_size) & lit(test_size > 0))
        .withColumn(
            "split", when(col("position") < test_start, "train").otherwise("test")
        )
    )


def balanced_bootstrap(
    examples: DataFrame, ids: Sequence[str], n_bags: int = 10, seed: int = 42
) -> DataFrame:
    """For each ``bag``, sample both classes with replacement to the size of the minority class.

    Returns one row per bag and sampled example, with its number of ``draws``. The examples are
    counted and then shuffled once into hash buckets, regardless of the number of bags.
    """
    counts = class_counts(examples)
    minority_count = min(counts)
    n_buckets = min(max(sum(counts) // _BUCKET_ROWS, 16), _MAX_BUCKETS)
    bucket = pmod(seeded_hash(ids, seed, "bootstrap"), lit(n_buckets)).cast("int")
    bucketed_df = examples.filter(lit(minority_count > 0)).withColumn("_bucket", bucket)
    bucket_sizes = np.zeros((len(LABELS), n_buckets), np.int64)
    for label, bucket_id, size in (
        bucketed_df.groupBy("label", "_bucket").count().collect()
    ):
        bucket_sizes[label, bucket_id] = size

    def sample_bucket(table: pa.Table) -> pa.Table:
        bucket_id = table["_bucket"][0].as_py()
        table = table.drop_columns("_bucket").sort_by(
            [(n, "ascending") for n in ("label", *ids)]
        )
        draws_by_label = [
            [
                local_draws(
                    minority_count, bucket_sizes[label], bucket_id, [seed, bag, label]
                )
                for bag in range(n_bags)
            ]
            for label in LABELS
        ]
        draws = np.hstack(draws_by_label, dtype=np.int32)
        bag_ids, row_indices = draws.nonzero()
        table = table.take(row_indices).append_column("bag", [bag_ids.astype(np.int32)])
        return table.append_column("draws", [draws[bag_ids, row_indices]])

    schema = (
        StructType([*examples.schema]).add("bag", "integer").add("draws", "integer")
    )
    buckets = bucketed_df.repartitionById(n_buckets, "_bucket").groupBy("_bucket")
    return buckets.applyInArrow(sample_bucket, schema)


def _split_by_stratum(
    examples: DataFrame, ids: Sequence[str], holdout: Holdout, stratum: Column
) -> DataFrame:
    """Assign the rows with the lowest hashes in each stratum to the test set, up to its quota."""
    row_hash = seeded_hash(ids, holdout.seed, "split")
    _, hash_thresholds = values_at_ranks(
        examples.select(stratum.alias("column"), row_hash.alias("value")),
        lambda counts: {
            s: [quota - 1] for s, quota in holdout.quotas(counts).items() if quota
        },
    )
    is_test = lit(False)
    for (stratum_value, _), threshold in hash_thresholds.items():
        is_test |= stratum.isin(stratum_value) & (row_hash <= threshold)
    return examples.withColumn("split", when(is_test, "test").otherwise("train"))
