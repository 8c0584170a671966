"""Resample sources to target mixture weights using entropy balancing.

A document's sampling *rate* is its expected number of copies. Among all rates that meet every
source's target word count and preserve the corpus mean of each covariate, entropy balancing
selects those closest to uniform in relative entropy. The solution is an exponential tilt,

    rate = min(max_copies, exp(level[source] + slopes . covariates)),

whose parameters minimise a convex dual objective. Each Newton step takes one aggregation over the
documents. The rates are then rounded to integer copy counts so that every source meets its target.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    exp,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log1p,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tickerloom.llm.corpus import word_count
from tickerloom.llm.staging import checkpoint_table
from tickerloom.session import create_local_df

Weights = Mapping[str | None, float] | Sequence[float]

# Level (intercept) that samples a source at max_copies; its negative excludes the source.
_SATURATION_LIMIT = 1000.0
# The ridge penalty makes covariate means soft constraints, since the cap can make them infeasible.
# Source targets remain hard constraints.
_RIDGE = 0.02
_TOLERANCE = 1e-7
_MAX_EVALUATIONS = 200
_PRIORITY_BANDS = 128
_SEARCH_RANGES_SCHEMA = "place int, low double, high double, room double"


@dataclass(frozen=True)
class MixSettings:
    """Target weights and sampling limits for a source mixture.

    ``weights`` is either a mapping from source to weight (missing sources default to 0) or a
    sequence assigned round-robin to the sources, sorted by code point with nulls last. The target
    size is ``budget`` times the corpus word count, with at most ``max_copies`` copies per document.
    Per-source model parameters are broadcast, so more than ``max_sources`` sources are rejected.
    """

    weights: Weights
    budget: float = 1.0
    max_copies: int = 2
    seed: int = 0
    max_sources: int = 200_000


def capped_targets(
    sizes: np.ndarray, weights: np.ndarray, total: float, cap: float
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over ``cap`` times each size."""
    limits = cap * sizes.astype(float)
    is_capped = np.zeros(len(sizes), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum()
        scale = (
            (total - limits[is_capped].sum()) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        targets = np.where(is_capped, limits, scale * weights)
        if not (targets > limits).any():
            return targets
        is_capped |= targets > limits


@dataclass(frozen=True)
class Mix:
    """A fitted mixture. Arrays align with ``sources`` or, like ``slopes``, with the covariates."""

    settings: MixSettings
    docs: DataFrame
    measures: Sequence[Column]
    measured: DataFrame
    sources: Sequence[str | None]
    sizes: np.ndarray
    targets: np.ndarray
    centres: np.ndarray
    spreads: np.ndarray
    levels: np.ndarray
    slopes: np.ndarray
    cutoffs: np.ndarray

    def allocation(self) -> DataFrame:
        """Return each row's id, source, size, source size, source target, rate and copy count."""
        columns = "doc_id", "source", "size", "source_size", "target", "rate", "copies"
        return self._allot(self.measured).select(*columns)

    def documents(self) -> DataFrame:
        """Return each input row, unchanged, repeated by its copy count. Requires no shuffle."""
        allocation_df = self._allot(
            self.docs.select(*self.measures, struct("*").alias("row"))
        )
        return allocation_df.select(inline(array_repeat("row", F.col("copies"))))

    def _standardized(self) -> list[Column]:
        stats = enumerate(zip(self.centres.tolist(), self.spreads.tolist()))
        return [
            coalesce((F.col(f"x{i}") - mean) / std, lit(0.0))
            for i, (mean, std) in stats
        ]

    def _allot(self, features_df: DataFrame) -> DataFrame:
        source_params = self.sizes, self.targets, self.levels, self.cutoffs
        params_df = create_local_df(
            features_df.sparkSession,
            zip(
                itertools.count(),
                self.sources,
                *(array.tolist() for array in source_params),
            ),
            "place int, name string, source_size long, target double, level double, cutoff double",
        )
        df = features_df.join(
            broadcast(params_df), F.col("source").eqNullSafe(F.col("name"))
        )
        tilt_terms = (
            slope * z for slope, z in zip(self.slopes.tolist(), self._standardized())
        )
        df = df.withColumn("tilt", sum(tilt_terms, F.col("level")))
        df = df.withColumn("rate", least(exp("tilt"), lit(self.settings.max_copies)))

        # Pareto order sampling: round the rate up for the rows with the lowest priority values.
        row_hash = xxhash64(lit(self.settings.seed), "doc_id", "size")
        uniform = (shiftrightunsigned(row_hash, 12) + 0.5) / 2.0**52
        fraction = F.col("rate") - floor("rate")
        odds = uniform * (1 - fraction)
        df = df.withColumn("priority", odds / (odds + fraction * (1 - uniform)))
        extra_copy = (F.col("priority") < F.col("cutoff")).cast("int")
        return df.withColumn("copies", floor("rate").cast("int") + extra_copy)


def fit_mix(
    docs: DataFrame, settings: MixSettings, covariates: Sequence[Column] = ()
) -> Mix:
    """Fit sampling rates for documents with a ``source`` column. Size is measured in words.

    The word-weighted means of log size and of the ``covariates`` stay as close to the corpus means
    as the cap allows. Each source's word count is within half a document of its target, and the
    result does not depend on partitioning.

    Null is treated as a separate source. Null covariates are imputed with the mean. A null or empty
    text has size 0 and adds no words, regardless of its copy count. Duplicate rows are all counted
    and are rounded identically, as if they were one document.
    """
    size = word_count()
    extra_cols = [
        col.cast("double").alias(f"x{i}") for i, col in enumerate(covariates, 1)
    ]
    source = F.col("source").cast("string").alias("source")
    features = [
        F.col("doc_id"),
        source,
        size.alias("size"),
        log1p(size).alias("x0"),
        *extra_cols,
    ]
    features_df = checkpoint_table(docs.select(*features))

    size_by_source = dict(
        features_df.groupBy("source").sum("size").head(settings.max_sources + 1)
    )
    if len(size_by_source) > settings.max_sources:
        raise ValueError(
            f"there are more than max_sources={settings.max_sources} sources"
        )
    sources = sorted(size_by_source, key=lambda name: (name is None, name))
    sizes = np.array([size_by_source[name] for name in sources], np.int64)
    weights = _resolve_source_weights(settings.weights, sources)
    cap = settings.max_copies
    targets = capped_targets(sizes, weights, settings.budget * sizes.sum(), cap)

    levels = np.where(targets > 0, _SATURATION_LIMIT, -_SATURATION_LIMIT)
    free_mask = (targets > 0) & (targets < cap * sizes * (1 - _TOLERANCE))
    levels[free_mask] = np.log(targets[free_mask] / sizes[free_mask])
    means, stds = _moments(features_df, 1 + len(covariates))
    initial = levels, np.zeros(len(means)), np.zeros(len(sources))
    mix = Mix(
        settings,
        docs,
        features,
        features_df,
        sources,
        sizes,
        targets,
        means,
        stds,
        *initial,
    )
    return (
        _fit_priority_cutoffs(_minimize_dual(mix, free_mask))
        if free_mask.any()
        else mix
    )


def _resolve_source_weights(
    weights: Weights, sources: Sequence[str | None]
) -> np.ndarray:
    if not isinstance(weights, Mapping):
        weights = dict(zip(sources, itertools.cycle(weights)))
    source_weights = np.array([weights.get(name, 0.0) for name in sources], float)
    if not (np.isfinite(source_weights) & (source_weights >= 0)).all():
        raise ValueError("weights must be finite and not negative")
    return source_weights


def _moments(df: DataFrame, n_covariates: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word-weighted mean and standard deviation of each covariate."""
    exprs = [
        f"coalesce(try_divide(sum(size * pow(x{i}, {power})), sum(if(x{i} IS NULL, 0, size))), 0)"
        for power in (1, 2)
        for i in range(n_covariates)
    ]
    means, mean_squares = np.array(df.selectExpr(*exprs).first(), float).reshape(
        2, n_covariates
    )
    stds = np.sqrt(np.maximum(mean_squares - means**2, 0))
    return means, np.where(stds > 1e-6 * (1 + np.abs(means)), stds, 1.0)


class _Dual(NamedTuple):
    """The dual objective and its per-source derivatives with respect to the level and slopes."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray


def _evaluate_dual(mix: Mix) -> _Dual:
    log_cap = math.log(mix.settings.max_copies)
    terms = [lit(1.0), *mix._standardized()]
    expected_words = F.col("size") * F.col("rate")
    uncapped_words = when(F.col("tilt") < log_cap, expected_words).otherwise(0.0)
    summands = [
        expected_words * (1 + greatest(F.col("tilt") - log_cap, lit(0.0))),
        *(expected_words * term for term in terms),
        *(uncapped_words * a * b for a, b in itertools.product(terms, repeat=2)),
    ]
    rows = (
        mix._allot(mix.measured).groupBy("place").agg(*map(F.sum, summands)).collect()
    )
    totals = np.array(sorted(rows))[:, 1:]
    n_terms = len(terms)
    gradient = totals[:, 1 : 1 + n_terms]
    gradient[:, 0] -= mix.targets
    penalty = _RIDGE * mix.targets.sum() * (mix.slopes @ mix.slopes) / 2
    objective = totals[:, 0].sum() - mix.levels @ mix.targets + penalty
    return _Dual(
        objective, gradient, totals[:, 1 + n_terms :].reshape(-1, n_terms, n_terms)
    )


def _newton_step(
    mix: Mix, dual: _Dual, free_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the Newton step using the Schur complement of the Hessian's diagonal level block."""
    ridge = _RIDGE * mix.targets.sum()
    hessian = dual.hessian[free_mask]
    residuals = dual.gradient[free_mask, 0]
    coupling = hessian[:, 0, 1:]
    curvature = np.maximum(hessian[:, 0, 0], np.abs(residuals) + _TOLERANCE)
    scaled = coupling / curvature[:, None]
    schur = (
        hessian[:, 1:, 1:].sum(0)
        + ridge * np.eye(len(mix.slopes))
        - coupling.T @ scaled
    )
    slope_gradient = dual.gradient[:, 1:].sum(0) + ridge * mix.slopes
    slope_step = np.linalg.solve(schur, scaled.T @ residuals - slope_gradient)
    level_step = np.zeros(len(free_mask))
    level_step[free_mask] = -(residuals + coupling @ slope_step) / curvature
    return level_step, slope_step


def _minimize_dual(mix: Mix, free_mask: np.ndarray) -> Mix:
    """Minimise the dual objective using Newton's method with a backtracking line search."""
    dual, alpha = _evaluate_dual(mix), 1.0
    for _ in range(_MAX_EVALUATIONS):
        level_step, slope_step = _newton_step(mix, dual, free_mask)
        relative_errors = dual.gradient[free_mask, 0] / mix.targets[free_mask]
        if max(np.abs(relative_errors).max(), np.abs(slope_step).max()) < _TOLERANCE:
            # Round off floating-point noise from the nondeterministic summation order across tasks.
            return replace(mix, levels=mix.levels.round(9), slopes=mix.slopes.round(9))
        trial_mix = replace(
            mix,
            levels=mix.levels + alpha * level_step,
            slopes=mix.slopes + alpha * slope_step,
        )
        trial_dual = _evaluate_dual(trial_mix)
        if trial_dual.value <= dual.value + 1e-10 * mix.targets.sum():
            mix, dual, alpha = trial_mix, trial_dual, 1.0
        else:
            alpha /= 2
    raise ArithmeticError(
        "entropy balancing did not converge; are the covariates finite?"
    )


def _fit_priority_cutoffs(mix: Mix) -> Mix:
    """Find the priority cutoff that brings each source's word count closest to its target.

    Word counts are summed per priority band, and the band that crosses the target is subdivided
    until it holds a single priority value. The documents themselves are never sorted or shuffled.
    """
    allocation_df = mix._allot(mix.measured)
    base_words = (
        allocation_df.groupBy("place")
        .agg(F.sum(F.col("size") * floor("rate")))
        .collect()
    )
    search_ranges = [
        (i, 0.0, 1.0, float(mix.targets[i] - words)) for i, words in base_words
    ]
    cutoffs = np.ones(len(mix.sources))
    while search_ranges:
        cutoff_bands = _find_cutoff_bands(allocation_df, search_ranges)
        search_ranges = []
        for i, (low, high, remaining, words) in cutoff_bands:
            if low < high:
                search_ranges.append((i, low, high, remaining))
            else:
                cutoffs[i] = math.nextafter(low, 1) if words / 2 <= remaining else low
    return replace(mix, cutoffs=cutoffs)


def _find_cutoff_bands(
    df: DataFrame, search_ranges: Sequence[tuple[int, float, float, float]]
) -> list[Row]:
    """Return the first band in each source's priority range to exceed the remaining word budget."""
    ranges_df = create_local_df(df.sparkSession, search_ranges, _SEARCH_RANGES_SCHEMA)
    joined_df = df.join(broadcast(ranges_df), "place")
    band = floor(expr("(priority - low) / (high - low)") * _PRIORITY_BANDS)
    bands_df = (
        joined_df.filter("priority BETWEEN low AND high AND priority < 1")
        .groupBy("place", "room", band)
        .agg(
            F.min("priority").alias("low"),
            F.max("priority").alias("high"),
            F.sum("size").alias("words"),
        )
    )
    prior_words = F.sum("words").over(
        Window.partitionBy("place").orderBy("low")
    ) - F.col("words")
    overflow_df = bands_df.withColumn("room", F.col("room") - prior_words).filter(
        "room < words"
    )
    return (
        overflow_df.groupBy("place")
        .agg(F.min(struct("low", "high", "room", "words")))
        .collect()
    )
