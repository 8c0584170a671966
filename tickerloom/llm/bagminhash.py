"""Bags (multisets) of word shingles and their BagMinHash signatures (Ertl, 2018).

A shingle's weight is its occurrence count, so weights fall on the levels 1, 2, 3, ... Each level
of each shingle has a rate-1 Poisson process whose points are assigned to random signature slots.
A slot keeps the earliest point among the levels up to each shingle's weight. Two signatures
therefore match in a slot with probability exactly equal to the bags' weighted Jaccard similarity.

Levels are not simulated individually. They are the leaves of a binary tree whose subtrees {1},
{2}, {3, 4}, {5..8}, ... each run one process at their combined rate, with each point assigned to
a uniformly random leaf. A process stops once its time passes the signature's maximum.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm import arrays
from tickerloom.llm.arrays import (
    GOLDEN_RATIO_64,
    extend_hash,
    positions_within_runs,
    mix64,
)


class ShingleBags(NamedTuple):
    """A batch of bags: each distinct shingle's hash, weight and bag index, plus the bag sizes."""

    shingles: np.ndarray
    weights: np.ndarray
    owners: np.ndarray
    sizes: np.ndarray

    def occurrences(self) -> np.ndarray:
        """Return a hash for each (shingle, occurrence index) pair, ordered by bag.

        Set intersection on these hashes is equivalent to multiset intersection on the bags.
        """
        occurrence_idx = positions_within_runs(self.weights).astype(np.uint64)
        return extend_hash(np.repeat(self.shingles, self.weights), occurrence_idx)


def shingle_bags(texts: pa.Array, width: int) -> ShingleBags:
    """Count each text's shingles of ``width`` lowercased words. A shorter text is one shingle."""
    words = arrays.split_words(pc.utf8_lower(texts))
    padded_lengths = np.maximum(words.lengths, width)
    offsets = arrays.lengths_to_offsets(padded_lengths)
    sizes = padded_lengths - width + 1
    word_hashes = np.zeros(offsets[-1], np.uint64)
    positions = np.repeat(offsets[:-1], words.lengths) + positions_within_runs(
        words.lengths
    )
    word_hashes[positions] = arrays.hash_strings(words.distinct)[words.codes]
    rolling = word_hashes[: len(word_hashes) - width + 1]
    for shift in range(1, width):
        rolling = rolling * GOLDEN_RATIO_64 + word_hashes[shift : shift + len(rolling)]
    shingles = mix64(
        rolling[np.repeat(offsets[:-1], sizes) + positions_within_runs(sizes)]
    )
    for bag in np.split(shingles, np.cumsum(sizes)[:-1]):
        bag.sort()
    bag_ids = np.repeat(np.arange(len(texts)), sizes)
    runs = arrays.run_offsets(shingles, bag_ids)
    return ShingleBags(shingles[runs[:-1]], np.diff(runs), bag_ids[runs[:-1]], sizes)


def compute_signatures(bags: ShingleBags, n_slots: int) -> np.ndarray:
    """Return one signature per bag, as a row of ``n_slots`` minimum arrival times."""
    n_subtrees = np.frexp(bags.weights - 1)[1] + 1
    shingle = np.repeat(np.arange(len(n_subtrees)), n_subtrees)
    subtree = positions_within_runs(n_subtrees)
    seeds = extend_hash(bags.shingles[shingle], subtree.astype(np.uint64))
    levels_below = (1 << subtree) >> 1
    rates = np.maximum(levels_below, 1)
    leaf_limits = bags.weights[shingle] - levels_below
    bag_ids = bags.owners[shingle]

    signatures = np.full((len(bags.sizes), n_slots), np.inf)
    last_times, n_drawn = np.zeros(len(seeds)), 0
    while len(seeds):
        # Batch sizes follow a fixed schedule, so a process's times are bit-identical in any bag.
        draw_idx = np.arange(n_drawn, n_drawn + max(n_drawn // 2, 1), dtype=np.uint64)
        random_bits = mix64(seeds + (draw_idx * GOLDEN_RATIO_64)[:, None])
        interarrivals = -np.log(((random_bits >> 12).view(np.int64) + 0.5) / 2.0**52)
        times = last_times + np.cumsum(interarrivals, axis=0) / rates
        choice_bits = (mix64(random_bits) >> 1).view(np.int64)
        leaf = choice_bits & (rates - 1)
        slot = ((choice_bits >> 32) * n_slots) >> 31
        valid_times = np.where(leaf < leaf_limits, times, np.inf)
        np.minimum.at(
            signatures.ravel(), (bag_ids * n_slots + slot).ravel(), valid_times.ravel()
        )
        active = np.flatnonzero(times[-1] < signatures.max(1)[bag_ids])
        state = seeds, rates, leaf_limits, bag_ids, times[-1]
        seeds, rates, leaf_limits, bag_ids, last_times = (
            values.take(active) for values in state
        )
        n_drawn += len(draw_idx)
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive slots, seeded with the band index."""
    slots = signatures.view(np.uint64).reshape(len(signatures), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64)
    for row in range(slots.shape[2]):
        keys = extend_hash(keys, slots[:, :, row])
    return keys.view(np.int64)
