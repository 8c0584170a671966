"""An n-gram model as a weighted automaton with failure arcs, and its traversal.

Each n-gram is an arc from the state of its history, and each n-gram shorter than the model's
order is also a state. A state's failure arc leads to its history without the oldest token. The
weights use Dirichlet smoothing,

    P(w | h) = (c(h w) + a(h) P(w | shorter h)) / (c(h) + a(h)),

so a failure arc has weight ``a(h) / (c(h) + a(h))`` and every state's probabilities sum to 1.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tickerloom.llm.arrays import extend_hash, lengths_to_offsets

# Sentinel hash for the end-of-text token. The state it leads to is every text's start state.
END_TOKEN = np.uint64(1)
_LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for ``a(h) = strength * c(h) ** growth``.

    This is Witten-Bell smoothing with a history's number of distinct continuations estimated by
    Heaps' law. The model then needs only raw counts, and no task has to load all the arcs of a
    frequent history.
    """

    strength: float = 4.0
    growth: float = 0.7

    def prior(self, counts: np.ndarray) -> np.ndarray:
        """Return ``a(h)``, the weight of the lower-order distribution, for each history count."""
        return self.strength * np.maximum(counts, 1) ** self.growth


def ngram_keys(
    tokens: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n = 1 to ``order``, yield hashes of the n-grams ending at each token and a validity mask.

    ``tokens`` holds the token hashes of complete texts, each terminated by :data:`END_TOKEN`. An
    n-gram may start with the previous text's end token, but extends no further back.
    """
    keys = tokens
    is_valid = np.ones(len(tokens), bool)
    for n in range(1, order + 1):
        yield keys, is_valid
        if n < order:
            keys = extend_hash(np.roll(keys, 1), tokens)
            is_valid = (
                np.roll(is_valid & (tokens != END_TOKEN), 1) if n > 1 else is_valid
            )


@dataclass(frozen=True)
class Automaton:
    """The subset of a model reachable from one token stream. Arrays are indexed by n-gram."""

    order: int
    keys: np.ndarray
    seen: np.ndarray
    weights: np.ndarray
    targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    ROOT = -1

    @classmethod
    def compile(
        cls,
        tokens: np.ndarray,
        counts: Sequence[np.ndarray],
        unigram_probabilities: np.ndarray,
        smoothing: Smoothing,
    ) -> Automaton:
        """Build from corpus counts of the stream's distinct 1-grams, 2-grams, ... in key order."""
        offsets = lengths_to_offsets(
            np.array([len(level_counts) for level_counts in counts])
        )
        count = np.concatenate(counts, dtype=float)
        prior = smoothing.prior(count)
        keys = np.empty(len(count), np.uint64)
        probability = np.empty(len(count))
        targets, failure_targets = np.full((2, len(count)), cls.ROOT, np.int32)
        lower_order_ids = None
        for level, (hashes, is_valid) in enumerate(ngram_keys(tokens, len(counts))):
            span = slice(offsets[level], offsets[level + 1])
            positions = np.flatnonzero(is_valid)
            keys[span], inverse = np.unique(hashes[positions], return_inverse=True)
            # Any occurrence works: its suffix ends at the same position, its history one earlier.
            end_pos = np.empty(len(counts[level]), np.int64)
            end_pos[inverse] = positions
            ngram_ids = np.arange(span.start, span.stop)
            if lower_order_ids is None:
                probability[span] = unigram_probabilities
                targets[span] = ngram_ids if len(counts) > 1 else cls.ROOT
            else:
                suffix = lower_order_ids[end_pos]
                history = lower_order_ids[end_pos - 1]
                smoothed_count = count[span] + prior[history] * probability[suffix]
                probability[span] = smoothed_count / (count[history] + prior[history])
                failure_targets[span] = suffix
                is_state = (tokens[end_pos] != END_TOKEN) & (level + 1 < len(counts))
                targets[span] = np.where(is_state, ngram_ids, targets[suffix])
            lower_order_ids = np.zeros(len(tokens), np.int32)
            lower_order_ids[positions] = inverse + span.start

        # The root has an arc for every token; longer n-grams have one only if seen in training.
        seen = (count > 0) | (failure_targets == cls.ROOT)
        sort_order = np.argsort(keys, kind="stable")
        old_to_new = np.full(len(keys) + 1, cls.ROOT, np.int32)
        old_to_new[sort_order] = np.arange(len(keys))
        return cls(
            len(counts),
            keys[sort_order],
            seen[sort_order],
            np.log10(probability[sort_order]),
            old_to_new[targets[sort_order]],
            np.log10(prior / (count + prior))[sort_order],
            old_to_new[failure_targets[sort_order]],
        )

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state and return the next states and log10 probabilities."""
        states, weights = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            state, token = states[pending], tokens[pending]
            arc_keys = np.where(
                state == self.ROOT, token, extend_hash(self.keys[state], token)
            )
            arcs = np.minimum(np.searchsorted(self.keys, arc_keys), len(self.keys) - 1)
            matched = ((self.keys[arcs] == arc_keys) & self.seen[arcs]) | (
                state == self.ROOT
            )
            weights[pending] += np.where(
                matched, self.weights[arcs], self.failure_weights[state]
            )
            states[pending] = np.where(
                matched, self.targets[arcs], self.failure_targets[state]
            )
            pending = pending[~matched]
        return states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Traverse the stream from left to right and return each token's log10 probability.

        The stream is split into lanes for vectorization. A state depends only on the last
        ``order - 1`` tokens, so each lane is initialized by replaying those from the root.
        """
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), self.ROOT)
        step_weights = []
        for offset in range(1 - self.order, _LANE_TOKENS):
            states, weights = self.step(
                states, tokens[(lane_starts + offset) % len(tokens)]
            )
            step_weights.append(weights)
        return np.column_stack(step_weights[self.order - 1 :]).ravel()[: len(tokens)]
