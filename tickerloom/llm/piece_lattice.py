"""Forward-backward algorithm over the lattice of all subword segmentations of each word."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickerloom.llm.arrays import cuts, flatten_bytes

_GROUP_BYTES = 128 * 1024


class Edges(NamedTuple):
    """Lattice edges with the same length and end offset, as word indices and piece ids."""

    length: int
    words: np.ndarray
    pieces: np.ndarray


@dataclass(frozen=True)
class PieceTrie:
    """A bitmap trie of reversed vocabulary pieces, with nodes numbered in breadth-first order.

    Each node has four 64-bit ``masks``, with one bit set per outgoing byte. A child's id is the
    popcount of all bits up to and including its own; ``before`` holds the cumulative popcount
    preceding each mask.
    """

    masks: np.ndarray
    before: np.ndarray
    pieces: np.ndarray
    n_pieces: int
    longest: int

    @classmethod
    def of(cls, vocabulary: Sequence[bytes]) -> PieceTrie:
        """Build a trie from a vocabulary containing every single byte. Piece ids are its indices."""
        piece_ids = {piece[::-1]: piece_id for piece_id, piece in enumerate(vocabulary)}
        paths = {piece[:size] for piece in piece_ids for size in range(len(piece) + 1)}
        nodes = {
            path: n for n, path in enumerate(sorted(paths, key=lambda p: (len(p), p)))
        }
        bits = np.array(
            [256 * nodes[path[:-1]] + path[-1] for path in nodes if path], np.uint64
        )
        masks = np.zeros(4 * len(nodes), np.uint64)
        np.bitwise_or.at(masks, bits >> 6, np.uint64(1) << (bits & 63))
        popcounts = np.bitwise_count(masks)
        pieces = np.array([piece_ids.get(path, -1) for path in nodes], np.int32)
        rank_offsets = np.cumsum(popcounts, dtype=np.int32) - popcounts
        return cls(
            masks, rank_offsets, pieces, len(vocabulary), max(map(len, vocabulary))
        )

    def lattices(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, Iterator[list[Edges]]]]:
        """Yield batches of word indices, longest word first, with their edges by end offset."""
        data, offsets = flatten_bytes(words)
        lengths = np.diff(offsets)
        by_length = np.argsort(-lengths, kind="stable")
        for batch_slice in cuts(lengths[by_length], _GROUP_BYTES, _GROUP_BYTES):
            batch = by_length[batch_slice]
            yield batch, self._edges(data, offsets[batch], lengths[batch])

    def _edges(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[list[Edges]]:
        ends = np.arange(1, lengths[0] + 1)
        for end, count in zip(
            ends.tolist(), np.searchsorted(-lengths, -ends, "right").tolist()
        ):
            words = np.arange(count)
            nodes = np.zeros(count, np.int32)
            edges = []
            for length in range(1, end + 1):
                byte = data.take(starts.take(words) + (end - length))
                mask_idx = 4 * nodes + (byte >> 6)
                shifted_masks = self.masks.take(mask_idx) << (63 - (byte & 63))
                active = np.flatnonzero(shifted_masks.view(np.int64) < 0)
                if not len(active):
                    break
                words = words.take(active)
                mask_idx = mask_idx.take(active)
                nodes = self.before.take(mask_idx) + np.bitwise_count(
                    shifted_masks.take(active)
                )
                pieces = self.pieces.take(nodes)
                terminal = np.flatnonzero(pieces >= 0)
                edges.append(Edges(length, words.take(terminal), pieces.take(terminal)))
            yield edges


def _forward(
    lattice: Iterable[list[Edges]],
    n_words: int,
    log_probs: np.ndarray,
    max_piece_length: int,
) -> Iterator[np.ndarray]:
    """Yield the forward log probabilities at each offset, for the words at least that long."""
    log_alphas = deque([np.zeros((n_words, log_probs.shape[1]))], max_piece_length)
    for byte_edges, *multibyte_edges in lattice:
        # Scale by the previous offset's forward probability to avoid underflow.
        scale = log_alphas[-1][: len(byte_edges.words)]
        total = np.exp(log_probs.take(byte_edges.pieces, 0))
        for length, words, pieces in multibyte_edges:
            log_ratio = log_alphas[-length].take(words, 0) - scale.take(words, 0)
            total[words] = total.take(words, 0) + np.exp(
                log_ratio + log_probs.take(pieces, 0)
            )
        log_alphas.append(scale + np.log(total))
        yield log_alphas[-1]


def log_likelihoods(
    trie: PieceTrie, words: pa.Array, log_probs: np.ndarray
) -> np.ndarray:
    """Return each word's log likelihood over all segmentations, per column of ``log_probs``."""
    totals = np.zeros((len(words), log_probs.shape[1]))
    for batch, lattice in trie.lattices(words):
        batch_totals = np.zeros((len(batch), log_probs.shape[1]))
        for log_alpha in _forward(lattice, len(batch), log_probs, trie.longest):
            batch_totals[: len(log_alpha)] = log_alpha
        totals[batch] = batch_totals
    return totals


def expected_counts(
    trie: PieceTrie, words: pa.Array, word_counts: np.ndarray, log_probs: np.ndarray
) -> np.ndarray:
    """Return each piece's expected count over all segmentations, weighted by ``word_counts``."""
    counts = np.zeros(trie.n_pieces)
    for batch, edges in trie.lattices(words):
        lattice = list(edges)
        log_alphas = _forward(lattice, len(batch), log_probs[:, None], trie.longest)
        forward = [np.zeros(len(batch)), *(column.ravel() for column in log_alphas)]
        # Backward pass: propagate each word's count from its end, split across edges by probability.
        node_counts = [np.zeros(len(column)) for column in forward]
        n_seeded = 0
        for end in range(len(lattice), 0, -1):
            node_counts[end][n_seeded:] = word_counts[
                batch[n_seeded : len(node_counts[end])]
            ]
            n_seeded = len(node_counts[end])
            for length, rows, pieces in lattice[end - 1]:
                log_weights = (
                    forward[end - length][rows] + log_probs[pieces] - forward[end][rows]
                )
                edge_counts = node_counts[end][rows] * np.exp(log_weights)
                node_counts[end - length][rows] += edge_counts
                np.add.at(counts, pieces, edge_counts)
    return counts
