"""A skip-chain conditional random field (Sutton and McCallum, 2004), vectorised over batches of documents.

In addition to linear-chain edges between adjacent tokens, skip edges connect distant mentions of the same word. They
form a star, so a word that occurs n times adds n - 1 edges and every mention is one hop from the hub. The graph has
cycles, so inference uses loopy sum-product belief propagation. A hub averages its incoming skip messages instead of
multiplying them: repeated mentions are not independent evidence and must not outweigh an informative context feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle
from typing import NamedTuple

import numpy as np

from starcast.llm.calibration import softmax
from starcast.llm.hashing import run_starts

# Message-passing iterations for training and inference. Fixed so that a document's labels never depend on its batch.
SWEEPS = 4

# Lower bound on log-odds, which prevents products of probabilities from underflowing in float32.
MIN_LOG_ODDS = -30


class TokenGraph(NamedTuple):
    """Token features and edges for a batch of concatenated documents.

    ``features`` has one row of hash buckets per feature template. ``firsts`` holds the index of each document's first
    token. Skip edges connect ``hubs`` to ``spokes``. Equal hubs must be contiguous, spokes must be unique, and no
    token may be both a hub and a spoke.
    """

    features: np.ndarray
    firsts: np.ndarray
    hubs: np.ndarray
    spokes: np.ndarray


class _Beliefs(NamedTuple):
    """Token marginals and, per edge type, the cavity beliefs at both endpoints (excluding that edge's message)."""

    tokens: np.ndarray
    chain_ends: tuple[np.ndarray, np.ndarray]
    skip_ends: tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SkipChainCrf:
    """A CRF with unary log potentials per feature bucket and pairwise log potentials for chain and skip edges."""

    unary: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[TokenGraph, np.ndarray]],
        n_buckets: int,
        n_labels: int,
        epochs: int = 5,
        learning_rate: float = 0.4,
    ) -> SkipChainCrf:
        """Fit all three potentials to labelled graphs using AdaGrad on the approximate (loopy) likelihood."""
        shapes = (n_buckets, n_labels), (n_labels, n_labels), (n_labels, n_labels)
        model = cls(*(np.zeros(shape, np.float32) for shape in shapes))
        accumulators = [np.ones(shape, np.float32) for shape in shapes]
        for _, (graph, labels) in zip(range(epochs * len(batches)), cycle(batches)):
            buckets, *gradients = model._gradients(graph, labels)
            updates = zip(
                (model.unary, model.chain, model.skip),
                accumulators,
                (buckets, ..., ...),
                gradients,
            )
            for weights, accumulator, rows, gradient in updates:
                accumulator[rows] += gradient**2
                weights[rows] += learning_rate * gradient / np.sqrt(accumulator[rows])
        return model

    def marginals(self, graph: TokenGraph) -> np.ndarray:
        """Return the marginal label probabilities, with shape ``(n_labels, n_tokens)``."""
        return self._propagate(graph).tokens

    def _propagate(self, graph: TokenGraph) -> _Beliefs:
        scores = np.ascontiguousarray(
            sum(self.unary.take(buckets, axis=0) for buckets in graph.features).T
        )
        unary = np.exp(np.maximum(scores - scores.max(axis=0), MIN_LOG_ODDS))
        chain = np.exp(self.chain)
        skip = np.exp(self.skip)
        hub_starts = np.flatnonzero(run_starts(graph.hubs))
        degrees = np.diff(hub_starts, append=len(graph.hubs))
        edge_weights = np.repeat(1 / degrees, degrees).astype(np.float32)
        unique_hubs = graph.hubs[hub_starts]

        forward = np.ones_like(unary)
        backward = np.ones_like(unary)
        unary_with_skip = unary.copy()
        spoke_unary = unary.take(graph.spokes, axis=1)
        hub_unary = unary.take(unique_hubs, axis=1)
        for _ in range(SWEEPS):
            from_left = (unary_with_skip * forward)[:, :-1]
            from_right = (unary_with_skip * backward)[:, 1:]
            forward[:, 1:], backward[:, :-1] = _normalize_columns(
                chain.T @ from_left
            ), _normalize_columns(chain @ from_right)
            forward[:, graph.firsts], backward[:, graph.firsts - 1] = 1, 1
            chain_messages = forward * backward

            from_spokes = _normalize_columns(
                spoke_unary * chain_messages.take(graph.spokes, axis=1)
            )
            log_messages = edge_weights * np.log(skip @ from_spokes)
            unary_with_skip[:, unique_hubs] = hub_with_skip = hub_unary * softmax(
                np.add.reduceat(log_messages, hub_starts, axis=1), axis=0
            )
            hub_beliefs = np.repeat(
                _normalize_columns(
                    hub_with_skip * chain_messages.take(unique_hubs, axis=1)
                ),
                degrees,
                axis=1,
            )
            from_hubs = hub_beliefs * np.exp(-log_messages)
            unary_with_skip[:, graph.spokes] = spoke_unary * _normalize_columns(
                skip.T @ from_hubs
            )
        return _Beliefs(
            _normalize_columns(unary_with_skip * chain_messages),
            (from_left, from_right),
            (from_hubs, from_spokes),
        )

    def _gradients(
        self, graph: TokenGraph, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the active buckets and the unary, chain and skip gradients (observed minus expected counts)."""
        beliefs = self._propagate(graph)
        one_hot = np.eye(len(self.chain), dtype=np.float32)[:, labels]
        buckets, inverse_indices = np.unique(
            graph.features.ravel(), return_inverse=True
        )
        errors = np.tile(one_hot - beliefs.tokens, len(graph.features))
        unary_grad = np.column_stack(
            [np.bincount(inverse_indices, error, len(buckets)) for error in errors]
        )

        def edge_gradient(
            potential: np.ndarray, cavities: Sequence, src: np.ndarray, dst: np.ndarray
        ) -> np.ndarray:
            factors, (src_beliefs, dst_beliefs) = np.exp(potential), map(
                _normalize_columns, cavities
            )
            normalised = src_beliefs / (src_beliefs * (factors @ dst_beliefs)).sum(
                axis=0
            )
            return one_hot[:, src] @ one_hot[:, dst].T - factors * (
                normalised @ dst_beliefs.T
            )

        chain_src = np.delete(np.arange(len(labels)), graph.firsts) - 1
        chain_grad = edge_gradient(
            self.chain,
            [cavity[:, chain_src] for cavity in beliefs.chain_ends],
            chain_src,
            chain_src + 1,
        )
        return (
            buckets,
            unary_grad,
            chain_grad,
            edge_gradient(self.skip, beliefs.skip_ends, graph.hubs, graph.spokes),
        )


def _normalize_columns(columns: np.ndarray) -> np.ndarray:
    return columns * (1 / columns.sum(axis=0))
