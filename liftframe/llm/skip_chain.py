"""A skip-chain conditional random field, based on Sutton and McCallum (2004).

Adjacent tokens are connected by chain edges, and distant mentions of the same word by skip edges,
which all share one potential. Skip edges introduce cycles, so marginals are approximated with loopy
belief propagation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from liftframe.llm.arrays import split_at_boundaries

NUM_FEATURE_BUCKETS = 2**18
OUTSIDE_LABEL = 0

# A message has converged when an update changes none of its log values by more than this.
_TOLERANCE = 1e-3
# Damp a message after this many updates, so that messages oscillating around a cycle converge.
_UNDAMPED_UPDATES = 20
_MIN_SCORE = -30
_AGREEMENT_PRIOR = 3.0
_LEARNING_RATE = 0.25
_WEIGHT_DECAY = 0.002


class TokenGraph(NamedTuple):
    """The CRF graph over the concatenated tokens of a batch of texts."""

    # Feature bucket indices, with one row per feature template and one column per token.
    features: np.ndarray
    # Separator tokens between texts. They are clamped to OUTSIDE_LABEL, which blocks messages.
    breaks: np.ndarray
    # The endpoints of each skip edge; a token appears at most once in each array. Edges for the
    # same word are contiguous and in text order.
    earlier: np.ndarray
    later: np.ndarray

    @property
    def words(self) -> np.ndarray:
        """The index of the word whose mentions each skip edge connects."""
        return np.cumsum(self.earlier != np.roll(self.later, 1)) - 1


class _Beliefs(NamedTuple):
    """Token marginals and, per edge type, the endpoint beliefs excluding that edge's message."""

    tokens: np.ndarray
    chain_ends: tuple[np.ndarray, np.ndarray]
    skip_ends: tuple[np.ndarray, np.ndarray]


class _Messages:
    """The messages for one direction, with an update count for each."""

    def __init__(self, num_labels: int, count: int) -> None:
        self.values = np.full((num_labels, count), 1 / num_labels, np.float32)
        self._moves = np.zeros(count, np.float32)

    def send(
        self, indices: np.ndarray, new_values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Update messages; return the positions in ``indices`` of the changed and damped ones."""
        old_values = self.values.take(indices, axis=1)
        step_sizes = _UNDAMPED_UPDATES / np.maximum(
            self._moves[indices], _UNDAMPED_UPDATES
        )
        log_delta = step_sizes * np.log(new_values / old_values)
        changed = np.flatnonzero(np.abs(log_delta).max(axis=0) > _TOLERANCE)
        self.values[:, indices[changed]] = _normalize_columns(
            old_values * np.exp(log_delta)
        ).take(changed, axis=1)
        self._moves[indices[changed]] += 1
        return changed, changed[step_sizes[changed] < 1]


class SkipChainCrf:
    """A skip-chain CRF model, in which ``OUTSIDE_LABEL`` marks tokens that belong to no entity."""

    def __init__(self, num_labels: int) -> None:
        self.unary = np.zeros((NUM_FEATURE_BUCKETS, num_labels), np.float32)
        self.chain = np.zeros((num_labels, num_labels), np.float32)
        self.skip = _AGREEMENT_PRIOR * np.eye(num_labels, dtype=np.float32)
        self.skip[OUTSIDE_LABEL, OUTSIDE_LABEL] = 0

    def marginals(self, graph: TokenGraph) -> np.ndarray:
        """Return the marginal probability of each label (rows) for each token (columns)."""
        return self._propagate(graph).tokens

    def fit(
        self, batches: Sequence[tuple[TokenGraph, np.ndarray]], epochs: int
    ) -> None:
        """Maximize the label likelihood with AdaGrad, using beliefs as expected counts."""
        accumulators = [
            np.full_like(weights, 1.0)
            for weights in (self.unary, self.chain, self.skip)
        ]
        batch_buckets = [
            np.unique(graph.features, return_inverse=True) for graph, _ in batches
        ]
        for _ in range(epochs):
            for (graph, labels), (buckets, inverse_indices) in zip(
                batches, batch_buckets
            ):
                beliefs = self._propagate(graph)
                one_hot = np.eye(len(self.chain), dtype=np.float32)[:, labels]
                errors = np.tile(one_hot - beliefs.tokens, len(graph.features))
                unary_grad = np.column_stack(
                    [np.bincount(inverse_indices.ravel(), row) for row in errors]
                )
                chain_grad = one_hot[:, :-1] @ one_hot[:, 1:].T - _pairs(
                    self.chain, *beliefs.chain_ends
                )
                skip_grad = one_hot[:, graph.earlier] @ one_hot[:, graph.later].T
                skip_grad -= _pairs(self.skip, *beliefs.skip_ends)
                _apply_adagrad_step(
                    self.unary,
                    accumulators[0],
                    buckets,
                    unary_grad - _WEIGHT_DECAY * self.unary[buckets],
                )
                _apply_adagrad_step(
                    self.chain, accumulators[1], slice(None), chain_grad
                )
                _apply_adagrad_step(
                    self.skip, accumulators[2], slice(None), skip_grad + skip_grad.T
                )

    def _propagate(self, graph: TokenGraph) -> _Beliefs:
        """Run belief propagation to convergence, resending only from tokens with pending updates."""
        scores = self.unary.take(graph.features[0], axis=0)
        for buckets in graph.features[1:]:
            scores += self.unary.take(buckets, axis=0)
        scores = np.ascontiguousarray(scores.T)
        unary_potential = np.exp(np.maximum(scores - scores.max(axis=0), _MIN_SCORE))
        unary_potential[:, graph.breaks] = (
            np.arange(len(unary_potential)) == OUTSIDE_LABEL
        )[:, None]

        chain_potential = np.exp(self.chain)
        skip_potential = np.exp(self.skip)
        earlier = graph.earlier
        later = graph.later
        word_ids = graph.words
        num_labels, num_tokens = unary_potential.shape
        from_left = _Messages(num_labels, num_tokens)
        from_right = _Messages(num_labels, num_tokens)
        from_earlier = _Messages(num_labels, len(word_ids))
        from_later = _Messages(num_labels, len(word_ids))
        evidence = unary_potential.copy()
        is_dirty = np.ones(num_tokens, bool)
        while len(active := np.flatnonzero(is_dirty)):
            was_dirty = is_dirty
            is_dirty = np.zeros(num_tokens, bool)
            for messages, potential, direction in (
                (from_left, chain_potential.T, 1),
                (from_right, chain_potential, -1),
            ):
                senders = active[
                    (active + direction >= 0) & (active + direction < num_tokens)
                ]
                new_values = _normalize_columns(
                    potential @ _compute_belief(senders, evidence, messages.values)
                )
                changed, damped = messages.send(senders + direction, new_values)
                is_dirty[senders[changed] + direction] = is_dirty[senders[damped]] = (
                    True
                )

            is_affected = was_dirty | is_dirty
            edges = np.flatnonzero(
                np.isin(word_ids, word_ids[is_affected[earlier] | is_affected[later]])
            )
            for messages, indices, senders, receivers in (
                (from_earlier, edges, earlier[edges], later[edges]),
                (from_later, edges[::-1], later[edges[::-1]], earlier[edges[::-1]]),
            ):
                sender_evidence = _compute_belief(
                    senders, unary_potential, from_left.values, from_right.values
                )
                changed, damped = messages.send(
                    indices,
                    _propagate_chain_messages(
                        skip_potential, sender_evidence, senders, receivers
                    ),
                )
                is_dirty[receivers[changed]] = is_dirty[senders[damped]] = True
            evidence[:, earlier[edges]] = unary_potential[:, earlier[edges]]
            evidence[:, later[edges]] = (
                unary_potential[:, later[edges]] * from_earlier.values[:, edges]
            )
            evidence[:, earlier[edges]] *= from_later.values[:, edges]
        forward = evidence * from_left.values
        backward = evidence * from_right.values
        marginals = _normalize_columns(forward * from_right.values)
        skip_ends = (
            marginals[:, earlier] / from_later.values,
            marginals[:, later] / from_earlier.values,
        )
        return _Beliefs(marginals, (forward[:, :-1], backward[:, 1:]), skip_ends)


def _compute_belief(token_indices: np.ndarray, *factors: np.ndarray) -> np.ndarray:
    return math.prod(factor.take(token_indices, axis=1) for factor in factors)


def _propagate_chain_messages(
    potential: np.ndarray,
    sender_evidence: np.ndarray,
    senders: np.ndarray,
    receivers: np.ndarray,
) -> np.ndarray:
    """Compute the message on each edge of a set of chains from all upstream senders' evidence.

    Each edge multiplies the message by a matrix. The prefix products along each chain are computed
    by recursive doubling, so the number of steps is logarithmic in the chain length.
    """
    chain_starts, chain_sizes = split_at_boundaries(senders[1:] != receivers[:-1])
    ranks = np.arange(len(senders)) - chain_starts.repeat(chain_sizes)[: len(senders)]
    products = (
        potential * _normalize_columns(sender_evidence.astype(float)).T[:, None, :]
    )
    stride = 1
    while len(edges := np.flatnonzero(ranks >= stride)):
        combined = products[edges] @ products[edges - stride]
        products[edges] = combined / combined.sum(axis=(1, 2), keepdims=True)
        stride *= 2
    return _normalize_columns(products.sum(axis=2).T)


def _normalize_columns(matrix: np.ndarray) -> np.ndarray:
    matrix *= 1 / matrix.sum(axis=0)
    return matrix


def _pairs(
    weights: np.ndarray, left_beliefs: np.ndarray, right_beliefs: np.ndarray
) -> np.ndarray:
    """Return the expected number of edges with each pair of labels."""
    potential = np.exp(weights)
    left_beliefs = _normalize_columns(left_beliefs)
    right_beliefs = _normalize_columns(right_beliefs)
    normalizers = (left_beliefs * (potential @ right_beliefs)).sum(axis=0)
    return potential * ((left_beliefs / normalizers) @ right_beliefs.T)


def _apply_adagrad_step(
    weights: np.ndarray,
    accumulator: np.ndarray,
    rows: np.ndarray | slice,
    gradient: np.ndarray,
) -> None:
    accumulator[rows] += gradient**2
    weights[rows] += _LEARNING_RATE * gradient / np.sqrt(accumulator[rows])
