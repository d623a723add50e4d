"""A conditional random field with inference by loopy belief propagation (sum-product)."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

# A message has converged once none of its log values changes by more than this.
_TOLERANCE = 1e-3

# Messages on a cycle can oscillate indefinitely. After this many sweeps, a message's step size
# shrinks each time its update reverses direction; messages that never reverse are not damped.
_UNDAMPED_SWEEPS = 8
_DAMPING = 0.8

# Accumulate scores in blocks of this many nodes so that the sums stay in the CPU cache.
_BLOCK_NODES = 8192

Edges = tuple[np.ndarray, np.ndarray]
_Indexer = np.ndarray | slice


@dataclass(frozen=True)
class Graph:
    """A graph of nodes to be labelled.

    Attributes:
        features: one row of feature indices per node.
        edges: the left and right endpoints for each edge type. Within a type, a node appears at
            most once on each side and the edges form acyclic chains.
    """

    features: np.ndarray
    edges: Sequence[Edges]


@dataclass(frozen=True)
class RandomField:
    """CRF log potentials, indexed by (label, feature) and (edge type, left label, right label)."""

    node_weights: np.ndarray
    edge_weights: np.ndarray

    @classmethod
    def fit(
        cls,
        graph: Graph,
        labels: np.ndarray,
        shape: tuple[int, int],
        n_steps: int = 100,
        penalty: float = 0.02,
    ) -> RandomField:
        """Maximize the Bethe approximation of the likelihood. `shape` is `(n_labels, n_features)`."""
        n_labels, n_features = shape
        one_hot = np.eye(n_labels, dtype=np.float32)[:, labels]

        def count_features(
            marginals: np.ndarray, pair_counts: list[np.ndarray]
        ) -> np.ndarray:
            features = graph.features.ravel()
            per_node = graph.features.shape[1]
            by_label = [
                np.bincount(features, p.repeat(per_node), n_features) for p in marginals
            ]
            return np.concatenate([*by_label, *map(np.ravel, pair_counts)])

        def build_model(weights: np.ndarray) -> RandomField:
            nodes, edges = np.split(np.float32(weights), [n_labels * n_features])
            return cls(nodes.reshape(shape), edges.reshape(-1, n_labels, n_labels))

        def compute_loss_and_grad(weights: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, *expected = build_model(weights)._expectations(graph)
            loss = log_partition - weights @ observed + penalty / 2 * weights @ weights
            return loss, count_features(*expected) - observed + penalty * weights

        observed = count_features(
            one_hot,
            [one_hot[:, left] @ one_hot[:, right].T for left, right in graph.edges],
        )
        return build_model(
            _minimize_lbfgs(compute_loss_and_grad, (1 + observed) ** -0.5, n_steps)
        )

    def scores(self, graph: Graph) -> np.ndarray:
        """Return the log potential of each label at each node."""
        by_feature = np.ascontiguousarray(self.node_weights.T)
        scores = np.empty(
            (len(self.node_weights), len(graph.features)), self.node_weights.dtype
        )
        for start in range(0, len(graph.features), _BLOCK_NODES):
            features = graph.features[start : start + _BLOCK_NODES]
            sums = np.zeros((len(features), len(scores)), scores.dtype)
            for column in features.T:
                sums += by_feature.take(column, axis=0)
            scores[:, start : start + _BLOCK_NODES] = sums.T
        return scores

    def marginals(self, graph: Graph, scores: np.ndarray | None = None) -> np.ndarray:
        """Return each node's label probabilities. `scores` overrides the node log potentials."""
        beliefs = self.scores(graph) if scores is None else scores.copy()
        self._pass_messages(graph, beliefs)
        return _to_probabilities(beliefs)

    def _pass_messages(self, graph: Graph, beliefs: np.ndarray) -> list:
        """Add converged messages to `beliefs` and return them as (backward, forward) per edge type.

        Each sweep scans every chain to its end, forward and backward. A message is resent only if
        its source's belief has changed, so disconnected components converge independently.
        """
        channel_pairs = [
            (
                _MessageChannel(left, right, weights.T, beliefs),
                _MessageChannel(right, left, weights, beliefs),
            )
            for (left, right), weights in zip(graph.edges, self.edge_weights)
        ]
        channels = [channel for pair in channel_pairs for channel in pair]
        while any(channel.waiting for channel in channels):
            for pair in channel_pairs:
                for channel, reverse_channel in (pair, pair[::-1]):
                    updated_nodes = channel.scan(beliefs, reverse_channel.sent)
                    for other in channels:
                        other.waiting += [] if other in pair else updated_nodes
        return [(backward.sent, forward.sent) for forward, backward in channel_pairs]

    def _expectations(self, graph: Graph) -> tuple[float, np.ndarray, list[np.ndarray]]:
        """Return the log partition function, marginals and expected label pair counts by edge type."""
        beliefs = self.scores(graph)
        messages = self._pass_messages(graph, beliefs)
        marginals, log_sums = _normalize(beliefs)
        log_partition = log_sums.sum(dtype=float)
        pair_counts = []
        for ends, potential, incoming in zip(
            graph.edges, np.exp(self.edge_weights), messages
        ):
            cavities = [
                _normalize(beliefs[:, end] - message)
                for end, message in zip(ends, incoming)
            ]
            (left, left_sums), (right, right_sums) = cavities
            totals = (left * (potential @ right)).sum(axis=0)
            pair_counts.append(potential * ((left / totals) @ right.T))
            edge_terms = (
                np.log(totals)
                + left_sums
                + right_sums
                - log_sums[ends[0]]
                - log_sums[ends[1]]
            )
            log_partition += edge_terms.sum(dtype=float)
        return log_partition, marginals, pair_counts


class _MessageChannel:
    """Message-passing state for one direction of one edge type.

    `sent` holds the current messages and `waiting` the nodes scheduled to resend. Messages are
    initialized as if every source had the first label, and are always included in `beliefs`.
    """

    def __init__(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
        beliefs: np.ndarray,
    ) -> None:
        self._sources = sources
        self._targets = targets
        self._table = np.exp(weights)
        self._edge_from = np.full(beliefs.shape[1], -1)
        self._edge_from[sources] = np.arange(len(sources))
        self.sent = weights[:, :1].repeat(len(sources), axis=1)
        self.waiting = [sources]
        self._shares = np.ones(len(sources), beliefs.dtype)
        self._n_sweeps = 0
        self._headings = np.zeros(self.sent.shape, np.int8)
        is_target = np.zeros(beliefs.shape[1], beliefs.dtype)
        is_target[targets] = 1
        for belief, weight in zip(beliefs, weights[:, 0]):
            belief += weight * is_target

    def scan(
        self, beliefs: np.ndarray, reverse_messages: np.ndarray
    ) -> list[np.ndarray]:
        """Propagate updates until messages stop changing, and return the updated nodes."""
        self._n_sweeps += 1
        if not self.waiting:
            return []
        is_pending = np.zeros(len(self._sources) + 1, bool)
        is_pending[self._edge_from[np.concatenate(self.waiting)]] = True
        pending, self.waiting, updated_nodes = np.flatnonzero(is_pending[:-1]), [], []
        while len(pending):
            # If every edge is pending, as in the first sweep, a slice avoids copying the messages.
            edges = slice(None) if len(pending) == len(self._sources) else pending
            targets = self._targets[edges]
            deltas = self._news(beliefs, reverse_messages, edges)
            if self._n_sweeps > _UNDAMPED_SWEEPS:
                deltas = self._damped(deltas, pending)
            for belief, sent, delta in zip(beliefs, self.sent, deltas):
                np.add.at(belief, targets, delta)
                sent[edges] += delta
            targets = targets[np.abs(deltas, out=deltas).max(axis=0) > _TOLERANCE]
            updated_nodes += [targets] if len(targets) else []
            pending = self._edge_from[targets]
            pending = pending[pending >= 0]
        return updated_nodes

    def _news(
        self, beliefs: np.ndarray, reverse_messages: np.ndarray, edges: _Indexer
    ) -> np.ndarray:
        """Return the difference between the new and previously sent messages along `edges`."""
        cavity_beliefs = beliefs.take(self._sources[edges], axis=1)
        cavity_beliefs -= _select_columns(reverse_messages, edges)
        deltas = self._table @ _to_probabilities(cavity_beliefs)
        np.log(deltas, out=deltas)
        deltas -= _select_columns(self.sent, edges)
        return deltas

    def _damped(self, deltas: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Damp messages that have reversed direction; requeue unconverged ones for the next sweep."""
        deltas = deltas * (np.abs(deltas) > _TOLERANCE)
        prev_signs = self._headings[:, edges]
        self._headings[:, edges] = np.where(deltas == 0, prev_signs, np.sign(deltas))
        self._shares[edges[(deltas * prev_signs < 0).any(axis=0)]] *= _DAMPING
        deltas *= self._shares[edges]
        unconverged = edges[
            (self._shares[edges] < 1) & (np.abs(deltas).max(axis=0) > _TOLERANCE)
        ]
        self.waiting += [self._sources[unconverged]] if len(unconverged) else []
        return deltas


def _select_columns(values: np.ndarray, indexer: _Indexer) -> np.ndarray:
    return (
        values[:, indexer]
        if isinstance(indexer, slice)
        else values.take(indexer, axis=1)
    )


def _to_odds(scores: np.ndarray) -> np.ndarray:
    """Convert log scores to odds relative to each column's maximum, in place."""
    scores -= scores.max(axis=0)
    # Clip to keep products out of the subnormal range, where CPU arithmetic is very slow.
    return np.exp(scores.clip(-30, 0, out=scores), out=scores)


def _to_probabilities(scores: np.ndarray) -> np.ndarray:
    """Apply softmax to each column of log scores, in place."""
    odds = _to_odds(scores)
    odds /= odds.sum(axis=0)
    return odds


def _normalize(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and log-sum-exp of each column of log scores."""
    odds = _to_odds(np.copy(scores))
    totals = odds.sum(axis=0)
    odds /= totals
    return odds, scores.max(axis=0) + np.log(totals)


def _minimize_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    scales: np.ndarray,
    n_steps: int,
) -> np.ndarray:
    """Minimize with L-BFGS, starting at zero. `scales` estimates the inverse Hessian's diagonal."""
    point = np.zeros(len(scales))
    history = deque(maxlen=20)
    loss, grad = loss_fn(point)
    for _ in range(n_steps):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        step, grad_diff = history[-1] if history else (scales, np.ones(len(scales)))
        direction *= scales * (step @ grad_diff) / (grad_diff @ (scales * grad_diff))
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += step * (alpha - grad_diff @ direction / (step @ grad_diff))

        for step_size in 0.25 ** np.arange(4) / max(1, np.abs(direction).max() / 2):
            step = step_size * direction
            new_loss, new_grad = loss_fn(point + step)
            if new_loss < loss:
                break
        else:
            return point
        if step @ (new_grad - grad) > 0:
            history.append((step, new_grad - grad))
        point = point + step
        loss = new_loss
        grad = new_grad
    return point
