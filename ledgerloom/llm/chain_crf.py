"""A linear-chain conditional random field with binary labels, vectorized over a batch of chains.

Based on Lafferty, McCallum and Pereira, "Conditional random fields" (2001). With two labels, each
message in the forward-backward algorithm is a scalar: the log-odds of label 1.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np


class ChainBatch:
    """Indices for chains of the given positive lengths, stored contiguously in one array."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.starts = lengths.cumsum() - lengths
        self.positions = np.arange(lengths.sum()) - np.repeat(self.starts, lengths)
        order = np.argsort(self.positions, kind="stable")
        self.later_items = order[len(lengths) :]
        # Item indices grouped by position in the chain, starting from the second position.
        self.steps = np.split(order, np.bincount(self.positions).cumsum())[1:-1]


@dataclass(frozen=True)
class ChainCrf:
    """A CRF scoring label 1 as `features @ weights` and label a to b as `transitions[a, b]`."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        chains: ChainBatch,
        l2_penalty: float = 1.0,
    ) -> ChainCrf:
        """Maximise the log-likelihood minus `l2_penalty` / 2 times the squared parameter norm."""

        def unpack(params: np.ndarray) -> ChainCrf:
            return cls(params[:-4], params[-4:].reshape(2, 2))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            loss, gradient = unpack(params).loss(features, labels, chains)
            return (
                loss + l2_penalty * (params @ params) / 2,
                gradient + l2_penalty * params,
            )

        return unpack(_minimise(objective, np.zeros(features.shape[1] + 4)))

    def marginals(self, features: np.ndarray, chains: ChainBatch) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its entire chain."""
        _, forward, backward = self._messages(features, chains)
        return np.exp(-np.logaddexp(0, -forward - backward))

    def loss(
        self, features: np.ndarray, labels: np.ndarray, chains: ChainBatch
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood and its gradient (weights, then transitions)."""
        scores, forward, backward = self._messages(features, chains)
        log_odds = forward + backward
        tail_idx = chains.later_items
        start_idx = chains.starts
        # Compute log-probabilities of the four label pairs for each item and its predecessor.
        previous = forward[tail_idx - 1]
        current = (scores + backward)[tail_idx]
        pair_logp = np.stack(
            [np.zeros(len(tail_idx)), current, previous, previous + current]
        )
        pair_logp += self.transitions.reshape(4, 1)
        pair_logp -= pair_logp.max(axis=0)
        pair_logp -= np.log(np.exp(pair_logp).sum(axis=0))
        pair_labels = 2 * labels[tail_idx - 1] + labels[tail_idx]
        unary_logp = labels * log_odds - np.logaddexp(0, log_odds)
        conditional_logp = (
            pair_logp[pair_labels, np.arange(len(tail_idx))] - unary_logp[tail_idx - 1]
        )
        errors = np.exp(-np.logaddexp(0, -log_odds)) - labels
        pair_errors = np.exp(pair_logp).sum(axis=1) - np.bincount(
            pair_labels, minlength=4
        )
        gradient = np.append(errors.astype(features.dtype) @ features, pair_errors)
        return -(unary_logp[start_idx].sum() + conditional_logp.sum()), gradient

    def _messages(
        self, features: np.ndarray, chains: ChainBatch
    ) -> tuple[np.ndarray, ...]:
        """Return unary scores, forward messages (including those scores) and backward messages."""
        scores = (features @ self.weights.astype(features.dtype)).astype(np.float64)
        forward = scores.copy()
        backward = np.zeros(len(scores))
        for idx in chains.steps:
            forward[idx] += _compute_message(forward[idx - 1], self.transitions)
        for idx in reversed(chains.steps):
            backward[idx - 1] = _compute_message(
                backward[idx] + scores[idx], self.transitions.T
            )
        return scores, forward, backward


def _compute_message(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute the log-odds message passed from an item to its neighbour."""
    label_scores = np.logaddexp(transitions[0], log_odds[:, None] + transitions[1])
    return label_scores[:, 1] - label_scores[:, 0]


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    tolerance: float = 1e-5,
) -> np.ndarray:
    """Minimise a convex function to a relative `tolerance` using L-BFGS with backtracking."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=30)
    scale = 1 / max(1, np.linalg.norm(gradient))
    while True:
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        step = scale * step
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step = (
                step
                + (alpha - grad_delta @ step / (param_delta @ grad_delta)) * param_delta
            )
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= tolerance * loss or step @ grad_delta <= 0:
            return params
        history.append((step, grad_delta))
        scale = step @ grad_delta / (grad_delta @ grad_delta)
