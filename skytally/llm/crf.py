"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF)."""

from typing import NamedTuple

import numpy as np


class Posterior(NamedTuple):
    """Per-position forward-backward results, with rows rescaled for numerical stability."""

    factors: np.ndarray
    forward: np.ndarray
    backward: np.ndarray
    moves: np.ndarray

    @property
    def marginals(self) -> np.ndarray:
        """The probability of each label at each position."""
        return _normalize_rows(self.forward * self.backward)

    def expected_moves(self, positions: np.ndarray) -> np.ndarray:
        """Return the expected counts of label-to-label transitions into the given positions."""
        source = self.forward[positions - 1]
        target = (self.factors * self.backward)[positions]
        normalizers = (source @ self.moves * target).sum(axis=1, keepdims=True)
        return self.moves * (source.T @ (target / normalizers))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / (matrix @ np.ones((matrix.shape[1], 1)))


def forward_backward(
    scores: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> Posterior:
    """Compute label posteriors for the sequences that `bounds` delimits in the rows of `scores`.

    `scores` has a column for each label, and `transitions[a, b]` scores label b after label a.
    Step t processes position t of every sequence that is long enough.
    """
    factors = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=np.float64)
    transition_factors = np.exp(transitions)
    lengths = np.diff(bounds)
    starts = bounds[:-1][np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
    rows_by_step = [starts[:count] + step for step, count in enumerate(active_counts)]

    forward = _normalize_rows(factors)
    backward = np.ones_like(factors)
    for rows in rows_by_step[1:]:
        forward[rows] = _normalize_rows(
            forward.take(rows - 1, 0) @ transition_factors * factors.take(rows, 0)
        )
    for rows in reversed(rows_by_step[1:]):
        backward[rows - 1] = _normalize_rows(
            factors.take(rows, 0) * backward.take(rows, 0) @ transition_factors.T
        )
    return Posterior(factors, forward, backward, transition_factors)
