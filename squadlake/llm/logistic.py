"""Logistic regression on a bounded number of sparse examples."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from squadlake.llm.arrays import owners

_NEWTON_STEPS = 40
_GRADIENT_STEPS = 30
_LOSS_TOLERANCE = 1e-3


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def log_loss(margins: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the per-example log loss for targets in [0, 1]."""
    return np.logaddexp(0, margins) - targets * margins


@dataclass(frozen=True)
class Examples:
    """A sparse matrix in coordinate (COO) format: a row, feature slot and value per entry."""

    count: int
    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, lengths: np.ndarray, slots: np.ndarray, values: np.ndarray) -> Examples:
        """Build a matrix from per-example entry counts and the concatenated slots and values."""
        return cls(
            len(lengths), owners(lengths), slots.astype(np.intp), values.astype(float)
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the log-odds of each example."""
        return np.bincount(self.rows, weights[self.slots] * self.values, self.count)

    def per_slot(
        self, row_weights: np.ndarray, num_slots: int, power: int = 1
    ) -> np.ndarray:
        """Sum ``values ** power`` for each feature slot, weighted by ``row_weights``."""
        values = self.values if power == 1 else self.values**power
        return np.bincount(self.slots, row_weights[self.rows] * values, num_slots)


def _solve_conjugate_gradient(
    matvec: Callable, diagonal: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = wanted`` using preconditioned conjugate gradients."""
    solution = np.zeros_like(wanted)
    residual = wanted
    direction = wanted / diagonal
    initial_rho = rho = residual @ direction
    for _ in range(_GRADIENT_STEPS):
        if rho <= initial_rho * 1e-3:
            break
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        prev_rho = rho
        rho = residual @ (residual / diagonal)
        direction = residual / diagonal + rho / prev_rho * direction
    return solution


def fit(
    examples: Examples,
    targets: np.ndarray,
    penalty: np.ndarray,
    sample_weight: np.ndarray | float = 1.0,
    expected: np.ndarray | float = 0.0,
    start: np.ndarray | None = None,
) -> np.ndarray:
    """Fit weights that minimise the log loss using Newton's method. Targets may be soft labels.

    ``penalty`` is a positive L2 coefficient per slot that shrinks each weight toward its prior
    mean, ``expected``. With no examples, the result is therefore the prior mean.
    """
    num_slots = len(penalty)

    def compute_loss(weights: np.ndarray) -> float:
        losses = sample_weight * log_loss(examples.margins(weights), targets)
        return losses.sum() + penalty @ (weights - expected) ** 2 / 2

    def compute_newton_step(weights: np.ndarray) -> np.ndarray:
        probs = sigmoid(examples.margins(weights))
        errors = sample_weight * (targets - probs)
        curvature = sample_weight * probs * (1 - probs)
        return _solve_conjugate_gradient(
            lambda x: examples.per_slot(curvature * examples.margins(x), num_slots)
            + penalty * x,
            examples.per_slot(curvature, num_slots, 2) + penalty,
            examples.per_slot(errors, num_slots) + penalty * (expected - weights),
        )

    weights = np.zeros(num_slots) + expected if start is None else start
    loss = compute_loss(weights)
    for _ in range(_NEWTON_STEPS):
        step = compute_newton_step(weights)
        while (new_loss := compute_loss(weights + step)) > loss and np.abs(
            step
        ).max() > 1e-9:
            step /= 2
        weights, improvement, loss = weights + step, loss - new_loss, new_loss
        if improvement <= _LOSS_TOLERANCE * loss:
            break
    return weights
