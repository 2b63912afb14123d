"""Single-pass least-squares regression.

Spark computes the covariance matrix of all columns, and the normal equations are solved on the
driver. The same statistics cover every feature subset, so comparing models needs no extra pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from squadlake.functions.numbers import EPSILON

# Features are collinear (no unique fit) if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model: intercept, feature weights and training mean squared error."""

    intercept: float
    weights: dict[str, float]
    n_examples: int
    training_mse: float

    def prediction(self) -> Column:
        return sum(
            (F.col(name) * w for name, w in self.weights.items()), F.lit(self.intercept)
        )

    def terms(self) -> dict[str, float]:
        """Return the intercept and the weights, keyed by name."""
        return {"intercept": self.intercept, **self.weights}

    def information_criterion(self) -> float:
        """Return the Bayesian information criterion (BIC). Lower is better."""
        n = self.n_examples
        return n * math.log(max(self.training_mse, EPSILON)) + len(
            self.terms()
        ) * math.log(n)


@dataclass(frozen=True)
class Moments:
    """The row count, means and covariance matrix of a set of columns."""

    names: tuple[str, ...]
    count: int
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Moments:
        """Compute the moments of ``columns``, which must not contain nulls."""
        pairs = list(combinations_with_replacement(range(len(columns)), 2))
        count, means, pair_covariances = df.selectExpr(
            "count(*)",
            f"array({', '.join(f'avg(double({name}))' for name in columns)})",
            f"array({', '.join(f'covar_pop({columns[i]}, {columns[j]})' for i, j in pairs)})",
        ).first()
        covariances = np.zeros((len(columns), len(columns)))
        for (i, j), covariance in zip(pairs, pair_covariances):
            covariances[i, j] = covariances[j, i] = covariance or 0.0
        return cls(
            tuple(columns),
            count,
            np.array([mean or 0.0 for mean in means]),
            covariances,
        )

    def spread(self, name: str) -> float:
        """Return a column's standard deviation, or 0 if it is constant up to rounding error."""
        index = self.names.index(name)
        stddev = math.sqrt(max(self.covariances[index, index], 0.0))
        return stddev if stddev > 1e-12 * abs(self.means[index]) else 0.0

    def varying(self, columns: Sequence[str]) -> list[str]:
        """Return the columns that are not constant."""
        return [name for name in columns if self.spread(name)]

    def fit(
        self, label: str, features: Sequence[str], ridge: float = 0.0
    ) -> LinearModel | None:
        """Fit a least-squares model, or return ``None`` if there is no unique solution.

        ``ridge`` is the L2 penalty on the weights of the standardised features.
        """
        if not self.count or self.varying(features) != list(features):
            return None
        x = [self.names.index(name) for name in features]
        y = self.names.index(label)
        stddevs = np.array([self.spread(name) for name in features])
        cov_xx = self.covariances[np.ix_(x, x)]
        cov_xy = self.covariances[x, y]
        correlations = cov_xx / np.outer(stddevs, stddevs) + ridge * np.eye(len(x))
        if x and np.linalg.eigvalsh(correlations)[0] < _COLLINEARITY_TOLERANCE:
            return None
        weights = np.linalg.solve(correlations, cov_xy / stddevs) / stddevs
        return LinearModel(
            intercept=float(self.means[y] - weights @ self.means[x]),
            weights=dict(zip(features, weights.tolist())),
            n_examples=self.count,
            training_mse=float(
                self.covariances[y, y] - weights @ (2 * cov_xy - cov_xx @ weights)
            ),
        )
