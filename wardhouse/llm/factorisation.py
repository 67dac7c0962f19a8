"""A second-order factorisation machine (Rendle, 2010) for labels between 0 and 1."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-4
_FACTOR_DECAY = 1e-2


class SparseFeatures(NamedTuple):
    """A sparse matrix in coordinate (COO) format with ``rows`` rows. Feature indices are unique within each row."""

    rows: int
    row: np.ndarray
    index: np.ndarray
    value: np.ndarray

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by row, given one value per non-zero entry."""
        return np.bincount(self.row, values, self.rows)


@dataclass
class FactorisationMachine:
    """A model with a weight and a latent vector per feature. Pairwise interactions use the vectors' dot product."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    """The latent factor matrix, with one row per latent dimension and one column per feature."""

    @classmethod
    def fit(
        cls, batches: Iterable[tuple[SparseFeatures, np.ndarray]], width: int, rank: int
    ) -> Self:
        """Minimise the logistic loss with one AdaGrad step per labelled batch. With no batches, all scores are 0.5."""
        factors = np.random.default_rng(0).normal(0, 0.01, (rank, width))
        model = cls(np.zeros(1), np.zeros(width), factors)
        parameters = (model.bias, model.weights, model.factors)
        squared_grad_sums = [np.full_like(parameter, 1e-3) for parameter in parameters]
        seen = np.zeros(width, bool)
        for features, labels in batches:
            seen[features.index] = True
            for parameter, squared_grad_sum, gradient in zip(
                parameters, squared_grad_sums, model._gradients(features, labels)
            ):
                squared_grad_sum += gradient**2
                parameter -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
        model.factors[:, ~seen] = 0
        return model

    def probabilities(self, features: SparseFeatures) -> np.ndarray:
        """Predict the probability of label 1 for each row, in time linear in the number of non-zero entries."""
        return self._forward(features)[0]

    def _forward(self, x: SparseFeatures) -> tuple[np.ndarray, np.ndarray]:
        factor_sums = np.array(
            [x.row_sums(factor[x.index] * x.value) for factor in self.factors]
        )
        # The sum of all pairwise products equals (square of the sum - sum of the squares) / 2.
        sum_of_squares = x.row_sums((self.factors**2).sum(axis=0)[x.index] * x.value**2)
        logit = (
            self.bias
            + x.row_sums(self.weights[x.index] * x.value)
            + ((factor_sums**2).sum(axis=0) - sum_of_squares) / 2
        )
        return (1 + np.tanh(logit / 2)) / 2, factor_sums

    def _gradients(
        self, x: SparseFeatures, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        probabilities, factor_sums = self._forward(x)
        error = (probabilities - labels) / x.rows
        entry_grads = error[x.row] * x.value
        width = len(self.weights)
        factor_sum_grads = np.array(
            [
                np.bincount(x.index, entry_grads * factor_sum[x.row], width)
                for factor_sum in factor_sums
            ]
        )
        return (
            error.sum(),
            np.bincount(x.index, entry_grads, width) + _WEIGHT_DECAY * self.weights,
            factor_sum_grads
            + self.factors
            * (_FACTOR_DECAY - np.bincount(x.index, entry_grads * x.value, width)),
        )
