"""A second-order factorisation machine (Rendle, ICDM 2010) for binary classification on sparse features."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from linehouse.llm.arrays import sizes_to_offsets, offsets_to_segment_ids, concat_ranges


class SparseRows(NamedTuple):
    """A CSR matrix with no empty rows. Row ``i`` spans ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_ids: np.ndarray) -> SparseRows:
        sizes = self.bounds[row_ids + 1] - self.bounds[row_ids]
        entry_idx = concat_ranges(self.bounds[row_ids], sizes)
        return SparseRows(
            self.columns[entry_idx], self.values[entry_idx], sizes_to_offsets(sizes)
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(entry_values, self.bounds[:-1], axis=-1)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters: the interaction rank and the Adagrad settings for minimising logistic loss."""

    rank: int = 8
    steps: int = 600
    batch_rows: int = 64
    learning_rate: float = 0.1
    penalty: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class FactorisationMachine:
    """A bias, linear weights, and latent ``factors`` (rank x features) whose dot products weight feature pairs."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Compute logits in linear time, summing pairwise interactions as (square of sum - sum of squares) / 2."""
        scaled_factors = self.factors.take(rows.columns, axis=1) * rows.values
        interactions = (
            rows.sums(scaled_factors) ** 2 - rows.sums(scaled_factors**2)
        ).sum(axis=0) / 2
        return (
            self.bias
            + rows.sums(self.weights[rows.columns] * rows.values)
            + interactions
        )

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return (1 + np.tanh(self.logits(rows) / 2)) / 2

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gradients of the mean logistic loss with respect to the bias, weights and factors."""
        row_ids = offsets_to_segment_ids(rows.bounds)
        n_features = len(self.weights)
        errors = (self.probabilities(rows) - labels) / len(labels)
        entry_grads = errors[row_ids] * rows.values
        scaled_factors = self.factors.take(rows.columns, axis=1) * rows.values
        cross_terms = rows.sums(scaled_factors).take(row_ids, axis=1) - scaled_factors
        factor_grads = np.array(
            [
                np.bincount(rows.columns, entry_grads * term, n_features)
                for term in cross_terms
            ]
        )
        return (
            errors.sum(keepdims=True),
            np.bincount(rows.columns, entry_grads, n_features),
            factor_grads,
        )


def fit_factorisation_machine(
    rows: SparseRows, labels: np.ndarray, n_features: int, config: TrainingConfig
) -> FactorisationMachine:
    """Fit a model with ``n_features`` features. With no training examples, it predicts 0.5 for every row."""
    model = FactorisationMachine(
        np.zeros(1), np.zeros(n_features), np.zeros((config.rank, n_features))
    )
    if not len(labels):
        return model
    rng = np.random.default_rng(config.seed)
    model.factors[:] = rng.normal(0, 0.01, model.factors.shape)
    parameters = (model.bias, model.weights, model.factors)
    # Initialise the Adagrad accumulators above zero so that a word seen only once does not get a full-size update.
    accumulators = [np.full_like(parameter, 1e-2) for parameter in parameters]
    for _ in range(config.steps):
        batch = rng.integers(len(labels), size=config.batch_rows)
        gradients = model.gradients(rows.take(batch), labels[batch])
        for parameter, gradient, accumulator in zip(
            parameters, gradients, accumulators
        ):
            gradient += config.penalty * parameter
            accumulator += gradient**2
            parameter -= config.learning_rate * gradient / np.sqrt(accumulator)
    return model
