"""Sparse logistic regression with a logit pairing penalty, for samples that fit in memory."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from roadledger.llm.arrays import list_column, unpack_lists

MAX_ITERATIONS = 200
TOLERANCE = 1e-2

# A small L2 penalty spreads weight across features that always co-occur.
RIDGE_PENALTY = 0.01


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def from_lists(
        cls, columns: pa.ChunkedArray, values: pa.ChunkedArray, num_columns: int
    ) -> "SparseRows":
        (indices, offsets), (data, _) = (
            unpack_lists(lists.combine_chunks()) for lists in (columns, values)
        )
        return cls(
            np.repeat(np.arange(len(columns)), np.diff(offsets)),
            indices,
            data,
            (len(columns), num_columns),
        )

    def to_lists(self) -> tuple[pa.ListArray, pa.ListArray]:
        """Return each row's column indices and values as Arrow list arrays."""
        offsets = np.searchsorted(self.rows, np.arange(self.shape[0] + 1))
        return list_column(self.columns, offsets), list_column(
            self.values.astype(np.float32), offsets
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def minus(self, other: "SparseRows") -> "SparseRows":
        coords = np.concatenate(
            [matrix.rows << 32 | matrix.columns for matrix in (self, other)]
        )
        coords, inverse = np.unique(coords, return_inverse=True)
        values = np.bincount(inverse, np.concatenate([self.values, -other.values]))
        return SparseRows(
            *np.divmod(coords[values != 0], 1 << 32), values[values != 0], self.shape
        )

    def by_column(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each column's row indices and values."""
        order = np.argsort(self.columns, kind="stable")
        offsets = np.searchsorted(self.columns[order], np.arange(self.shape[1] + 1))
        return [
            (self.rows[order[a:b]], self.values[order[a:b]])
            for a, b in zip(offsets, offsets[1:])
        ]


def fit_paired_logistic(
    features: SparseRows,
    pair_diffs: SparseRows,
    labels: np.ndarray,
    l1_penalty: float,
    pairing_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and a bias using coordinate descent with clipped Newton steps.

    Minimises the total log loss plus ``l1_penalty * sum(weights)`` plus ``pairing_penalty`` times the squared norm
    of ``pair_diffs @ weights``. One negative pseudo-example with no features ensures that rows without features are
    classified as negative, however small the sample.
    """
    weights, bias = np.zeros(features.shape[1]), 0.0
    logits = np.zeros(len(labels))
    logit_gaps = np.zeros(pair_diffs.shape[0])
    columns = list(zip(features.by_column(), pair_diffs.by_column()))
    for _ in range(MAX_ITERATIONS):
        prev_params = np.append(weights, bias)
        probs = sigmoid(np.append(logits, bias))
        step = (labels.sum() - probs.sum() - RIDGE_PENALTY * bias) / (
            probs @ (1 - probs) + RIDGE_PENALTY
        )
        bias += (step := float(np.clip(step, -1, 1)))
        logits += step
        for feature_index, ((rows, values), (pairs, diffs)) in enumerate(columns):
            probs = sigmoid(logits[rows])
            gradient = values @ (probs - labels[rows]) + 2 * pairing_penalty * (
                diffs @ logit_gaps[pairs]
            )
            hessian = values**2 @ (probs * (1 - probs)) + 2 * pairing_penalty * (
                diffs @ diffs
            )
            step = -(gradient + l1_penalty + RIDGE_PENALTY * weights[feature_index]) / (
                hessian + RIDGE_PENALTY
            )
            if step := min(max(step, -weights[feature_index], -1), 1):
                weights[feature_index] += step
                logits[rows] += step * values
                logit_gaps[pairs] += step * diffs
        if np.abs(np.append(weights, bias) - prev_params).max() < TOLERANCE:
            break
    return weights, bias
