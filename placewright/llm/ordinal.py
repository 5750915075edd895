"""Cumulative-link (proportional odds) regression on hashed text features.

All grades share one weight per feature and differ only in ordered thresholds:
P(grade > g) = sigmoid(weights . features - threshold of g). With two grades this is logistic regression.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placewright.llm.batches import (
    lengths_to_offsets,
    releasing_memory,
    iter_slices,
    temp_column_name,
    sanitized_text,
    with_batch_columns,
)
from placewright.llm.fitting import Sample, minimize

HASH_BITS = 22
_ITERATIONS = 100
_MIN_LIFT = 8


class Features(NamedTuple):
    """A sparse matrix with one row per text: entries per row (`sizes`), column indices (`slots`) and `values`."""

    sizes: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @classmethod
    def counted(
        cls, num_texts: int, occurrences: list[tuple[np.ndarray, np.ndarray]]
    ) -> "Features":
        """Build a matrix of hashed feature counts from (text indices, 64-bit hashes) array pairs."""
        keys = [
            rows << HASH_BITS | (hashes >> (64 - HASH_BITS)).view(np.int64)
            for rows, hashes in occurrences
        ]
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        slots = (unique_keys & ((1 << HASH_BITS) - 1)).astype(np.int32)
        return cls(
            np.bincount(unique_keys >> HASH_BITS, minlength=num_texts), slots, counts
        )

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum `entries` by row, given one value per stored matrix entry."""
        sums = np.zeros(len(self.sizes), entries.dtype)
        is_nonempty = self.sizes > 0
        sums[is_nonempty] = np.add.reduceat(
            entries, lengths_to_offsets(self.sizes)[:-1][is_nonempty]
        )
        return sums


Featurize = Callable[[pa.Array], Features]


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: ascending `grades`, the `thresholds` between them, and non-zero `weights` with their `slots`."""

    featurize: Featurize
    grades: list[float]
    thresholds: list[float]
    slots: np.ndarray
    weights: np.ndarray

    def scorer(self) -> Callable[[pa.Array], list[np.ndarray]]:
        """Return a function that computes each text's latent score, on the same scale as the thresholds."""
        weights = np.zeros(1 << HASH_BITS, np.float32)
        weights[self.slots] = self.weights

        def score(texts: pa.Array) -> list[np.ndarray]:
            features = self.featurize(texts)
            return [
                features.row_sums(
                    np.multiply(
                        weights[features.slots], features.values, dtype=np.float64
                    )
                )
            ]

        return score


def predict(
    docs: DataFrame,
    model: OrdinalModel,
    expected_col: str,
    tail_col: str,
    min_grade: float,
) -> DataFrame:
    """Score each full text, adding its expected grade as `expected_col` and P(grade >= `min_grade`) as `tail_col`."""
    score_col = temp_column_name()
    scored = with_batch_columns(
        docs, sanitized_text(), f"{score_col} double", model.scorer
    )
    # P(grade >= g) for each grade g.
    probs: list[Column] = [
        F.lit(1.0),
        *(
            1 / (1 + F.exp(threshold - F.col(score_col)))
            for threshold in model.thresholds
        ),
    ]
    increments = np.diff(model.grades, prepend=0).tolist()
    tail_probs = [
        prob for grade, prob in zip(model.grades, probs) if grade >= min_grade
    ]
    mean = sum(increment * prob for increment, prob in zip(increments, probs))
    return scored.withColumns(
        {expected_col: mean, tail_col: tail_probs[0] if tail_probs else F.lit(0.0)}
    ).drop(score_col)


@releasing_memory()
def fit_ordinal(
    sample: Sample,
    featurize: Featurize,
    sparsity: float,
    default_grade: float,
    only_raising: bool = False,
    ridge: float = 0.01,
) -> OrdinalModel:
    """Fit weights and thresholds by maximum likelihood, with L1 (`sparsity`) and L2 (`ridge`) regularization.

    Features are scaled by their log-count ratio between texts above and below the mean grade, so discriminative
    features are penalized least (Wang and Manning, "Baselines and bigrams", 2012). With `only_raising`, only features
    that are far more common in high grades are used, and weights must be non-negative. If the sample has a single
    grade, the model always predicts it; if the sample is empty, the model predicts `default_grade`.
    """
    grades, levels = np.unique(sample.labels.astype(float), return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(
            featurize,
            grades.tolist() or [float(default_grade)],
            [],
            np.empty(0, int),
            np.empty(0),
        )
    features = Features(
        *map(np.concatenate, zip(*map(featurize, iter_slices(sample.texts))))
    )
    row_weights = sample.weights / sample.weights.mean()
    slots, scales = _select_informative_features(
        features, levels > np.average(levels, weights=row_weights), only_raising
    )
    design = _project_features(features, slots, scales)
    num_thresholds = len(grades) - 1

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        spacing = params[:num_thresholds]
        weights = params[num_thresholds:]
        scores = design.row_sums(weights[design.slots] * design.values)
        loss, score_grad, threshold_grad = negative_log_likelihood(
            scores, _ordered_thresholds(spacing), levels, row_weights
        )
        spacing_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, _sigmoid(spacing[1:])
        )
        weight_grad = np.bincount(
            design.slots,
            np.repeat(score_grad, design.sizes) * design.values,
            len(slots),
        )
        return loss + ridge / 2 * (weights**2).sum(), np.append(
            spacing_grad, weight_grad + ridge * weights
        )

    penalties = np.append(np.zeros(num_thresholds), np.full(len(slots), sparsity))
    solution = minimize(
        objective,
        np.zeros(len(penalties)),
        _ITERATIONS,
        penalties,
        nonnegative=only_raising,
    )
    is_nonzero = solution[num_thresholds:] != 0
    weights = (solution[num_thresholds:] * scales)[is_nonzero]
    return OrdinalModel(
        featurize,
        grades.tolist(),
        _ordered_thresholds(solution[:num_thresholds]).tolist(),
        slots[is_nonzero],
        weights,
    )


def negative_log_likelihood(
    scores: np.ndarray,
    thresholds: np.ndarray,
    levels: np.ndarray,
    row_weights: np.ndarray,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the weighted loss and its gradients for scores and thresholds. `levels` holds each row's grade index."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower = edges[levels] - scores
    upper = edges[levels + 1] - scores
    # Avoid catastrophic cancellation: sigmoid(upper) - sigmoid(lower) = sigmoid(upper) * sigmoid(-lower) * width.
    width = -np.expm1(-np.maximum(np.diff(edges), 1e-12))[levels]
    losses = np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(width)
    upper_grad = row_weights * (1 - 1 / width - _sigmoid(-upper))
    lower_grad = row_weights * (1 / width - 1 + _sigmoid(lower))
    edge_grad = np.bincount(levels, lower_grad, len(edges)) + np.bincount(
        levels + 1, upper_grad, len(edges)
    )
    return (row_weights * losses).sum(), -(lower_grad + upper_grad), edge_grad[1:-1]


def _select_informative_features(
    features: Features, is_high: np.ndarray, only_raising: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return informative slots seen in multiple texts and their absolute smoothed log-count ratios (high vs. low)."""
    counts = np.zeros((2, 1 << HASH_BITS), np.int32)
    for class_counts, row_mask in zip(counts, (~is_high, is_high)):
        np.add.at(
            class_counts,
            features.slots[np.repeat(row_mask, features.sizes)],
            np.int32(1),
        )
    slots = np.flatnonzero(counts[0] + counts[1] > 1)
    low, high = counts[:, slots]
    prior = (high.sum() + 1) / (high.sum() + low.sum() + 2)
    log_ratios = np.log((high + prior) / prior) - np.log(
        (low + 1 - prior) / (1 - prior)
    )
    is_selected = log_ratios > np.log(_MIN_LIFT) if only_raising else log_ratios != 0
    return slots[is_selected], np.abs(log_ratios[is_selected])


def _project_features(
    features: Features, slots: np.ndarray, scales: np.ndarray
) -> Features:
    """Select the columns in `slots`, scale them and reindex them from 0."""
    slot_to_column = np.full(1 << HASH_BITS, -1, np.int32)
    slot_to_column[slots] = np.arange(len(slots))
    mask = slot_to_column[features.slots] >= 0
    columns = slot_to_column[features.slots[mask]].astype(np.int64)
    return Features(
        features.row_sums(mask.astype(np.int32)),
        columns,
        features.values[mask] * scales[columns],
    )


def _ordered_thresholds(spacing: np.ndarray) -> np.ndarray:
    """Map unconstrained parameters to increasing thresholds: the first threshold, then softplus increments."""
    return np.cumsum(np.append(spacing[0], np.logaddexp(0, spacing[1:])))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
