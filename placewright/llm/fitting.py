"""Shared classifier training utilities: size-limited sampling and an L-BFGS optimizer."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placewright.llm.batches import sanitized_text
from placewright.scratch import materialize

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_MAX_LABELS = 500
_CURVATURE_PAIRS = 8
_MIN_IMPROVEMENT = 1e-5


@dataclass(frozen=True)
class SampleLimits:
    """Maximum rows and text bytes in a training sample. Texts larger than half the byte limit are skipped."""

    rows: int = 8_000
    bytes: int = 16 << 20


@dataclass(frozen=True)
class Sample:
    """Untruncated texts with labels and sample weights (the number of labelled documents each text represents)."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray


def draw_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> Sample:
    """Draw a deterministic sample of the documents in `labels` (doc_id, `label_col`), as class-balanced as possible.

    Ids are sampled before the join to the texts, so the corpus is scanned once and not shuffled. Rows with a null id,
    label or text are dropped. The sample is deduplicated on (text, label), and a duplicate id uses its minimum text.
    """
    labelled = labels.select("doc_id", F.col(label_col).alias("label")).dropna()
    counts = dict(labelled.groupBy("label").count().take(_MAX_LABELS + 1))
    if len(counts) > _MAX_LABELS:
        raise ValueError(f"{label_col} has more than {_MAX_LABELS} values")
    if not counts:
        return Sample(pa.array([], pa.string()), np.empty(0), np.empty(0))
    # A uniform draw times the label count approximates the rank within a label, so sorting by it interleaves labels.
    label_count = F.create_map(*map(F.lit, chain(*counts.items())))[F.col("label")]
    ranked = labelled.withColumn(
        "turn", (F.xxhash64("doc_id", "label") / 2.0**64 + 0.5) * label_count
    )
    sampled_ids = ranked.distinct().orderBy("turn").limit(limits.rows)
    texts = docs.filter(F.octet_length("text") <= limits.bytes // 2).select(
        "doc_id", sanitized_text().alias("text")
    )
    matched = texts.join(F.broadcast(sampled_ids), "doc_id")
    candidates = materialize(
        matched.groupBy("turn", "label").agg(F.min("text").alias("text"))
    )

    sizes = sorted(candidates.select("turn", F.octet_length("text")).collect())
    cumulative_bytes = accumulate(size for _, size in sizes)
    max_rank = max(
        (
            rank
            for (rank, _), total in zip(sizes, cumulative_bytes)
            if total <= limits.bytes
        ),
        default=-1.0,
    )
    rows = candidates.filter(F.col("turn") <= max_rank).collect()
    examples = dict.fromkeys((row.text, row.label) for row in sorted(rows))
    sampled_labels = np.array([label for _, label in examples])
    classes, class_idx, sampled_counts = np.unique(
        sampled_labels, return_inverse=True, return_counts=True
    )
    weights = np.array([counts[value] for value in classes]) / sampled_counts
    return Sample(
        pa.array([text for text, _ in examples], pa.string()),
        sampled_labels,
        weights[class_idx],
    )


def minimize(
    objective: Objective,
    x: np.ndarray,
    max_iter: int,
    l1: np.ndarray | float = 0.0,
    nonnegative: bool = False,
) -> np.ndarray:
    """Minimize a smooth `objective`, which returns its value and gradient, plus an L1 penalty weighted by `l1`.

    Uses orthant-wise L-BFGS, or OWL-QN (Andrew and Gao, "Scalable training of L1-regularized log-linear
    models", 2007): a penalized coordinate that would change sign within a step is clipped to zero. With
    `nonnegative`, it can only move from zero in the positive direction.
    """

    def evaluate(point: np.ndarray) -> tuple[float, np.ndarray]:
        smooth_loss, smooth_grad = objective(point)
        return smooth_loss + (l1 * np.abs(point)).sum(), smooth_grad

    penalized = np.asarray(l1) > 0
    # The gradient must exceed this threshold to move a coordinate below zero.
    grad_threshold = np.where(penalized & nonnegative, np.inf, l1)
    history: deque[tuple[np.ndarray, np.ndarray, float]] = deque(
        maxlen=_CURVATURE_PAIRS
    )
    loss, grad = evaluate(x)
    for _ in range(max_iter):
        pseudo_grad = np.where(
            x == 0, grad - np.clip(grad, -l1, grad_threshold), grad + l1 * np.sign(x)
        )
        if not pseudo_grad.any():
            break
        step = -_apply_inverse_hessian(pseudo_grad, history)
        step[penalized & (x == 0) & (step * pseudo_grad >= 0)] = 0
        while True:
            trial_x = np.where(penalized & ((x + step) * x < 0), 0, x + step)
            trial_loss, trial_grad = evaluate(trial_x)
            if trial_loss <= loss + 1e-4 * _dot(pseudo_grad, trial_x - x):
                break
            step /= 2
        delta_x = trial_x - x
        delta_grad = trial_grad - grad
        if (curvature := _dot(delta_x, delta_grad)) > 1e-12:
            history.append((delta_x, delta_grad, curvature))
        improvement = (loss - trial_loss) / max(1.0, abs(loss))
        x, loss, grad = trial_x, trial_loss, trial_grad
        if improvement < _MIN_IMPROVEMENT:
            break
    return x


def _apply_inverse_hessian(grad: np.ndarray, history: deque) -> np.ndarray:
    """Multiply `grad` by the inverse Hessian approximated from `history` (the L-BFGS two-loop recursion)."""
    if not history:
        return grad / np.sqrt(_dot(grad, grad))
    result, alphas = grad.copy(), []
    for delta_x, delta_grad, curvature in reversed(history):
        alphas.append(_dot(delta_x, result) / curvature)
        result -= alphas[-1] * delta_grad
    _, delta_grad, curvature = history[-1]
    result *= curvature / _dot(delta_grad, delta_grad)
    for delta_x, delta_grad, curvature in history:
        result += (alphas.pop() - _dot(delta_grad, result) / curvature) * delta_x
    return result


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute the dot product without BLAS, whose threading overhead outweighs the speedup at this size."""
    return np.einsum("i,i", a, b)
