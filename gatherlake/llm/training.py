"""Shared classifier training utilities: fold assignment, per-class sampling and L-BFGS."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatherlake.llm.draws import seeded_hash
from gatherlake.llm.sized import materialize_with_size
from gatherlake.operators.frames import drop_nulls, union_all


class Evaluation(NamedTuple):
    """The loss, gradient and a positive approximation of the Hessian diagonal at given weights."""

    loss: float
    gradient: np.ndarray
    curvature: np.ndarray


Objective = Callable[[np.ndarray], Evaluation]


def assign_fold(num_folds: int) -> Column:
    """Assign each row a fold: the CRC-32 of its ``doc_id`` as a string, modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def sample_per_class(df: DataFrame, labels: DataFrame, per_class: int) -> DataFrame:
    """Sample ``df`` by hash, keeping at most ``per_class`` IDs for each ``label``, 0 and 1.

    IDs are sampled from ``labels`` to avoid shuffling ``df``. An ID with both labels gets label 1;
    null IDs and other labels are ignored.
    """
    valid_labels = drop_nulls(labels, "doc_id").filter("label IN (0, 1)")
    deduped = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sampled_labels = union_all(
        deduped.filter(F.col("label") == label)
        .orderBy(seeded_hash(0, "doc_id"))
        .limit(per_class)
        for label in (0, 1)
    )
    return materialize_with_size(sampled_labels, "labelled", 24).join_to(df, ["doc_id"])


def minimise(
    objective: Objective, initial_weights: np.ndarray, steps: int, tolerance: float
) -> np.ndarray:
    """Minimise a convex, positive loss with L-BFGS.

    Stops early when the relative improvement over three steps is at most ``tolerance``. Diagonal
    preconditioning by curvature lets rare features converge as fast as common ones.
    """
    weights = initial_weights
    current = objective(initial_weights)
    history = deque(maxlen=8)
    losses = deque([np.inf], maxlen=4)
    for _ in range(steps):
        step = -_apply_inverse_hessian(current.gradient, history, 1 / current.curvature)
        while (trial := objective(weights + step)).loss > current.loss + 1e-4 * (
            current.gradient @ step
        ):
            if np.abs(step := step / 3).max() < 1e-9:
                return weights
        history.append((step, trial.gradient - current.gradient))
        weights, current = weights + step, trial
        losses.append(current.loss)
        if (
            losses[0] - current.loss <= tolerance * current.loss
            or np.dot(*history[-1]) <= 0
        ):
            break
    return weights


def _apply_inverse_hessian(
    vector: np.ndarray, history: deque, preconditioner: np.ndarray
) -> np.ndarray:
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append((step @ vector) / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    vector = preconditioner * vector
    if history:
        step, grad_diff = history[-1]
        vector *= (step @ grad_diff) / (grad_diff @ (preconditioner * grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector += (alpha - (grad_diff @ vector) / (step @ grad_diff)) * step
    return vector
