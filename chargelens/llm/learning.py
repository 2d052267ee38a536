"""Utilities for drawing bounded training samples and fitting small models to them."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargelens.operators.joins import lookup_join
from chargelens.storage.scratch import materialize_with_metrics

_HASH_BUCKETS = 2**52
_NEWTON_STEPS = 50
_MAX_STEP_HALVINGS = 40


def bounded_sample(rows: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows by content hash, independent of partitioning."""
    sample_key = _uniform_hash(rows)
    return (
        _downsample(rows, sample_key, F.lit(rows.count()), max_rows)
        .orderBy(sample_key)
        .limit(max_rows)
    )


def balanced_sample(rows: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Return a stratified `bounded_sample` with an equal quota for each non-null value of ``label_col``.

    The added ``weight`` column is the number of input rows that each sampled row represents.
    """
    label_counts_df, metrics = materialize_with_metrics(
        rows.where(F.isnotnull(label_col))
        .groupBy(label_col)
        .agg(F.count("*").alias("_size")),
        labels=F.count("*"),
    )
    sample_key = _uniform_hash(rows)
    quota = max_rows // max(metrics["labels"], 1)
    return (
        _downsample(
            lookup_join(rows, label_counts_df, [label_col]),
            sample_key,
            F.col("_size"),
            quota,
        )
        .withColumn(
            "_place",
            F.row_number().over(Window.partitionBy(label_col).orderBy(sample_key)),
        )
        .where(F.col("_place") <= quota)
        .select(
            *rows.columns,
            F.greatest(F.col("_size") / max(quota, 1), F.lit(1.0)).alias("weight")
        )
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability) - np.log1p(-probability)


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    prior: np.ndarray,
    pull: float,
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression with Newton's method and return its coefficients and loss.

    ``targets`` are probabilities. ``pull`` is the L2 regularization strength, which shrinks the
    coefficients toward ``prior``. With no examples, the coefficients equal ``prior``.
    """

    def compute_loss(coefficients: np.ndarray) -> float:
        log_odds = features @ coefficients
        penalty = pull / 2 * np.sum((coefficients - prior) ** 2)
        return float(
            weights @ (np.logaddexp(0, log_odds) - targets * log_odds) + penalty
        )

    coefficients, loss = prior, compute_loss(prior)
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (predicted - targets)) + pull * (
            coefficients - prior
        )
        hessian = (features.T * (weights * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + pull * np.eye(len(prior)), gradient)
        candidates = (
            coefficients - step / 2**halvings for halvings in range(_MAX_STEP_HALVINGS)
        )
        new_coefficients = next(
            (candidate for candidate in candidates if compute_loss(candidate) < loss),
            None,
        )
        if new_coefficients is None or gradient @ step < 1e-8:
            break
        coefficients, loss = new_coefficients, compute_loss(new_coefficients)
    return coefficients, loss


def _uniform_hash(rows: DataFrame) -> Column:
    return F.pmod(F.xxhash64(*rows.columns), F.lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def _downsample(
    rows: DataFrame, sample_key: Column, row_count: Column, quota: int
) -> DataFrame:
    """Prefilter ``row_count`` rows to about twice ``quota`` to bound the shuffle, then deduplicate."""
    return rows.where(sample_key * row_count <= 2 * quota + 16).distinct()
