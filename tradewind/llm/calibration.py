"""Shared classifier utilities: bounded sampling of labelled documents and probability calibration."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, tanh, xxhash64

from tradewind.llm.tables import select_texts
from tradewind.operators.joins import union_all
from tradewind.session import Materializer

_L2_PENALTY = 1e-3


def sample_labelled_documents(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_per_label: int,
    materialize: Materializer,
) -> DataFrame:
    """Sample up to ``max_per_label`` full documents per label, selected deterministically by a hash of ``doc_id``.

    ``labels_df`` has ``doc_id`` and ``label``. Labels other than 0 and 1, conflicting labels and labels with
    no matching document are ignored. Duplicate IDs resolve to the lexicographically smallest text. The result has
    ``text``, ``label``, ``draw`` (the hash) and ``weight`` (the number of labelled documents each row represents).
    """
    texts_df = select_texts(documents_df)
    consistent_labels_df = (
        labels_df.select(col("doc_id").cast("bigint"), col("label").cast("int"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("greatest"))
        .filter(col("label") == col("greatest"))
        .select("doc_id", "label", xxhash64("doc_id").alias("draw"))
    )
    matched_labels_df = materialize(
        consistent_labels_df.join(texts_df.select("doc_id").distinct(), "doc_id")
    )
    label_counts = dict(matched_labels_df.groupBy("label").count().collect())
    sampled_labels_df = union_all(
        matched_labels_df.filter(col("label") == label)
        .orderBy("draw")
        .limit(max_per_label)
        .withColumn("weight", lit(max(label_counts.get(label, 0) / max_per_label, 1.0)))
        for label in (0, 1)
    )
    sample_df = texts_df.join(broadcast(sampled_labels_df), "doc_id")
    return materialize(
        sample_df.groupBy("draw", "label", "weight").agg(F.min("text").alias("text"))
    )


@dataclass(frozen=True)
class Calibration:
    """A logistic model that maps features to the probability of label 1."""

    intercept: float
    slopes: tuple[float, ...]

    def probability(self, features: Sequence[Column]) -> Column:
        logit = sum(
            (feature * slope for feature, slope in zip(features, self.slopes)),
            lit(self.intercept),
        )
        return (tanh(logit / 2) + 1) / 2


def calibrate(sample_df: DataFrame, features: Sequence[Column]) -> Calibration | None:
    """Fit Platt scaling on the features of a labelled sample. Return None if either class is missing."""
    rows = sample_df.select(
        "label", "weight", *(feature.cast("double") for feature in features)
    ).collect()
    if len({row[0] for row in rows}) < 2:
        return None
    data = np.array(sorted(rows))
    labels = data[:, 0]
    weights = data[:, 1] / data[:, 1].mean()
    values = data[:, 2:]
    # Label smoothing keeps the coefficients finite when the classes are perfectly separable.
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    mean = values.mean(axis=0)
    std = np.where(values.std(axis=0) > 1e-9, values.std(axis=0), 1)
    coefs = _fit_logistic_regression(
        np.column_stack([np.ones(len(rows)), (values - mean) / std]), targets, weights
    )
    slopes = coefs[1:] / std
    return Calibration(float(coefs[0] - slopes @ mean), tuple(slopes.tolist()))


def _fit_logistic_regression(
    design_matrix: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit the coefficients using Newton's method with step halving, until the loss stops decreasing."""

    def compute_loss(params: np.ndarray) -> float:
        logits = design_matrix @ params
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + _L2_PENALTY / 2 * params @ params
        )

    coefs = np.zeros(design_matrix.shape[1])
    while True:
        probs = (np.tanh(design_matrix @ coefs / 2) + 1) / 2
        hessian = (
            design_matrix.T * weights * probs * (1 - probs)
        ) @ design_matrix + _L2_PENALTY * np.eye(len(coefs))
        step = np.linalg.solve(
            hessian,
            design_matrix.T @ (weights * (probs - targets)) + _L2_PENALTY * coefs,
        )
        current_loss = compute_loss(coefs)
        while compute_loss(coefs - step) >= current_loss:
            step /= 2
            if np.abs(step).max() < 1e-9:
                return coefs
        coefs = coefs - step
