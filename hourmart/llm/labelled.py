"""Shared text classifier utilities: bounded training samples and score calibration."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourmart.storage.scratch import materialize

NUM_FOLDS = 5
NEWTON_STEPS = 40
L2_PENALTY = 1e-3


def is_held_out(id_col: str = "doc_id") -> Column:
    """Flag a deterministic 20% of ids as the holdout set for measuring accuracy."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % NUM_FOLDS == 0


class Sample(NamedTuple):
    """Distinct texts, their labels, and the positive class prior over all labelled documents."""

    texts: list[str]
    labels: np.ndarray
    prior: float

    def subset(self, mask: np.ndarray) -> "Sample":
        texts = [self.texts[i] for i in np.flatnonzero(mask)]
        return Sample(texts, self.labels[mask], self.prior)

    def folds(self, num_folds: int) -> np.ndarray:
        """Assign each text to a fold, stratified by label."""
        return (
            np.where(self.labels, np.cumsum(self.labels), np.cumsum(~self.labels))
            % num_folds
        )


def draw_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_chars: int
) -> Sample:
    """Sample up to `max_rows` full texts totalling at most `max_chars` for each `label` (0 and 1).

    Documents are selected by a hash of `doc_id`, and the longest are dropped to fit the character
    limit. Other labels and null ids are ignored, and null text is treated as empty. Duplicate ids
    resolve to their maximum label and maximum text.
    """
    valid_labels = materialize(
        labels.select("doc_id", F.col("label").cast("int"))
        .filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    num_labelled, num_pos = valid_labels.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    sort_keys = [F.xxhash64("doc_id"), F.col("doc_id")]
    samples = [
        valid_labels.filter(F.col("label") == label).orderBy(*sort_keys).limit(max_rows)
        for label in (0, 1)
    ]
    texts = materialize(
        documents.select("doc_id", "text")
        .join(F.broadcast(samples[0].union(samples[1])), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.coalesce(F.max("text"), F.lit("")).alias("text"))
    )
    length_window = Window.partitionBy("label").orderBy("chars", "doc_id")
    ids_within_limit = (
        texts.select("doc_id", "label", F.length("text").alias("chars"))
        .select("doc_id", F.sum("chars").over(length_window).alias("chars_so_far"))
        .filter(F.col("chars_so_far") <= max_chars)
    )
    rows = (
        texts.join(F.broadcast(ids_within_limit), "doc_id")
        .select(*sort_keys, "text", "label")
        .collect()
    )
    unique_examples = dict.fromkeys((row.text, row.label) for row in sorted(rows))
    return Sample(
        [text for text, _ in unique_examples],
        np.array([label for _, label in unique_examples], bool),
        (num_pos + 1) / (num_labelled + 2),
    )


@dataclass(frozen=True)
class Calibration:
    """A logistic mapping from raw classifier scores to the positive class probability."""

    slopes: np.ndarray
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return _logistic(scores @ self.slopes + self.intercept)


def fit_calibration(scores: np.ndarray, sample: Sample) -> Calibration:
    """Fit Platt scaling, reweighting the sample to match the corpus class prior.

    `scores` has one row per text, produced by a model that was not trained on that text.
    """
    num_pos = sample.labels.sum()
    num_neg = (~sample.labels).sum()
    if not num_pos or not num_neg:
        return Calibration(
            np.zeros(scores.shape[1]), np.log(sample.prior / (1 - sample.prior))
        )
    targets = np.where(sample.labels, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    weights = np.where(
        sample.labels, sample.prior / num_pos, (1 - sample.prior) / num_neg
    )
    weights *= len(weights)
    mean = scores.mean(axis=0)
    std = np.maximum(scores.std(axis=0), 1e-6)
    design = np.column_stack([(scores - mean) / std, np.ones(len(scores))])
    coefficients = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        predicted = _logistic(design @ coefficients)
        gradient = (
            design.T @ (weights * (predicted - targets)) + L2_PENALTY * coefficients
        )
        hessian = (design.T * (weights * predicted * (1 - predicted))) @ design
        step = np.linalg.solve(
            hessian + L2_PENALTY * np.eye(len(coefficients)), gradient
        )
        coefficients -= step / max(1, np.abs(step).max())
    slopes = coefficients[:-1] / std
    return Calibration(slopes, coefficients[-1] - slopes @ mean)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
