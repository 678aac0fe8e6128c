"""Toxicity classification using a support vector machine (SVM) with a subsequence string kernel.

A text is scored by its most toxic terms, so a toxic term has the same effect regardless of text
length. The SVM is trained on labelled sentences using Nyström features: all terms of a clean
sentence are negatives, and the top-scoring term of a toxic sentence (its witness) is a positive.
"""

import random
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hourmart.llm.labelled import Calibration, fit_calibration, draw_sample
from hourmart.llm.sentences import (
    LabelledSentences,
    label_sentences,
    split_terms,
    term_windows,
)
from hourmart.llm.string_kernel import KernelExpansion, NystromMap
from hourmart.llm.tasks import make_text_udf
from hourmart.llm.words import WordCache, segment_maxima

TRAINING_PASSES = 3
# Number of top-scoring clean terms added to the training set in each pass.
HARD_NEGATIVES_PER_PASS = 1500
AUGMENTATIONS_PER_TERM = 4
AUGMENTATION_WEIGHT = 0.001
MAX_NEWTON_STEPS = 50
# Lower bound on margins, assigned to clearly clean text and to null or empty text.
CLEAN_MARGIN = -1.0
# The second-highest margin also counts: a second toxic term adds evidence, while clean text rarely
# has two terms that resemble toxic ones.
SECOND_MARGIN_WEIGHT = 0.5


@dataclass(frozen=True)
class TermClassifier:
    """A trained SVM that returns a margin for each term. Positive margins indicate toxicity."""

    expansion: KernelExpansion
    bias: float

    def __call__(self, terms: Sequence[str]) -> list[float]:
        windows_by_term = [term_windows(term) for term in terms]
        margins = (
            self.expansion(
                [window for windows in windows_by_term for window in windows]
            )
            + self.bias
        )
        offsets = np.cumsum([0, *map(len, windows_by_term)])
        return segment_maxima(margins, offsets, CLEAN_MARGIN).tolist()


class ToxicityModel:
    """Predicts the probability that each text is toxic. Always returns 0 without a classifier."""

    def __init__(
        self, classifier: TermClassifier | None, calibration: Calibration | None
    ):
        self._margins = classifier and WordCache(classifier)
        self._calibration = calibration

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._margins is None:
            return pa.array(np.zeros(len(texts)))
        return pa.array(self._calibration(_aggregate_top_margins(texts, self._margins)))


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 1500,
    max_chars: int = 4_000_000,
    num_landmarks: int = 512,
    decay: float = 0.5,
    cost: float = 10.0,
) -> ToxicityModel:
    """Fit a model on `documents` (`doc_id`, `text`) and `labels` (`doc_id`, `label`; 1 is toxic).

    The texts may be single sentences or whole documents; see `label_sentences`. `max_rows` and
    `max_chars` limit the sample for each label; see `draw_sample`. `decay` scales a match's weight
    for each skipped character, and `cost` is the SVM's penalty on margin violations. Unless both
    classes have an example containing words, the model scores every text as 0.
    """
    sample = draw_sample(documents, labels, max_rows, max_chars)
    # Hold out some clean texts so that calibration reflects false positives on unseen data.
    holdout_mask = ~sample.labels & (sample.folds(2) == 0)
    classifier = train_term_classifier(
        label_sentences(sample.subset(~holdout_mask)), num_landmarks, decay, cost
    )
    if classifier is None:
        return ToxicityModel(None, None)
    calibration_sample = (
        sample.subset(sample.labels | holdout_mask) if holdout_mask.any() else sample
    )
    raw_scores = _aggregate_top_margins(
        pa.array(calibration_sample.texts, pa.large_string()), WordCache(classifier)
    )
    return ToxicityModel(classifier, fit_calibration(raw_scores, calibration_sample))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the `score` column with the probability that the whole `text` is toxic.

    Requires no shuffle and preserves all rows, including duplicates. Null and empty texts get the
    same score as clearly clean ones.
    """
    score_udf = make_text_udf(documents.sparkSession, model, "double")
    return documents.withColumn("score", score_udf("text"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that `score_toxicity` would score below `threshold`, without adding columns."""
    score_udf = make_text_udf(documents.sparkSession, model, "double")
    return documents.filter(score_udf("text") < threshold)


def train_term_classifier(
    sentences: LabelledSentences, num_landmarks: int, decay: float, cost: float
) -> TermClassifier | None:
    """Train an SVM to separate each toxic sentence's witness from all terms of clean sentences.

    Each pass mines hard negatives (the top-scoring clean terms) and refits the classifier. Up to
    half the landmarks are toxic terms, and the rest are hard negatives.
    """
    if not sentences.witnesses or not sentences.clean_terms:
        return None
    clean_terms = list(sentences.clean_terms)
    toxic_terms = [
        term for term, _ in sentences.witnesses.most_common(num_landmarks // 2)
    ]
    positives = _augment_toxic_terms(toxic_terms, sentences.witnesses) | dict(
        sentences.witnesses
    )
    hard_negatives = random.Random(0).sample(
        clean_terms, min(len(clean_terms), HARD_NEGATIVES_PER_PASS)
    )
    classifier, negatives = None, {}
    for _ in range(TRAINING_PASSES):
        if classifier:
            ranking = np.argsort(-classifier.expansion(clean_terms), kind="stable")
            hard_negatives = [clean_terms[i] for i in ranking[:HARD_NEGATIVES_PER_PASS]]
        negatives |= {term: sentences.clean_terms[term] for term in hard_negatives}
        feature_map = NystromMap([*toxic_terms, *hard_negatives][:num_landmarks], decay)
        labels = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
        sample_weights = cost * np.sqrt([*positives.values(), *negatives.values()])
        coefficients, bias = _fit_svm(
            feature_map.features([*positives, *negatives]), labels, sample_weights
        )
        classifier = TermClassifier(feature_map.expansion(coefficients), bias)
    return classifier


def _augment_toxic_terms(
    terms: Sequence[str], counts: Counter[str]
) -> dict[str, float]:
    """Generate low-weight variants of each toxic term by doubling or inserting a letter."""
    rng, augmented = random.Random(0), {}
    for term in terms:
        for _ in range(AUGMENTATIONS_PER_TERM):
            position = rng.randrange(len(term))
            extra_char = rng.choice([term[position], rng.choice(ascii_lowercase)])
            augmented[term[:position] + extra_char + term[position:]] = (
                AUGMENTATION_WEIGHT * counts[term]
            )
    return augmented


def _fit_svm(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise the squared hinge loss by Newton's method on the support vectors."""
    design_matrix = np.column_stack([features, np.ones(len(features))])
    support_mask = np.ones(len(design_matrix), bool)
    for _ in range(MAX_NEWTON_STEPS):
        weighted_design = design_matrix[support_mask].T * sample_weights[support_mask]
        hessian = weighted_design @ design_matrix[support_mask] + np.eye(
            design_matrix.shape[1]
        )
        coefficients = np.linalg.solve(hessian, weighted_design @ labels[support_mask])
        previous_mask = support_mask
        support_mask = labels * (design_matrix @ coefficients) < 1
        if np.array_equal(previous_mask, support_mask):
            break
    return coefficients[:-1], float(coefficients[-1])


def _aggregate_top_margins(
    texts: pa.Array, margin_cache: WordCache[float]
) -> np.ndarray:
    """Return a column vector with the weighted sum of each text's two highest term margins."""
    terms = split_terms(texts)
    margins = np.array(margin_cache(terms.vocabulary), np.float32).clip(CLEAN_MARGIN)[
        terms.codes
    ]
    top_margins = segment_maxima(margins, terms.offsets, CLEAN_MARGIN)
    term_counts = np.diff(terms.offsets)
    top_indices = np.flatnonzero(margins == np.repeat(top_margins, term_counts))
    margins[
        top_indices[np.searchsorted(top_indices, terms.offsets[:-1][term_counts > 0])]
    ] = CLEAN_MARGIN
    second_margins = segment_maxima(margins, terms.offsets, CLEAN_MARGIN)
    return (top_margins + SECOND_MARGIN_WEIGHT * second_margins).astype(float)[:, None]
