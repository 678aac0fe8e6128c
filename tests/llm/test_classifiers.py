import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourmart.llm import queries
from hourmart.llm.compression_quality import fit_quality, score_quality
from hourmart.llm.labelled import Sample, fit_calibration, draw_sample
from hourmart.llm.string_kernel import NystromMap
from hourmart.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    get_physical_plan,
    generate_text,
    read_sample_rows,
)

LABELLED_SCHEMA = f"{DOCUMENT_SCHEMA}, label int"

# These insults and their obfuscated variants are synthetic test data.
INSULTS = ["blockhead", "nitwit", "scoundrel"]
OBFUSCATED_INSULTS = [
    "NITWIT!",
    "n.i.t.w.i.t",
    "n i t w i t",
    "blockkhead",
    "scounxdrel",
    "bl0ockhead",
]


def reference_kernel(word_a: str, word_b: str, decay: float) -> float:
    def get_subsequence_weights(word: str) -> Counter:
        padded, weights = f" {word} ", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            weights[padded[i], padded[j], padded[k]] += decay ** (k - i + 1)
        return weights

    def dot(a: Counter, b: Counter) -> float:
        return sum(weight * b[key] for key, weight in a.items())

    a = get_subsequence_weights(word_a)
    b = get_subsequence_weights(word_b)
    return dot(a, b) / math.sqrt(dot(a, a) * dot(b, b))


def test_kernel_matches_reference_implementation():
    landmarks = ["nitwit", "banana", "é"]
    words = ["nitxwit", "ananas", "é", "😀zzz"]
    feature_map = NystromMap(landmarks, 0.6)
    expected = np.array(
        [
            [reference_kernel(word, landmark, 0.6) for landmark in landmarks]
            for word in words
        ]
    )
    assert feature_map.kernel(words) == pytest.approx(expected, abs=1e-5)
    assert feature_map.features(words) @ feature_map.features(
        landmarks
    ).T == pytest.approx(expected, abs=1e-5)
    coefficients = np.array([1.0, -2.0, 0.5])
    expected_scores = feature_map.features(words) @ coefficients
    assert feature_map.expansion(coefficients)(words) == pytest.approx(
        expected_scores, abs=1e-5
    )


def test_detects_obfuscated_insults_regardless_of_text_length(spark):
    sentences = [(n, generate_text(n, 9), 0) for n in range(300)]
    sentences += [
        (n, f"{generate_text(n, 4)} {INSULTS[n % 3]} {generate_text(n, 3)}", 1)
        for n in range(300, 400)
    ]
    labelled = spark.createDataFrame(sentences, LABELLED_SCHEMA)
    model = fit_toxicity(labelled, labelled)

    toxic = [
        f"{generate_text(1, 5)} {insult} {generate_text(2, 5)}"
        for insult in OBFUSCATED_INSULTS
    ]
    toxic.append(generate_text(3, 300_000) + " scoundrel")
    clean = [
        None,
        "",
        "?!",
        "x" * 100_000,
        generate_text(3, 300_000),
        *[generate_text(4, 9)] * 2,
    ]
    rows = [(text, "clash") for text in toxic + clean]
    documents = spark.createDataFrame(rows, ["text", "score"])
    scored = score_toxicity(documents, model)
    assert [row.score >= 0.5 for row in scored.collect()] == [True] * 7 + [False] * 7
    assert drop_toxic(documents, model).collect() == [(text, "clash") for text in clean]
    assert "Exchange" not in get_physical_plan(scored)


def test_quality_model_separates_prose_from_junk_and_handles_edge_cases(spark):
    def generate_junk(seed: int, num_words: int) -> str:
        return " ".join(
            f"{word}$$$" for word in generate_text(seed, num_words).upper().split()
        )

    rows = [
        (n, generate_text(n, 200) if n % 2 else generate_junk(n, 200), n % 2)
        for n in range(200)
    ]
    labelled = spark.createDataFrame(
        [*rows, (200, None, 0), (201, "", None)], LABELLED_SCHEMA
    )
    good_texts = [generate_text(901, 80), generate_text(902, 300_000)]
    bad_text = generate_junk(903, 80)
    texts = [
        *good_texts,
        bad_text,
        generate_text(904, 500) + generate_junk(905, 90_000),
        None,
        "",
    ]
    documents = spark.createDataFrame(
        [(text, "clash") for text in texts], ["text", "score"]
    )
    model = fit_quality(labelled, labelled)
    scores = [row.score for row in score_quality(documents, model).collect()]
    assert [score > queries.QUALITY_THRESHOLD for score in scores[:4]] == [
        True,
        True,
        False,
        False,
    ]
    assert 0 <= scores[4] == scores[5] <= 1


@pytest.mark.parametrize(
    "query, column",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_accuracy(spark, data_dir, query, column):
    source = str(data_dir / "sf0.1")
    true_labels = dict(read_sample_rows(source, "labels", "doc_id", column))
    rows = query(spark, source).collect()
    assert len(rows) == 10_000 and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label in 0, 1:
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) > 0.8 * len(predictions)


def test_training_excludes_held_out_labels(spark, sample_source):
    training_rows = queries.load_training_labels(
        spark, sample_source, "toxic"
    ).collect()
    assert training_rows and all(
        zlib.crc32(b"%d" % row.doc_id) % 5 for row in training_rows
    )


def test_sample_is_bounded_and_independent_of_row_order(spark):
    rows = [(n, "x" * n, int(n % 4 == 0)) for n in range(200)] + [
        (None, "x", 1),
        (200, "x", 7),
    ]
    labelled = spark.createDataFrame(rows * 2, LABELLED_SCHEMA)
    sample = draw_sample(labelled, labelled, max_rows=20, max_chars=1000)
    for label in False, True:
        texts = sample.subset(sample.labels == label).texts
        assert 5 < len(texts) <= 20 and sum(map(len, texts)) <= 1000
    assert sample.prior == pytest.approx(0.25, abs=0.01)
    assert (
        draw_sample(labelled.orderBy(F.desc("doc_id")), labelled, 20, 1000).texts
        == sample.texts
    )


def test_calibration_adjusts_for_corpus_prior():
    rng = random.Random(0)
    labels = np.arange(20_000) % 2 == 0
    features = np.array([[rng.gauss(label, 1)] for label in labels])
    calibration = fit_calibration(features, Sample([], labels, prior=0.1))
    assert [*calibration.slopes, calibration.intercept] == pytest.approx(
        [1, math.log(1 / 9) - 0.5], abs=0.06
    )


def test_scoring_handles_single_class_or_empty_training_set(spark):
    documents = spark.createDataFrame(
        [(1, "some words", 1), (2, "other words", 1)], LABELLED_SCHEMA
    )
    assert (
        score_toxicity(documents, fit_toxicity(documents, documents)).first().score == 0
    )
    assert (
        score_quality(documents, fit_quality(documents, documents.limit(0)))
        .first()
        .score
        == 0.5
    )
