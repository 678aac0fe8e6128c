import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourmart.llm import queries
from hourmart.llm.mixing import (
    TOPICS,
    MarginalTarget,
    Topic,
    mix_documents,
    classify_topic,
    assign_sampling_probabilities,
)
from tests.llm.corpus import get_physical_plan


def test_raking_and_sampled_counts_match_reference_fit(spark):
    counts = np.random.default_rng(0).integers(500, 3000, (3, 2, 2))
    cells = [(*map(str, cell), int(count)) for cell, count in np.ndenumerate(counts)]
    documents = (
        spark.createDataFrame(cells, ["source", "lang", "topic", "n"])
        .withColumn("nth", F.explode(F.expr("sequence(1, n)")))
        .withColumn("doc_id", F.concat("source", "lang", "topic", "nth"))
    )
    shares = {"source": [0.5, 0.3, 0.2], "lang": [0.25, 0.75], "topic": [0.6, 0.4]}
    fitted = counts.astype(float)
    for axis, target_shares in [*enumerate(shares.values())] * 50:
        other_axes = tuple({0, 1, 2} - {axis})
        targets = np.expand_dims(target_shares, other_axes) * 0.2 * counts.sum()
        fitted *= targets / fitted.sum(other_axes, keepdims=True)

    marginals = [
        MarginalTarget(name, dict(zip("012", target_shares)))
        for name, target_shares in shares.items()
    ]
    weighted = assign_sampling_probabilities(
        documents, marginals, F.lit(10), 0.2, tolerance=1e-5
    )
    by_cell = weighted.groupBy(
        "document.source", "document.lang", "document.topic"
    ).agg(F.sum("probability").alias("expected"), F.count_if("is_drawn").alias("drawn"))
    expected, sampled = np.transpose([row[3:] for row in sorted(by_cell.collect())])
    assert expected == pytest.approx(fitted.ravel(), rel=1e-4)
    assert (np.abs(sampled - expected) < 4 * np.sqrt(expected)).all()


def test_sample_meets_all_three_marginals(spark, sample_source):
    result = queries.mixture_weights(spark, sample_source)
    rows = result.collect()
    token_budget = queries.MIXTURE_SAMPLE_FRACTION * sum(row.n_tokens for row in rows)
    for marginal in queries.build_mixture_targets("topic"):
        available_tokens, expected_tokens = Counter(), Counter()
        for row in rows:
            available_tokens[row[marginal.value]] += row.n_tokens
            expected_tokens[row[marginal.value]] += row.n_tokens * row.probability
        total_weight = sum(
            tokens**marginal.smoothing for tokens in available_tokens.values()
        )
        for value, tokens in available_tokens.items():
            share = tokens**marginal.smoothing / total_weight
            assert expected_tokens[value] == pytest.approx(
                token_budget * share, rel=0.01
            )
    assert len(rows) == 1000 and not re.search(
        "Python|Arrow|Pandas", get_physical_plan(result)
    )


def test_handles_rare_null_and_unlisted_values(spark):
    rows = [(1, "big", 800), (2, "rare", 10), *[(3, None, 90)] * 2, (4, "unlisted", 10)]
    rows += [(5, "rare", None), (None, "rare", -5), (6, "empty", 0)]
    documents = spark.createDataFrame(rows, "doc_id long, cell string, probability int")
    weights = {"big": 2, "rare": 1, None: 1, "absent": 9, "empty": 9}
    sampling_args = [MarginalTarget("cell", weights)], F.col("probability"), 0.36
    weighted = assign_sampling_probabilities(documents, *sampling_args).collect()
    assert {row.document.doc_id: row.probability for row in weighted} == pytest.approx(
        {1: 0.225, 2: 1, 3: 0.5, 4: 0, 5: 1, None: 1, 6: 0.36}
    )
    sampled = Counter(row.document for row in weighted if row.is_drawn)
    assert (
        Counter(mix_documents(documents.repartition(3), *sampling_args).collect())
        == sampled
    )


def test_selects_topic_with_most_matches(spark):
    expected_topics = {
        "b a b": "second",
        "b a": "first",
        "c": "general",
        None: "general",
    }
    texts = spark.createDataFrame([(text,) for text in expected_topics], "text string")
    result = texts.select(
        "text", classify_topic("text", {"first": Topic("a"), "second": Topic("b")})
    )
    assert dict(result.collect()) == expected_topics


def test_topic_prefilters_do_not_drop_matches(spark):
    # The email address and phone number are fake test values.
    examples_by_topic = {
        "legal": ["License", "copyright", "rights reserved"],
        "technical": ["token=", "password :", "http://"],
        "contact": ["@example.org", "(555) 555-0100"],
    }
    rows = [(text, topic) for topic in TOPICS for text in examples_by_topic[topic]]
    texts = spark.createDataFrame(rows, ["text", "topic"])
    assert texts.select("text", classify_topic("text")).collect() == rows
