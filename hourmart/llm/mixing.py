"""Mixing a corpus to target weights by iterative proportional fitting, with built-ins only.

Documents are totalled into cells, one per combination of source, language and topic. Raking then
scales the cells' sampling probabilities to each marginal in turn, until the draw is set to meet all
of them at once. Only the cells take part in the iteration; texts are never shuffled for it.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourmart.llm.lookups import materialize_lookup
from hourmart.operators.joins import join_summary
from hourmart.storage.scratch import materialize

LOG = logging.getLogger(__name__)

DEFAULT_TOPIC = "general"


@dataclass(frozen=True)
class Topic:
    """A Java `pattern` that marks a topic. Every match holds one of the plain `hints`.

    Looking for a hint is many times quicker, so only texts with one are searched for the pattern.
    """

    pattern: str
    hints: Sequence[str] = ("",)

    def hits(self, text: Column | str) -> Column:
        is_hinted = reduce(or_, [F.contains(text, F.lit(hint)) for hint in self.hints])
        return F.when(is_hinted, F.regexp_count(text, F.lit(self.pattern))).otherwise(0)


# Pass the output of a topic model to `Marginal` instead where there is one.
TOPICS = {
    "legal": Topic(r"[Ll]icense|[Cc]opyright|rights reserved", ("cense", "ght")),
    "technical": Topic(r"(?:password|token|api_key) ?[:=]|https?://", (":", "=")),
    "contact": Topic(r"@[\w-]+\.\w|\(\d{3}\) \d{3}-\d{4}", ("@", ") ")),
}


@dataclass(frozen=True)
class MarginalTarget:
    """The token shares wanted for the values of one column or expression. Null is a value.

    With `weights`, shares follow them among the values that occur, and other values get none.
    Without, a value's share follows its own tokens to the power `smoothing`: 1 keeps the corpus'
    proportions, 0 makes all values equal.
    """

    value: Column | str
    weights: Mapping[str | None, float] | None = None
    smoothing: float = 1.0

    def __post_init__(self) -> None:
        if any(not weight >= 0 for weight in (self.weights or {}).values()):
            raise ValueError("Weights must not be negative")

    def as_text(self) -> Column:
        return (F.col(self.value) if isinstance(self.value, str) else self.value).cast(
            "string"
        )


def classify_topic(
    text: Column | str = "text", topics: Mapping[str, Topic] = TOPICS
) -> Column:
    """The topic whose pattern a text matches most often, the earlier on a tie, or `OTHER_TOPIC`."""
    hits = {DEFAULT_TOPIC: F.lit(0)} | {
        name: topic.hits(text) for name, topic in topics.items()
    }
    bids = [
        F.struct(
            count.alias("hits"),
            F.lit(-place).alias("place"),
            F.lit(topic).alias("topic"),
        )
        for place, (topic, count) in enumerate(hits.items())
    ]
    return F.array_max(F.array(*bids))["topic"]


def word_count(text: Column | str = "text") -> Column:
    """The words of a text, as a stand-in for its tokens where these haven't been counted."""
    return F.regexp_count(text, F.lit(r"\S+"))


def assign_sampling_probabilities(
    documents: DataFrame,
    marginals: Sequence[MarginalTarget],
    tokens: Column,
    keep_share: float,
    *,
    seed: int = 0,
    tolerance: float = 1e-3,
    max_sweeps: int = 60,
) -> DataFrame:
    """Every row as the struct `document`, with its `probability` and whether it `is_drawn`.

    The draw is expected to hold `keep_share` of all `tokens`, divided as the `marginals` ask. No
    document is repeated, so a value with too few tokens for its share is taken whole, and the draw
    is smaller. Where marginals contradict each other, the first one prevails. Raking ends when a
    sweep moves less than `tolerance` of the drawn tokens.

    The draw depends only on `doc_id` and `seed`, so it survives repeated tasks, and rows that share
    an id share their lot. Null or negative tokens count as none. Rows without tokens get the
    probability of their cell.
    """
    if not marginals or not 0 < keep_share <= 1:
        raise ValueError("Mixing needs a marginal, and a share above 0 and at most 1")
    rows = documents.select(
        F.struct("*").alias("document"),
        F.array(*(marginal.as_text() for marginal in marginals)).alias("cell"),
        F.greatest(tokens.cast("double"), F.lit(0.0)).alias("tokens"),
    )
    cells = materialize(rows.groupBy("cell").agg(F.sum("tokens").alias("tokens")))
    start = _with_targets(cells, marginals, keep_share)
    raked = _rake_probabilities(start, len(marginals), tolerance, max_sweeps)
    lot = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "document.doc_id"), 11) / 2.0**53
    return rows.join(
        materialize_lookup(raked.select("cell", "probability")), "cell", "left"
    ).select("document", "probability", (lot < F.col("probability")).alias("is_drawn"))


def mix_documents(
    documents: DataFrame,
    marginals: Sequence[MarginalTarget],
    tokens: Column,
    keep_share: float,
    **options,
) -> DataFrame:
    """The rows that `weigh_documents` draws, with all their columns unchanged."""
    weighed = assign_sampling_probabilities(
        documents, marginals, tokens, keep_share, **options
    )
    return weighed.filter("is_drawn").select("document.*")


def _with_targets(
    cells: DataFrame, marginals: Sequence[MarginalTarget], keep_share: float
) -> DataFrame:
    """Give each cell an even `probability`, and the `targets` in tokens of its values."""
    weight = F.array(*map(_marginal_weight, marginals))[F.col("axis")]
    values = materialize(
        cells.select(F.posexplode("cell").alias("axis", "value"), "tokens")
        .groupBy("axis", "value")
        .agg(F.sum("tokens").alias("supply"))
        .withColumn("weight", F.when(F.col("supply") > 0, weight).otherwise(0.0))
    )
    totals = values.groupBy("axis").agg(
        F.try_divide(keep_share * F.sum("supply"), F.sum("weight")).alias(
            "tokens_per_weight"
        )
    )
    wanted = F.col("weight") * F.coalesce("tokens_per_weight", F.lit(0.0))
    # The totals have one row per marginal.
    targets = values.join(F.broadcast(totals), "axis").select(
        F.struct("axis", "value").alias("place"),
        F.least(wanted, F.col("supply")).alias("target"),
    )
    places = cells.select("*", F.posexplode("cell").alias("axis", "value"))
    return (
        places.join(targets, F.struct("axis", "value") == F.col("place"))
        .groupBy("cell", "tokens")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "target")))["target"].alias(
                "targets"
            )
        )
        .withColumn("probability", F.lit(float(keep_share)))
    )


def _marginal_weight(marginal: MarginalTarget) -> Column:
    if marginal.weights is None:
        return F.pow("supply", float(marginal.smoothing))
    named = [
        (value, float(each))
        for value, each in marginal.weights.items()
        if value is not None
    ]
    lookup = F.create_map(*map(F.lit, chain(*named))).cast("map<string, double>")
    if_null = F.when(F.col("value").isNull(), float(marginal.weights.get(None, 0)))
    return F.coalesce(if_null, lookup[F.col("value")], F.lit(0.0))


def _rake_probabilities(
    cells: DataFrame, axes: int, tolerance: float, max_sweeps: int
) -> DataFrame:
    """Sweep over the marginals until the probabilities settle, storing them after each sweep.

    Totals are aggregated and joined back, so that a language's cells need not meet in one task.
    """
    drawn = F.col("tokens") * F.col("probability")
    moved = F.col("tokens") * F.abs(F.col("probability") - F.col("before"))
    for _ in range(max_sweeps):
        cells = cells.withColumn("before", F.col("probability"))
        for axis in reversed(range(axes)):
            cells = cells.withColumn("value", F.col("cell")[axis])
            achieved = cells.groupBy("value").agg(F.sum(drawn).alias("achieved"))
            factor = F.coalesce(
                F.try_divide(F.col("targets")[axis], "achieved"), F.lit(1.0)
            )
            cells = (
                join_summary(cells, achieved, ["value"], match_nulls=True)
                .withColumn(
                    "probability", F.least(F.col("probability") * factor, F.lit(1.0))
                )
                .drop("value", "achieved")
            )
        cells = materialize(cells)
        if not cells.agg(F.sum(moved) > tolerance * F.sum(drawn)).first()[0]:
            return cells
    LOG.warning("The mixture has not settled after %d sweeps", max_sweeps)
    return cells
