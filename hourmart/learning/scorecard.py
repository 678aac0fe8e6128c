"""A logistic regression model stored as a table and scored with joins and column arithmetic."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmart.functions.measures import zero_if_null
from hourmart.operators.joins import hint_shuffle_join, join_summary
from hourmart.storage.scratch import materialize

INTERCEPT = "intercept"

# Target encoding smoothing: at this many rows, a category's rate and the base rate weigh equally.
PRIOR_ROWS = 20
REGULARIZATION = 1e-3


@dataclass(frozen=True)
class Scorecard:
    """Model specification for predicting the probability of the boolean column `outcome`.

    `signals` are SQL expressions for boolean or roughly unit-scale numeric features; nulls become
    0. `groups` are SQL expressions for categorical ids, such as the employee, which are target
    encoded. A fitted model is a table of (`feature`, `member`, `weight`), where `member` is the
    category: a row's log-odds are the intercept, plus each signal times its weight, plus the
    weights of its categories.

    Only `small_groups`, whose cardinality doesn't grow with the firm, may be broadcast.
    """

    outcome: str
    signals: Mapping[str, str]
    groups: Mapping[str, str] = field(default_factory=dict)
    small_groups: Collection[str] = ()

    def features(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Select `passthrough_cols`, the outcome and the features as input to `fit` or `score`."""
        return df.selectExpr(
            *passthrough_cols,
            self.outcome,
            *(
                f"coalesce(float({expr}), 0F) AS {name}"
                for name, expr in self.signals.items()
            ),
            *(f"{expr} AS {name}" for name, expr in self.groups.items()),
        )

    def fit(self, training: DataFrame) -> DataFrame:
        """Fit the model on labelled rows and return its weight table."""
        spark = training.sparkSession
        examples = training.withColumn("label", F.col(self.outcome).cast("int"))
        if not self.groups:
            return _build_weight_table(
                spark, self._regress(examples.withColumn("count", F.lit(1)))
            )

        # Pre-aggregate identical examples to reduce the input to the joins below.
        examples = materialize(
            examples.groupBy("label", *self.signals, *self.groups).count()
        )
        positives = zero_if_null(F.expr("sum(label * count)"))
        total = zero_if_null(F.sum("count"))
        base_rate = examples.select((positives + 1) / (total + 2)).first()[0]
        category_stats = materialize(
            examples.unpivot(["label", "count"], list(self.groups), "feature", "member")
            .filter("member IS NOT NULL")
            .groupBy("feature", "member")
            .agg(positives.alias("hits"), total.alias("rows"))
        )
        # Leave-one-out encoding: exclude each example's own label, as at scoring time.
        loo_lift = _log_odds_lift(
            F.col("hits") - F.col("label"), F.col("rows") - 1, base_rate
        )
        for group in self.groups:
            examples = self._join_members(examples, category_stats, group)
            examples = examples.withColumn(group, zero_if_null(loo_lift)).drop(
                "hits", "rows"
            )
        weights = self._regress(examples)

        lift = _log_odds_lift(F.col("hits"), F.col("rows"), base_rate)
        group_coefs = [
            F.when(F.col("feature") == name, weights.pop(name)) for name in self.groups
        ]
        category_weights = category_stats.select(
            "feature", "member", F.coalesce(*group_coefs) * lift
        )
        return _build_weight_table(spark, weights).union(category_weights)

    def score(self, df: DataFrame, model: DataFrame, output_col: str) -> DataFrame:
        """Replace the features with a probability in `output_col`; unseen categories weigh 0."""
        weights = {
            row.feature: row.weight for row in model.filter("member IS NULL").collect()
        }
        terms = [F.col(signal) * weights[signal] for signal in self.signals]
        scored = df
        for group in self.groups:
            category_weights = model.withColumnRenamed("weight", f"of_{group}")
            scored = self._join_members(scored, category_weights, group)
            terms.append(zero_if_null(f"of_{group}"))
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(weights[INTERCEPT]))))
        passthrough_cols = df.drop(*self.signals, *self.groups).columns
        return scored.select(*passthrough_cols, probability.alias(output_col))

    def _join_members(self, df: DataFrame, lookup: DataFrame, group: str) -> DataFrame:
        categories = lookup.filter(F.col("feature") == group).drop("feature")
        if group not in self.small_groups:
            categories = hint_shuffle_join(categories)
        return join_summary(
            df, categories.withColumnRenamed("member", group), [group], "left"
        )

    def _regress(self, examples: DataFrame) -> dict[str, float]:
        """Fit regression weights on examples aggregated by features rounded to one decimal.

        This keeps the table that the solver scans on each iteration nearly constant in size.
        """
        names = [*self.signals, *self.groups]
        rounded_features = [
            (F.rint(F.col(name) * 10) / 10).alias(name) for name in names
        ]
        # Add one all-zero example per class so the fit is defined even if a class is missing.
        classes = examples.sparkSession.range(2, numPartitions=1)
        pseudo_examples = classes.selectExpr("int(id)", *["0D"] * len(names), "1L")
        aggregated = examples.groupBy("label", *rounded_features).agg(
            F.sum("count").alias("count")
        )
        training = materialize(aggregated.union(pseudo_examples).hint("rebalance"))

        regression = LogisticRegression(
            weightCol="count", regParam=REGULARIZATION, tol=1e-4
        )
        model = regression.fit(
            training.withColumn("features", array_to_vector(F.array(*names)))
        )
        return dict(
            zip([INTERCEPT, *names], [model.intercept, *map(float, model.coefficients)])
        )


def _log_odds_lift(positives: Column, total: Column, base_rate: float) -> Column:
    """Return a category's smoothed log-odds minus the log-odds of the base rate."""
    return F.log(
        (positives / base_rate + PRIOR_ROWS)
        / ((total - positives) / (1 - base_rate) + PRIOR_ROWS)
    )


def _build_weight_table(spark: SparkSession, weights: Mapping[str, float]) -> DataFrame:
    null_member = F.lit(None).cast("bigint")
    rows = [
        F.struct(F.lit(name), null_member, F.lit(weight))
        for name, weight in weights.items()
    ]
    table = F.inline(F.array(*rows)).alias("feature", "member", "weight")
    return spark.range(1, numPartitions=1).select(table)
