"""Employee segmentation by k-means clustering of time entry patterns."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmart.functions.measures import sum_entry_measures, safe_divide
from hourmart.operators.joins import deduplicate_entries, filter_not_null
from hourmart.session import run_concurrently
from hourmart.storage.scratch import materialize

# K-means can converge to a poor local optimum, so keep the best of several initializations.
KMEANS_NUM_INITS = 3
MAX_ITERATIONS = 100
CONVERGENCE_TOLERANCE = 0.005


def build_work_pattern_features(entries: DataFrame) -> DataFrame:
    """Compute each employee's billable and weekend entry shares, and hours and entries per day."""
    daily_keys = ["employee_id", "entry_date"]
    entry_count = F.sum("entries")
    day_count = F.count("*")
    weekend_count = F.expr("sum(if(weekday(entry_date) >= 5, entries, 0))")
    return (
        deduplicate_entries(filter_not_null(entries, *daily_keys))
        .groupBy(*daily_keys)
        .agg(
            F.count("*").alias("entries"),
            F.count_if("is_billable").alias("billable"),
            *sum_entry_measures("total_hours"),
        )
        .groupBy("employee_id")
        .agg(
            safe_divide(F.sum("billable"), entry_count).alias("billable_share"),
            safe_divide(weekend_count, entry_count).alias("weekend_share"),
            safe_divide(F.sum("total_hours"), day_count).alias("hours_per_day"),
            safe_divide(entry_count, day_count).alias("entries_per_day"),
        )
    )


def assign_segments(patterns: DataFrame, num_segments: int) -> DataFrame:
    """Add `segment` by running k-means on standardized `build_work_pattern_features` output."""
    patterns = materialize(patterns)
    if patterns.isEmpty():
        return patterns.withColumn("segment", F.lit(0))
    feature_cols = [name for name in patterns.columns if name != "employee_id"]
    vectors = patterns.withColumn("traits", array_to_vector(F.array(*feature_cols)))
    scaler = StandardScaler(withMean=True, inputCol="traits", outputCol="features")
    scaled = scaler.fit(vectors).transform(vectors)

    def fit_kmeans(seed: int) -> KMeansModel:
        # Only the row solver handles fewer distinct feature vectors than clusters.
        kmeans = KMeans(
            k=num_segments,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            tol=CONVERGENCE_TOLERANCE,
            solver="row",
        )
        return kmeans.setPredictionCol("segment").fit(scaled)

    models = run_concurrently(
        patterns.sparkSession, fit_kmeans, range(KMEANS_NUM_INITS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled).select(*patterns.columns, "segment")
