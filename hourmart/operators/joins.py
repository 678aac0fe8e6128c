"""Filters, deduplication and joins that handle data skew.

Use `join_summary` for aggregated or deduplicated data, and `salted_join` for raw source data that
may contain many duplicates.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmart.session import shuffle_partitions

Join = Callable[..., DataFrame]

# Rows are counted per hash bucket, which bounds the statistics regardless of key cardinality.
KEY_BUCKETS = 1 << 16
# A skewed bucket gets this many salts for each average shuffle partition its rows would fill.
SALTS_PER_PARTITION = 4

# Target number of entries per deduplication task, at up to 200 bytes each.
ENTRIES_PER_TASK = 250_000
ENTRY_BUCKETS = 1 << 10

MOST_BROADCAST_KEYS = 100_000


def filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this is pushed to the scan."""
    return rows.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def repartition_by_key(
    rows: DataFrame,
    key: str,
    pre_aggregate: Callable[[DataFrame], DataFrame],
    sized_for: DataFrame | None = None,
) -> DataFrame:
    """Repartition by `key` into partitions of bounded size.

    Spark sizes partitions by compressed bytes, which can put millions of rows in one hash table.
    Instead, rows are counted eagerly per hash bucket, and the total sets the partition count.
    Before the shuffle, `pre_aggregate` reduces skewed buckets to a few rows with the same schema.

    If `sized_for` is given, its rows are counted instead.
    """
    spark = rows.sparkSession
    bucket = F.expr(f"pmod(xxhash64({key}), {ENTRY_BUCKETS})")
    counts = dict(
        (rows if sized_for is None else sized_for).groupBy(bucket).count().collect()
    )
    total = sum(counts.values())
    partitions = _get_partition_count(spark, total)
    skew_threshold = total / ENTRY_BUCKETS + total / max(
        partitions, shuffle_partitions(spark)
    )
    is_skewed = bucket.isin(
        [bucket_id for bucket_id, count in counts.items() if count > skew_threshold]
    )
    return (
        rows.filter(~is_skewed)
        .union(pre_aggregate(rows.filter(is_skewed)))
        .repartition(partitions, key)
    )


def deduplicate_entries(
    entries: DataFrame, sized_for: DataFrame | None = None
) -> DataFrame:
    """Deduplicate by `entry_id` in bounded partitions. Unused columns are not shuffled."""

    def deduplicate(rows: DataFrame) -> DataFrame:
        return rows.dropDuplicates(["entry_id"])

    return deduplicate(repartition_by_key(entries, "entry_id", deduplicate, sized_for))


def hint_shuffle_join(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a lookup table that grows with the business.

    Spark would broadcast it based on its compressed size, though it is many times larger in memory.
    With the hint, each task holds one partition of the lookup, and the probe side needs no sort.
    """
    return lookup.hint("shuffle_hash")


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    where: str | None = None,
) -> DataFrame:
    """Join a large DataFrame to a summary that was aggregated or windowed by the same `keys`.

    Adaptive query execution (AQE) splits a skewed partition only when both sides come directly from
    a shuffle, but a plain equi-join would reuse the summary's partitioning. A null-safe join is
    hashed differently, which forces that shuffle. `where` is an additional SQL join condition.

    Null keys match only with `match_nulls`. That option also leaves the summary unfiltered, so a
    summary derived from `rows` can reuse their upstream shuffles.
    """
    key_aliases = {key: f"summary_{key}" for key in keys}
    conditions = [f"{key} <=> {alias}" for key, alias in key_aliases.items()]
    if where:
        conditions.append(f"({where})")
    if not match_nulls:
        rows = _drop_null_join_keys(rows, keys, how)
        summary = filter_not_null(summary, *keys)
    joined = rows.join(
        summary.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*key_aliases.values())


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    where: str | None = None,
) -> DataFrame:
    """Run `join_summary` with salted keys, for source data that may contain many duplicates.

    Duplicates compress so well that AQE, which measures bytes, misses the skew. Each skewed key is
    therefore salted, and its lookup rows are replicated for every salt value. Skewed keys are
    detected within the query plan, by a subquery over the key columns.
    """
    if not match_nulls:
        rows = _drop_null_join_keys(rows, keys, how)
    salt_count = _get_salt_count(rows, keys)
    # Unlike a random salt, the partition ID is stable across task retries.
    salted_rows = rows.withColumn("lane", F.spark_partition_id() % salt_count)
    key_casts = {key: F.col(key).cast(rows.schema[key].dataType) for key in keys}
    salted_lookup = (
        lookup.withColumns(key_casts)
        .withColumn("lane", salt_count)
        .withColumn("lane", F.expr("explode(sequence(0, lane - 1))"))
    )
    return join_summary(
        salted_rows,
        salted_lookup,
        [*keys, "lane"],
        how,
        match_nulls=match_nulls,
        where=where,
    ).drop("lane")


def counted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join an unskewed scan to a lookup of `keys`, bounding the lookup rows held per task.

    The lookup is counted eagerly. A small one is broadcast to avoid shuffling `rows`. Otherwise,
    its row count sets the number of partitions for a shuffle hash join.
    """
    lookup_count = lookup.count()
    if lookup_count <= MOST_BROADCAST_KEYS:
        return rows.join(F.broadcast(lookup), list(keys), how)
    repartitioned = lookup.repartition(
        _get_partition_count(rows.sparkSession, lookup_count), *keys
    )
    return rows.join(hint_shuffle_join(repartitioned), list(keys), how)


def join_projects(
    rows: DataFrame,
    projects: DataFrame,
    *columns: str,
    how: str = "inner",
    join: Join = join_summary,
) -> DataFrame:
    """Join project columns on `project_id`, deduplicating redelivered projects first."""
    return join(
        rows, projects.select("project_id", *columns).distinct(), ["project_id"], how
    )


def semi_join(
    rows: DataFrame, other: DataFrame, key: str, join: Join = join_summary
) -> DataFrame:
    """Return the rows whose `key` has a match in `other`. Null keys never match."""
    return join(rows, other.select(key).distinct(), [key], "left_semi")


def anti_join(
    rows: DataFrame, other: DataFrame, key: str, join: Join = join_summary
) -> DataFrame:
    """Return the rows whose `key` is null or has no match in `other`."""
    return join(rows, other.select(key).distinct(), [key], "left_anti")


def _get_partition_count(spark: SparkSession, rows: int) -> int:
    return max(
        math.ceil(rows / ENTRIES_PER_TASK), spark.sparkContext.defaultParallelism
    )


def _drop_null_join_keys(rows: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Filter out null keys at the scan if the join would drop them after the shuffle anyway."""
    return filter_not_null(rows, *keys) if how in ("inner", "left_semi") else rows


def _get_salt_count(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return each key's salt count: 1, unless its bucket is larger than an average partition."""
    partitions = shuffle_partitions(rows.sparkSession)
    bucket = F.expr(f"pmod(xxhash64({', '.join(keys)}), {KEY_BUCKETS})")
    bucket_stats = (
        rows.groupBy(bucket.alias("slot"))
        .count()
        .selectExpr("collect_list(struct(slot, count)) AS slots", "sum(count) AS total")
    )
    skewed = f"filter(slots, s -> s.count * {partitions} > total)"
    salt_count = (
        f"least(ceil({SALTS_PER_PARTITION * partitions} * s.count / total), s.count)"
    )
    salt_map = bucket_stats.selectExpr(
        f"map_from_entries(transform({skewed}, s -> (s.slot, {salt_count})))"
    )
    return F.coalesce(F.try_element_at(salt_map.scalar(), bucket), F.lit(1))
