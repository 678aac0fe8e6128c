"""Query and repair SCD Type 2 employee history, which has one row per version.

Inputs use the `src_employees` schema. Windows run over one row per employee and date, so partition
size is bounded by the date range regardless of how many versions an employee has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourmart.operators.joins import (
    Join,
    filter_not_null,
    hint_shuffle_join,
    join_summary,
)
from hourmart.operators.staging import OPEN_ENDED
from hourmart.storage.scratch import materialize

ASSIGNMENT = ("department", "role", "team_code")

_IN_PERIOD = "period_start <= entry_date AND entry_date < period_end"


def with_valid_days(versions: DataFrame) -> DataFrame:
    """Add each version's validity range as `first_day` (inclusive) and `end_day` (exclusive)."""
    return versions.withColumns(
        {
            "first_day": F.col("valid_from").cast("date"),
            "end_day": F.coalesce(
                F.col("valid_to").cast("date"), F.lit(OPEN_ENDED.date())
            ),
        }
    )


def get_latest_per_group(
    versions: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Return `keys` and `columns` of each group's latest version by `valid_from`, then by id."""
    sort_key = F.struct("valid_from", "employee_version_id")
    latest = F.max_by(F.struct(*columns), sort_key).alias("latest")
    return versions.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def latest_versions(versions: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` of each employee's latest version, ignoring the unreliable `is_current`."""
    return get_latest_per_group(
        filter_not_null(versions, "employee_id"), ["employee_id"], *columns
    )


def get_employment_dates(versions: DataFrame) -> DataFrame:
    """Return each employee's earliest `hire_date` and latest `termination_date` across versions."""
    return (
        filter_not_null(versions, "employee_id")
        .groupBy("employee_id")
        .agg(
            F.min("hire_date").alias("hire_date"),
            F.max("termination_date").alias("termination_date"),
        )
    )


def attach_version_count(
    entries: DataFrame, versions: DataFrame, join_fn: Join = join_summary
) -> DataFrame:
    """Add `version_rows`, the number of version rows valid on each entry's date."""
    count_deltas = F.expr("stack(2, first_day, 1, end_day, -1) AS (period_start, step)")
    window = Window.partitionBy("employee_id").orderBy("period_start")
    periods = (
        _filter_valid_versions(versions)
        .select("employee_id", count_deltas)
        .groupBy("employee_id", "period_start")
        .agg(F.sum("step").alias("step"))
        .select(
            "employee_id",
            "period_start",
            F.lead("period_start").over(window).alias("period_end"),
            F.sum("step").over(window).alias("version_rows"),
        )
    )
    return _attach_period(entries, periods, join_fn).fillna({"version_rows": 0})


def attach_effective_version(
    entries: DataFrame, versions: DataFrame, *columns: str
) -> DataFrame:
    """Add `columns` of the version in effect on each entry's date, or nulls if there is none.

    When versions overlap, the latest takes precedence. Overlaps are resolved before the
    point-in-time join, so entries are neither duplicated nor re-aggregated. As in a segment tree,
    each validity range is covered by a few aligned blocks of periods, and each period looks up the
    blocks that contain it. This avoids a range join between versions and periods, and distributes
    even a single employee's rows across all tasks.
    """
    valid_versions = _filter_valid_versions(versions)
    employee_window = Window.partitionBy("employee_id")
    ordered_window = employee_window.orderBy("period_start")
    periods = (
        valid_versions.selectExpr(
            "employee_id", "explode(array(first_day, end_day)) AS period_start"
        )
        .distinct()
        .select(
            "*",
            F.lead("period_start").over(ordered_window).alias("period_end"),
            (F.row_number().over(ordered_window) - 1).alias("period"),
            (F.count("*").over(employee_window) - 1).alias("periods"),
        )
    )
    # Force a sort-merge join: Spark underestimates explode output and would broadcast millions of rows.
    periods = materialize(periods).hint("merge")
    for boundary in "first", "end":
        period_indices = periods.selectExpr(
            "employee_id",
            f"period_start AS {boundary}_day",
            f"period AS {boundary}_period",
        )
        valid_versions = join_summary(
            valid_versions, period_indices, ["employee_id", f"{boundary}_day"]
        )

    block_keys = ["employee_id", "level", "block"]
    first_block = "-shiftright(-first_period, level)"
    last_block = "shiftright(end_period, level) - 1"
    version_blocks = valid_versions.select(
        "*", _explode_block_levels("end_period - first_period")
    ).selectExpr(
        "*",
        f"explode(if({first_block} <= {last_block}, array({first_block}, {last_block}), NULL)) AS block",
    )
    latest_per_block = get_latest_per_group(
        version_blocks, block_keys, *{*columns, "valid_from", "employee_version_id"}
    )
    period_blocks = (
        filter_not_null(periods, "period_end")
        .select("*", _explode_block_levels("periods"))
        .selectExpr("*", "shiftright(period, level) AS block")
    )
    candidates = join_summary(period_blocks, latest_per_block, block_keys)
    effective_versions = get_latest_per_group(
        candidates, ["employee_id", "period_start", "period_end"], *columns
    )
    return _attach_period(entries, hint_shuffle_join(effective_versions), join_summary)


def collapse_version_runs(versions: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Collapse each run of an employee's consecutive versions with equal `attributes` into one row.

    If several versions start on the same date, only the latest is used. Each run has the
    `employee_key` and `start_date` of its first version, a `versions` count, the `valid_to` of its
    last version, and the start date of the employee's next run as `next_start`.
    """
    with_start_date = filter_not_null(versions, "employee_id", "valid_from").withColumn(
        "start_date", F.col("valid_from").cast("date")
    )
    daily_versions = get_latest_per_group(
        with_start_date,
        ["employee_id", "start_date"],
        "employee_version_id",
        "valid_to",
        *attributes,
    )
    window = Window.partitionBy("employee_id").orderBy("start_date")
    state = F.struct(*attributes)
    has_changed = ~state.eqNullSafe(F.lag(state).over(window))
    return (
        daily_versions.withColumn("changed", has_changed)
        .withColumn("spell", F.count_if("changed").over(window))
        .groupBy("employee_id", "spell", *attributes)
        .agg(
            F.min_by("employee_version_id", "start_date").alias("employee_key"),
            F.min("start_date").alias("start_date"),
            F.count("*").alias("versions"),
            F.max_by("valid_to", "start_date").alias("valid_to"),
        )
        .withColumn("next_start", F.lead("start_date").over(window))
    )


def repair_history(versions: DataFrame) -> DataFrame:
    """Rebuild each employee's assignment periods without gaps, overlaps or no-op changes.

    Each period ends when the next one starts. Only the last takes its end date from the source.
    """
    return collapse_version_runs(versions, ASSIGNMENT).select(
        "employee_key",
        "employee_id",
        *ASSIGNMENT,
        "start_date",
        F.coalesce("next_start", _final_end_date()).alias("end_date"),
        "versions",
    )


def _final_end_date() -> Column:
    source_end_date = F.col("valid_to").cast("date")
    return F.when(
        source_end_date.isNotNull(), F.greatest(source_end_date, F.col("start_date"))
    )


def _filter_valid_versions(versions: DataFrame) -> DataFrame:
    return with_valid_days(versions).filter(
        "employee_id IS NOT NULL AND first_day < end_day"
    )


def _explode_block_levels(period_count_expr: str) -> Column:
    """Generate a row for each `level` whose block size (1, 2, 4, ...) fits in the period count."""
    return F.expr(
        f"explode(sequence(0, length(bin({period_count_expr})) - 1)) AS level"
    )


def _attach_period(entries: DataFrame, periods: DataFrame, join_fn: Join) -> DataFrame:
    joined = join_fn(entries, periods, ["employee_id"], "left", where=_IN_PERIOD)
    return joined.drop("period_start", "period_end")
