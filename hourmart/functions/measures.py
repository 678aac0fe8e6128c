"""Exact arithmetic for hours and monetary measures.

Hours and rates have two decimal places, so entries are summed as integer hundredths and converted
back to decimals once per group. This matches a decimal sum and takes about half the time, because
Spark accumulates high-precision decimals in a BigDecimal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOURS_TYPE = "decimal(18,2)"
MONEY_TYPE = "decimal(24,4)"

# Fact table measures and their storage types.
FACT_MEASURES = {
    "billable_hours": HOURS_TYPE,
    "non_billable_hours": HOURS_TYPE,
    "total_hours": HOURS_TYPE,
    "revenue_usd": MONEY_TYPE,
}


def sum_hours(condition: str = "true") -> Column:
    """Sum the hours of entries matching the SQL `condition`; other entries contribute 0.

    As with SQL's sum, null terms are skipped and the result is null if all terms are null.
    """
    return F.expr(
        f"CAST(sum(if({condition}, {_to_hundredths_sql('hours')}, 0)) * 0.01 AS {HOURS_TYPE})"
    )


def sum_revenue(
    condition: str = "is_billable", rate_col: str = "hourly_rate_usd"
) -> Column:
    """Sum hours times rate, unrounded, with the same filtering and null handling as `sum_hours`."""
    revenue_sql = f"if({condition}, {_to_hundredths_sql('hours')} * {_to_hundredths_sql(rate_col)}, 0)"
    # Sum whole and fractional dollars separately to avoid overflow.
    return F.expr(
        f"CAST(sum({revenue_sql} div 10000) + sum({revenue_sql} % 10000) * 0.0001 AS {MONEY_TYPE})"
    )


def fact_aggregates() -> dict[str, Column]:
    """Return the expressions that aggregate entries into fact measures, keyed by measure name.

    An entry with a null billable flag counts toward the total, but not billable or non-billable.
    """
    return {
        "billable_hours": sum_hours("is_billable"),
        "non_billable_hours": sum_hours("NOT is_billable"),
        "total_hours": sum_hours(),
        "revenue_usd": sum_revenue(),
    }


def sum_entry_measures(*measures: str) -> list[Column]:
    """Aggregate entries into the named fact measures, treating nulls as 0."""
    aggregates = fact_aggregates()
    return [zero_if_null(aggregates[measure]).alias(measure) for measure in measures]


def sum_measures(*measures: str) -> list[Column]:
    """Sum each column, preserving its name and treating nulls as 0."""
    return [F.expr(f"coalesce(sum({measure}), 0) AS {measure}") for measure in measures]


def zero_if_null(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0))


def entry_revenue(rate_col: str = "hourly_rate_usd") -> Column:
    """Return an entry's hours times its rate, unrounded, or null if either is null."""
    return F.col("hours") * F.col(rate_col)


def monthly_budget(budget_col: str = "budget_usd") -> Column:
    """Divide the budget by 12, regardless of project duration, and round to six decimal places."""
    return F.round(F.col(budget_col) / 12, 6)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles; null if `denominator` is 0. High-precision decimals keep only 6 places."""
    return F.try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def divide_to_cents(amount: Column, divisor: Column) -> Column:
    """Return `amount / divisor` rounded to cents, half away from zero, or null if `divisor` is 0.

    Decimal division rounds implicitly, and double rounding can be off by a cent. Subtracting the
    remainder first makes the division exact.
    """
    denominator = F.nullif(F.abs(divisor), F.lit(0)) * 2
    numerator = F.abs(amount) * 200 + F.abs(divisor)
    magnitude = ((numerator - numerator % denominator) / denominator / 100).cast(
        "decimal(30,2)"
    )
    return F.when((amount < 0) != (divisor < 0), -magnitude).otherwise(magnitude)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double as the last step before displaying a result."""
    return df.selectExpr(
        *(
            f"double({name}) AS {name}" if data_type.startswith("decimal") else name
            for name, data_type in df.dtypes
        )
    )


def _to_hundredths_sql(column: str) -> str:
    """Build SQL for integer hundredths. Rejects scales above 2; the check resolves at plan time."""
    type_check_sql = f"typeof({column}) RLIKE 'int$|,[012][)]$'"
    error_sql = (
        f"raise_error('{column} must be an exact number with at most two decimals')"
    )
    return f"if({type_check_sql}, bigint(rint(double({column}) * 100)), {error_sql})"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
