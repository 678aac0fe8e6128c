"""YYYYMM helpers and date arithmetic. Results are independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# First and last month of the reporting calendar.
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2030, 12, 1)


def validate_month(month: int) -> None:
    """Raise ValueError unless `month` is a valid YYYYMM integer."""
    if not isinstance(month, int) or not (
        1000 <= month // 100 <= 9999 and 1 <= month % 100 <= 12
    ):
        raise ValueError(
            f"A month must be an integer of the form YYYYMM, not {month!r}"
        )


def month_start(month: int) -> date:
    """Return the first day of a YYYYMM month."""
    validate_month(month)
    return date(month // 100, month % 100, 1)


def month_range(start: int, end: int) -> list[int]:
    """Return the YYYYMM months from `start` to `end`, inclusive."""
    if month_start(start) > month_start(end):
        raise ValueError(f"The first month {start} lies after the last month {end}")
    return [month for month in range(start, end + 1) if 1 <= month % 100 <= 12]


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal without a time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def run_timestamp(as_of: datetime | None = None) -> Column:
    """Return `as_of` as the run timestamp, defaulting to the session's current local time."""
    return F.localtimestamp() if as_of is None else timestamp_ntz_literal(as_of)


def format_timestamp(timestamp_col: str) -> Column:
    """Format as 'YYYY-MM-DD hh:mm:ss', avoiding `date_format`, which shifts times in a DST gap."""
    return F.substring_index(F.col(timestamp_col).cast("string"), ".", 1)


def report_month(date_col: Column | str = "entry_date") -> Column:
    return F.trunc(date_col, "month").alias("report_month")


def in_months(
    month_starts: Iterable[date | str], date_col: str = "entry_date"
) -> Column:
    """Build a filter for the given months, using date ranges to allow predicate pushdown."""
    predicates = [
        f"{date_col} BETWEEN DATE '{start}' AND last_day(DATE '{start}')"
        for start in month_starts
    ]
    return F.expr(" OR ".join(predicates) or "false")


def quarter_start(date_col: Column | str = "entry_date") -> Column:
    return F.trunc(date_col, "quarter").alias("quarter_start")


def week_start(date_col: Column | str = "entry_date") -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week").alias("week_start")


def subtract_months(date_col: Column, months: int) -> Column:
    """Subtract months from a date or timestamp, preserving the time of day."""
    return date_col - F.expr(f"INTERVAL {months} MONTHS")


def month_index(date_col: Column | str) -> Column:
    """Return the months since year 0, for computing differences in calendar months."""
    return F.year(date_col) * 12 + F.month(date_col)


def year_month_int(date_col: Column | str) -> Column:
    """Convert a date to a YYYYMM integer."""
    return F.year(date_col) * 100 + F.month(date_col)


def year_month_to_date(month_col: str) -> Column:
    """Convert a YYYYMM column to the first day of the month."""
    return F.expr(f"make_date({month_col} div 100, {month_col} % 100, 1)")


def months_spanned(start: Column, end: Column) -> Column:
    """Return the first day of each month spanned by `start` through `end`, or null if none."""
    start_month = F.trunc(start, "month")
    end_month = F.trunc(end, "month")
    return F.when(
        start_month <= end_month,
        F.sequence(start_month, end_month, F.expr("INTERVAL 1 MONTH")),
    )


def count_weekdays(start: Column, end: Column) -> Column:
    """Count weekdays (Mon-Fri) from `start` to `end`, inclusive; return 0 if `end` is earlier."""

    def count_weekdays_before(date_col: Column) -> Column:
        full_weeks = F.floor(F.unix_date(F.trunc(date_col, "week")) / 7)
        return full_weeks * 5 + F.least(F.weekday(date_col), F.lit(5))

    return F.greatest(
        count_weekdays_before(F.date_add(end, 1)) - count_weekdays_before(start),
        F.lit(0),
    )


def calendar_attributes(date_col: Column | str) -> dict[str, Column]:
    """Return month-level calendar attributes for a date, keyed by column name."""
    return {
        "year": F.year(date_col),
        "month_number": F.month(date_col),
        # Pad full names to the width of "September", as fixed-width reports expect.
        "month_name": F.rpad(F.date_format(date_col, "MMMM"), 9, " "),
        "month_short": F.date_format(date_col, "MMM"),
        "quarter": F.quarter(date_col),
        "quarter_name": F.concat(F.lit("Q"), F.quarter(date_col).cast("string")),
        "year_month_int": year_month_int(date_col),
        "year_month_str": F.date_format(date_col, "yyyy-MM"),
    }
