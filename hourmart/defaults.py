"""Default date ranges for jobs and reports."""

from datetime import date, datetime

from hourmart.functions.dates import month_range

# The reporting period, as dates and as YYYYMM months.
REPORT_START_DATE = date(2023, 1, 1)
REPORT_DATE = date(2025, 6, 30)
REPORT_MONTHS = tuple(month_range(202301, 202506))

# Fixed run time for evaluating loads whose lookback window depends on the current time.
REFERENCE_RUN_TIME = datetime(2025, 1, 15, 12)
