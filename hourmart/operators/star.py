"""Star schema fact table: approved work attributed to the employee version valid on its date."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmart.functions.dates import report_month
from hourmart.functions.measures import FACT_MEASURES, fact_aggregates, sum_measures
from hourmart.operators import dimensions, staging
from hourmart.operators.joins import join_summary, salted_join

FACT_GRAIN = ("project_key", "employee_key", "report_month")
PROJECT_GRAIN = ("project_key", "report_month")


def attach_employee_version(
    entries: DataFrame, dim_employee: DataFrame, *attributes: str
) -> DataFrame:
    """Add `employee_key` and `attributes` with a point-in-time join on the entry date.

    Validity is the date interval [valid_from, valid_to), so the day of a change belongs to the new
    version. Unmatched entries are dropped, and overlapping versions duplicate an entry.
    """
    versions = dim_employee.select(
        "employee_id",
        "employee_key",
        *attributes,
        F.col("valid_from").cast("date").alias("first_day"),
        F.col("valid_to").cast("date").alias("end_day"),
    )
    is_valid = "first_day <= entry_date AND entry_date < end_day"
    joined = salted_join(entries, versions, ["employee_id"], where=is_valid)
    return joined.drop("first_day", "end_day")


def monthly_version_hours(
    entries: DataFrame, grain: Sequence[str] = FACT_GRAIN
) -> DataFrame:
    """Aggregate entries joined to employee versions, at the fact grain or a coarser one.

    Only billable work counts toward revenue.
    """
    keyed = entries.select(
        "*", F.col("project_id").alias("project_key"), report_month()
    )
    return keyed.groupBy(*grain).agg(
        *(expr.alias(name) for name, expr in fact_aggregates().items())
    )


def project_keys(dim_project: DataFrame) -> DataFrame:
    return dim_project.selectExpr(
        "project_key", "client_id AS client_key", "office_id AS office_key"
    )


def attach_project_keys(monthly_totals: DataFrame, dim_project: DataFrame) -> DataFrame:
    """Denormalize the project's client and office keys onto the totals to save dashboards a join.

    Unknown projects are dropped, and duplicate project rows duplicate their totals.
    """
    grain = [column for column in monthly_totals.columns if column not in FACT_MEASURES]
    return monthly_totals.join(project_keys(dim_project), "project_key").select(
        *grain, "client_key", "office_key", *FACT_MEASURES
    )


def detach_project_keys(fact: DataFrame) -> DataFrame:
    """Undo `attach_project_keys`: drop client and office keys and deduplicate on the fact grain."""
    return fact.select(*FACT_GRAIN, *FACT_MEASURES).dropDuplicates(list(FACT_GRAIN))


def fct_timesheet_monthly(
    entries: DataFrame,
    dim_employee: DataFrame,
    dim_project: DataFrame,
    grain: Sequence[str] = FACT_GRAIN,
) -> DataFrame:
    """Aggregate hours and revenue of staged entries by project, employee version and month.

    Entries are aggregated before the project join to reduce the number of rows joined.
    """
    monthly_totals = monthly_version_hours(
        attach_employee_version(entries, dim_employee), grain
    )
    return attach_project_keys(monthly_totals, dim_project)


@dataclass(frozen=True)
class Star:
    """The fact table and its dimensions, either published or derived from the sources.

    Few reports need the date, client and office dimensions, so these are loaded on demand: by name
    with `read_dimension` if it is set, and otherwise derived (client and office from the projects).
    """

    fact: DataFrame
    dim_employee: DataFrame
    dim_project: DataFrame
    read_dimension: Callable[[str], DataFrame] | None = None

    @classmethod
    def derive(
        cls,
        src_entries: DataFrame,
        src_employees: DataFrame,
        src_projects: DataFrame,
        grain: Sequence[str] = FACT_GRAIN,
    ) -> "Star":
        """Build the star schema as lazy DataFrames over its sources.

        `PROJECT_GRAIN` makes the fact table much smaller for reports that need no employee detail.
        """
        employees = dimensions.dim_employee(
            staging.stage_employee_versions(src_employees)
        )
        projects = dimensions.dim_project(staging.stage_star_projects(src_projects))
        entries = staging.stage_approved_entries(src_entries)
        return cls(
            fct_timesheet_monthly(entries, employees, projects, grain),
            employees,
            projects,
        )

    def with_attributes(self, df: DataFrame, *attributes: str) -> DataFrame:
        """Join dimension attributes to fact rows, or to aggregates that retain the dimension key.

        The fact table already reflects duplicate dimension rows, so they are deduplicated here.
        """
        missing = list(attributes)
        for key, dimension in self._dimensions():
            if available := [name for name in missing if name in dimension.columns]:
                df = join_summary(
                    df, dimension.select(key, *available).distinct(), [key], "left"
                )
            if not (missing := [name for name in missing if name not in available]):
                break
        return df

    def _dimensions(self) -> Iterator[tuple[str, DataFrame]]:
        yield "employee_key", self.dim_employee
        yield "project_key", self.dim_project
        read = self.read_dimension or self._derive_dimension
        yield "report_month", read("dim_date")
        yield "client_key", read("dim_client")
        yield "office_key", read("dim_office")

    def _derive_dimension(self, name: str) -> DataFrame:
        if name == "dim_date":
            return dimensions.dim_date(self.fact.sparkSession)
        return dimensions.build_stub_dimension(
            self.dim_project, name.removeprefix("dim_")
        )


def slice_star(star: Star, *group_cols: str) -> DataFrame:
    """Aggregate hours and revenue by any columns of the fact table or its five dimensions."""
    attributes = [name for name in group_cols if name not in star.fact.columns]
    return (
        star.with_attributes(star.fact, *attributes)
        .groupBy(*group_cols)
        .agg(*sum_measures(*FACT_MEASURES))
    )
