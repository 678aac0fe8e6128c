"""The full build: six staging views and seven tables, each validated after it is built."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourmart.functions.dates import validate_month
from hourmart.functions.measures import zero_if_null
from hourmart.operators import dimensions, snapshot, staging, star
from hourmart.quality.own_checks import (
    DEFAULT_CUSTOM_CHECKS,
    CustomCheck,
    read_custom_checks,
)
from hourmart.quality.suite import get_checks_for_models, run_checks
from hourmart.session import run_concurrently
from hourmart.sources.readers import read_sources
from hourmart.sources.schemas import SNAPSHOT_SOURCES, STAR_SOURCES
from hourmart.storage.tables import Warehouse, publish_view
from hourmart.streaming.totals import fact_ledger, streamed_fact

FACT_TABLE = "fct_timesheet_monthly"

# 'error' blocks downstream models on a failed check, 'warn' only reports it, 'off' skips checks.
SEVERITIES = ("error", "warn", "off")

# The column summed as a control total in the build summary, to reconcile a model with its source.
CONTROL_COLUMNS = {
    "stg_projects": "budget_usd",
    "stg_timesheet_entries": "hours",
    "stg_src_projects": "budget_usd",
    "stg_src_timesheet_entries": "hours",
    "dim_project": "budget_usd",
    "fct_project_monthly": "revenue_usd",
    "fct_timesheet_monthly": "revenue_usd",
}


@dataclass(frozen=True)
class Model:
    """A view or table that `define` derives from `inputs`, which are sources or upstream models."""

    name: str
    define: Callable[..., DataFrame]
    inputs: tuple[str, ...] = ()
    partition_by: str | None = None

    @property
    def kind(self) -> str:
        return "view" if self.name.startswith("stg_") else "table"


@dataclass(frozen=True)
class ModelResult:
    """The result of building one model.

    `rows` is None if the model was skipped. `failed_checks` counts the failed built-in checks, or
    is None if they did not run. `own_failures` maps each executed custom check to its failure count.
    """

    model: Model
    rows: DataFrame | None = None
    failed_checks: int | None = None
    own_failures: Mapping[CustomCheck, int] = field(default_factory=dict)

    @property
    def status(self) -> str:
        if self.rows is None:
            return "skipped"
        if self.blocks("error"):
            return "failed"
        return "built" if self.failed_checks is None else "passed"

    def blocks(self, severity: str) -> bool:
        """Return whether downstream models are blocked, given the built-in checks' `severity`."""
        errors = [
            count
            for check, count in self.own_failures.items()
            if check.severity == "error"
        ]
        if severity == "error":
            errors.append(self.failed_checks)
        return self.rows is None or any(errors)


def _get_model_layers(
    spark: SparkSession, sources: Collection[str], snapshot_month: int
) -> list[Sequence[Model]]:
    """Return the view, dimension and fact layers, in dependency order for models and checks."""
    views = [
        Model(f"stg_{table}", staging.STAGES[table], (table,)) for table in sources
    ]
    project_inputs = ("stg_src_projects",)
    dimension_tables = (
        Model("dim_project", dimensions.dim_project, project_inputs),
        Model("dim_employee", dimensions.dim_employee, ("stg_src_employees",)),
        Model("dim_client", dimensions.dim_client, project_inputs),
        Model("dim_office", dimensions.dim_office, project_inputs),
        Model("dim_date", partial(dimensions.dim_date, spark)),
    )
    star_fact = Model(
        "fct_timesheet_monthly",
        star.fct_timesheet_monthly,
        ("stg_src_timesheet_entries", "dim_employee", "dim_project"),
        partition_by="report_month",
    )
    snapshot_fact = Model(
        "fct_project_monthly",
        partial(snapshot.fct_project_monthly, snapshot_month=snapshot_month),
        ("stg_projects", "stg_timesheet_entries", "stg_employees"),
    )
    has_snapshot = all(table in sources for table in SNAPSHOT_SOURCES)
    return [
        views,
        dimension_tables,
        [star_fact, snapshot_fact] if has_snapshot else [star_fact],
    ]


def read_build_sources(
    spark: SparkSession, source: str, star_only: bool = False
) -> dict[str, DataFrame]:
    """Return the validated sources for the full build or only the star schema, keyed by name."""
    names = STAR_SOURCES if star_only else SNAPSHOT_SOURCES + STAR_SOURCES
    return dict(zip(names, read_sources(spark, source, *names)))


def build(
    sources: Mapping[str, DataFrame],
    warehouse: Warehouse,
    snapshot_month: int = snapshot.DEFAULT_SNAPSHOT_MONTH,
    severity: str = "off",
    run_id: str | None = None,
    *,
    checks: Sequence[CustomCheck] = (),
    database: str | None = None,
    session_views: bool = True,
) -> list[ModelResult]:
    """Build the star schema, and the snapshot if its sources are given; return per-model results.

    With severity 'error', a model is skipped and keeps its previous version if any input failed a
    check or was skipped. An interrupted build can be rerun; with the same `run_id`, tables it
    already published are not rewritten. Custom `checks` gate the build in the same way, each
    according to its own severity.

    `session_views` registers each model as a session view and should be disabled for dry runs.
    If `database` is given, each table is also registered persistently in that catalog database.
    """
    validate_month(snapshot_month)
    if severity not in SEVERITIES:
        raise ValueError(f"The severity must be one of {SEVERITIES}, not {severity!r}")
    layers = _get_model_layers(warehouse.spark, sources, snapshot_month)
    _validate_check_dependencies(checks, layers)
    datasets = dict(sources)
    blocking_models: set[str] = set()

    def build_model(model: Model) -> ModelResult:
        if blocking_models.intersection(model.inputs):
            return ModelResult(model)
        df = model.define(*(datasets[name] for name in model.inputs))
        if model.kind == "table":
            table = warehouse.table(model.name)
            if run_id is None or table.last_run_id() != run_id:
                table.replace(df, model.partition_by, run_id)
            if database:
                table.expose(f"{database}.{model.name}")
            df = table.read()
        if session_views:
            publish_view(model.name, df)
        if severity == "off":
            return ModelResult(model, df)
        report = run_checks(
            {**datasets, model.name: df}, get_checks_for_models([model.name])
        )
        return ModelResult(
            model, df, sum(not check.passed for check in report.collect())
        )

    def run_custom_checks(outcome: ModelResult) -> ModelResult:
        model_checks = (check for check in checks if check.model == outcome.model.name)
        failures = {
            check: check.count(datasets)
            for check in model_checks
            if check.needs <= datasets.keys()
        }
        return replace(outcome, own_failures=failures)

    outcomes: list[ModelResult] = []
    for layer in layers:
        results = run_concurrently(warehouse.spark, build_model, layer)
        datasets |= {
            result.model.name: result.rows
            for result in results
            if result.rows is not None
        }
        outcomes += (
            run_concurrently(warehouse.spark, run_custom_checks, results)
            if checks
            else results
        )
        blocking_models.update(
            result.model.name for result in outcomes if result.blocks(severity)
        )
    return outcomes


def published_models(
    sources: Mapping[str, DataFrame], warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Return the staging views and currently published tables for `sources`, keyed by name."""
    views, *layers = _get_model_layers(
        warehouse.spark, sources, snapshot.DEFAULT_SNAPSHOT_MONTH
    )
    staged = {view.name: view.define(*map(sources.get, view.inputs)) for view in views}
    tables = {
        table.name: warehouse.read(table.name) for layer in layers for table in layer
    }
    return staged | tables | {FACT_TABLE: published_fact(warehouse)}


def published_fact(warehouse: Warehouse) -> DataFrame:
    """Read the most recently published fact table, batch or streaming. Both cover all entries."""
    batch_table = warehouse.table(FACT_TABLE)
    if fact_ledger(warehouse).table.published_at() > batch_table.published_at():
        return streamed_fact(warehouse)
    return batch_table.read()


def published_star(warehouse: Warehouse) -> star.Star:
    """Read the currently published star schema, for reports that need not rescan the entries."""
    dimension_tables = map(warehouse.read, ("dim_employee", "dim_project"))
    return star.Star(published_fact(warehouse), *dimension_tables, warehouse.read)


def build_all_models(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    snapshot_month: int = snapshot.DEFAULT_SNAPSHOT_MONTH,
    star_only: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Run the build, then read each model back to report its row count and control total."""
    sources = read_build_sources(spark, source, star_only)
    outcomes = build(
        sources, Warehouse(spark, target), snapshot_month, database=database
    )
    return reduce(DataFrame.union, map(_compute_control_totals, outcomes))


def build_with_quality_gates(spark: SparkSession, source: str) -> DataFrame:
    """Dry-run the build with severities 'error' and 'warn' to show which models get blocked."""
    sources = read_build_sources(spark, source)

    def dry_run(severity: str) -> DataFrame:
        outcomes = build(
            sources, Warehouse(spark), severity=severity, session_views=False
        )
        return reduce(
            DataFrame.union,
            (_build_quality_gate_row(spark, severity, result) for result in outcomes),
        )

    error_report, warn_report = run_concurrently(spark, dry_run, ("error", "warn"))
    return error_report.union(warn_report)


def build_with_own_checks(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    checks_file: str | None = None,
) -> DataFrame:
    """Run the build gated by the custom checks in `checks_file` (or the defaults) and report each.

    The built-in checks also run, but only warn. Without a `target`, the build is a dry run.
    """
    checks = read_custom_checks(checks_file) if checks_file else DEFAULT_CUSTOM_CHECKS
    sources = read_build_sources(spark, source)
    warehouse = Warehouse(spark, target)
    outcomes = build(
        sources, warehouse, severity="warn", checks=checks, session_views=bool(target)
    )
    counts = {
        check: count
        for result in outcomes
        for check, count in result.own_failures.items()
    }
    return spark.createDataFrame(
        [
            (c.name, c.model, c.severity, counts.get(c), c.status(counts.get(c)))
            for c in checks
        ],
        "check_name string, model string, severity string, failures bigint, status string",
    )


def _validate_check_dependencies(
    checks: Sequence[CustomCheck], layers: list[Sequence[Model]]
) -> None:
    depths = {
        model.name: depth for depth, layer in enumerate(layers) for model in layer
    }
    for check in checks:
        for name in check.needs:
            if name not in depths or depths[name] > depths.get(
                check.model, len(layers)
            ):
                raise ValueError(
                    f"The check {check.name} needs {name}, which isn't built by then"
                )


def _compute_control_totals(outcome: ModelResult) -> DataFrame:
    column = CONTROL_COLUMNS.get(outcome.model.name)
    control_total = zero_if_null(F.sum(column)) if column else F.lit(None)
    return outcome.rows.agg(
        F.lit(outcome.model.name).alias("model"),
        F.lit(outcome.model.kind).alias("kind"),
        F.count("*").alias("row_count"),
        control_total.cast("double").alias("control_total"),
    )


def _build_quality_gate_row(
    spark: SparkSession, severity: str, outcome: ModelResult
) -> DataFrame:
    labels = (
        F.lit(severity).alias("severity"),
        F.lit(outcome.model.name).alias("model"),
        F.lit(outcome.status).alias("status"),
        F.lit(outcome.failed_checks).cast("bigint").alias("failed_checks"),
    )
    if outcome.rows is None:
        return spark.range(1, numPartitions=1).select(
            *labels, F.expr("bigint(NULL) AS row_count")
        )
    return outcome.rows.agg(*labels, F.count("*").alias("row_count"))
