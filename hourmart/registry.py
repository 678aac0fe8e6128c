"""Registry of the jobs and reports that run against a source, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from hourmart.learning import queries as learning
from hourmart.networks import queries as networks
from hourmart.plans import (
    build,
    capture,
    ingest,
    marts,
    merges,
    month_loads,
    refresh,
    steps,
)
from hourmart.quality import queries as quality
from hourmart.reports import queries as reports
from hourmart.streaming import queries as streaming

Query = Callable[..., DataFrame]

_JOBS = (
    build.build_all_models,
    build.build_with_quality_gates,
    build.build_with_own_checks,
    marts.fct_project_monthly,
    marts.fct_timesheet_monthly,
    marts.dim_project,
    marts.dim_employee,
    marts.dim_client,
    marts.dim_office,
    marts.fill_stub_dimensions,
    marts.fact_with_unknown_members,
    month_loads.load_project_month,
    month_loads.backfill_project_months,
    ingest.ingest_entry_files,
    merges.merge_entry_changes,
    merges.upsert_dim_project,
    merges.merge_employee_versions,
    refresh.refresh_changed_months,
    refresh.rekey_fact_projects,
    refresh.nightly_star_update,
    capture.capture_employee_versions,
)

# Modules whose public functions are all queries.
_QUERY_MODULES = (steps, quality, reports, networks, streaming, learning)

QUERIES: dict[str, Query] = {job.__name__: job for job in _JOBS} | {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def defining_sql(query: Query) -> str | None:
    """Return the DuckDB SQL equivalent of a query with its default arguments, or None if absent.

    The SQL is stored in the `sql` directory of the query's package and references sources by name.
    """
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return sql_file.read_text() if sql_file.is_file() else None
