"""Test that quality checks detect injected errors and estimates and samples stay in tolerance."""

import pytest
from pyspark.errors import PySparkException

from hourmart.plans import marts
from hourmart.plans.build import build_all_models
from hourmart.quality import checks, entry_audits, queries
from hourmart.sources.readers import read_source
from hourmart.sources.staged import read_approved
from tests import small_firm
from tests.helpers import assert_same_rows, create_duckdb_connection, create_source_df


def failures(report_df) -> dict:
    rows = report_df.collect()
    assert len(rows) == 39
    return {row[:3]: row.failures for row in rows if not row.passed}


def test_quality_report_detects_injected_errors(spark, small_source, warehouse):
    first, second, third, *rest = small_firm.ENTRIES
    source = small_source(
        entries=[first, first, second, {**third, "project_id": None}, *rest]
    )
    build_all_models(spark, source, warehouse.root)
    warehouse.publish(
        "dim_client", warehouse.read("dim_client").filter("client_key != 10")
    )
    assert failures(queries.quality_report(spark, source, warehouse.root)) == {
        ("stg_src_timesheet_entries", "unique", "entry_id"): 1,
        ("stg_src_timesheet_entries", "not_null", "project_id"): 1,
        ("stg_timesheet_entries", "not_null", "project_id"): 1,
        ("stg_src_timesheet_entries", "daily_hours", "hours"): 1,
        ("fct_timesheet_monthly", "relationships", "client_key"): 3,
    }


def test_checks_return_violating_rows(spark):
    projects_df = create_source_df(spark, "src_projects", small_firm.PROJECTS)
    clients_df = create_source_df(
        spark, "src_clients", [{"client_id": key} for key in (10, 10, 30, None)]
    )
    orphans_df = checks.check_relationship(
        projects_df, "client_id", clients_df, "client_id"
    )
    assert_same_rows(orphans_df, projects_df.filter("project_id IN (3, 7)"))
    assert_same_rows(
        checks.check_not_null(projects_df, "client_id"),
        projects_df.filter("project_id = 4"),
    )
    assert_same_rows(
        checks.check_unique(projects_df, "project_manager_id"), [(1, 2), (2, 2)]
    )
    assert_same_rows(
        checks.check_grain(projects_df, ["project_manager_id", "office_id"]),
        [(None, 200, 2)],
    )


def test_daily_hours_check_allows_exactly_24_hours(spark, small_source):
    (violation,) = queries.check_daily_hours(spark, small_source()).collect()
    assert (str(violation.entry_date), violation.total_daily_hours) == (
        "2024-10-15",
        24.25,
    )


def test_reconciliation_fails_on_stale_fact_table(spark, small_source, warehouse):
    marts.fct_timesheet_monthly(
        spark, small_source(entries=small_firm.ENTRIES[1:]), warehouse.root
    )
    with pytest.raises(PySparkException, match="don't balance in 2024-10-01"):
        queries.reconcile_fact_hours(spark, small_source(), warehouse.root).count()


@pytest.mark.parametrize("source_name", ["messy_source", "sample_source"])
def test_profile_has_exact_counts_and_distinct_estimates_in_tolerance(
    spark, request, source_name
):
    source = request.getfixturevalue(source_name)
    profile = queries.profile_sources(spark, source).collect()
    assert len({row[:2] for row in profile}) == len(profile) == 57
    with create_duckdb_connection(source) as db:
        for table, column, row_count, null_count, approx_distinct in profile:
            counts_sql = f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}"
            expected_count, non_null_count, exact_distinct = db.sql(
                counts_sql
            ).fetchall()[0]
            assert (row_count, null_count) == (
                expected_count,
                expected_count - non_null_count,
            )
            assert approx_distinct == pytest.approx(exact_distinct, rel=0.05, abs=2)


@pytest.mark.parametrize(
    ("source_name", "size"), [("messy_source", 3), ("sample_source", 25)]
)
def test_sample_fills_every_stratum_without_bias(spark, request, source_name, size):
    source = request.getfixturevalue(source_name)
    with create_duckdb_connection(source) as db:
        db.register("drawn", queries.audit_sample(spark, source, size).toArrow())
        db.sql("""CREATE TABLE population AS
               SELECT *, count(*) OVER stratum AS stratum_size,
                   row_number() OVER (stratum ORDER BY entry_id) AS position
               FROM (SELECT DISTINCT entry_id, office_id,
                         date_trunc('month', entry_date)::DATE AS month
                     FROM src_timesheet_entries JOIN src_projects USING (project_id)
                     WHERE is_approved AND is_billable AND entry_date IS NOT NULL)
               WINDOW stratum AS (PARTITION BY office_id, month)""")
        assert_same_rows(
            db.sql("""SELECT d.office_id, report_month, d.stratum_size, count(*),
                       count(DISTINCT p.entry_id), min(weight)
                   FROM drawn d LEFT JOIN population p ON p.entry_id = d.entry_id
                       AND month = report_month AND p.office_id IS NOT DISTINCT FROM d.office_id
                   GROUP BY ALL""").fetchall(),
            db.sql(f"""SELECT DISTINCT office_id, month, stratum_size,
                        least(stratum_size, {size}) AS n, n, stratum_size / n
                    FROM population""").fetchall(),
        )
        mean_position_sql = """SELECT avg((position - 0.5) / stratum_size)
                       FROM population SEMI JOIN drawn USING (entry_id)"""
        assert 0.45 < db.sql(mean_position_sql).fetchall()[0][0] < 0.55


def test_sample_depends_on_seed_not_row_order(spark, messy_source):
    entries_df = read_approved(spark, messy_source)
    projects_df = read_source(spark, messy_source, "src_projects")

    def sample(df, seed: int) -> set:
        return set(entry_audits.stratified_sample(df, projects_df, 2, seed).collect())

    assert sample(entries_df, 1) == sample(
        entries_df.repartition(5).sortWithinPartitions("hours"), 1
    )
    assert sample(entries_df, 1) != sample(entries_df, 2)
