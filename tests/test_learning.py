"""Tests for the ML models: scoring coverage, holdout performance and data leakage."""

import numpy as np
import pandas as pd
import pytest

from hourmart.learning import queries
from tests import messy_firm
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    create_duckdb_connection,
    write_source,
)

# The rows that each model must score, excluding the prediction column.
SCORED_ROWS_SQL = {
    queries.impute_hourly_rates: """
        SELECT DISTINCT entry_id, if(hourly_rate_usd IS NULL, 'missing', 'test') AS split,
            hourly_rate_usd::DOUBLE AS actual_rate_usd
        FROM src_timesheet_entries
        WHERE is_billable AND (hourly_rate_usd IS NULL OR entry_id % 5 = 0)""",
    queries.classify_billable_flag: """
        SELECT DISTINCT entry_id, if(is_billable IS NULL, 'missing', 'test') AS split, is_billable
        FROM src_timesheet_entries WHERE is_billable IS NULL OR entry_id % 5 = 0""",
    queries.predict_unapproved_entries: """
        SELECT DISTINCT entry_id, if(created_at < '2025-06-01', 'test', 'open') AS split,
            if(split = 'test', NOT is_approved, NULL) AS unapproved
        FROM src_timesheet_entries WHERE is_approved IS NOT NULL AND created_at >= '2025-01-01'""",
    queries.predict_budget_overrun: """
        SELECT project_id, if(finished, 'test', 'open') AS split,
            if(finished, budget_usd < (
                SELECT coalesce(sum(hours * hourly_rate_usd), 0) FROM src_timesheet_entries e
                WHERE e.project_id = p.project_id AND is_approved AND is_billable), NULL) AS overran
        FROM (SELECT DISTINCT *,
                  (status = 'Closed' AND actual_end_date IS NOT NULL) IS TRUE AS finished
              FROM src_projects) p
        WHERE budget_usd > 0 AND start_date BETWEEN '2023-01-01' AND '2025-06-02'
            AND NOT (finished AND actual_end_date < '2024-07-01')""",
    queries.forecast_project_hours: """
        WITH months AS (
            SELECT project_id, date_trunc('month', entry_date) AS month,
                coalesce(sum(hours), 0)::DOUBLE AS hours
            FROM src_timesheet_entries SEMI JOIN src_projects USING (project_id)
            WHERE is_approved GROUP BY ALL)
        SELECT a.project_id, (a.month + INTERVAL 1 MONTH)::DATE AS target_month,
            a.hours AS previous_hours,
            if(target_month < '2025-07-01', coalesce(b.hours, 0), NULL) AS actual_hours
        FROM months a
        LEFT JOIN months b ON b.project_id = a.project_id AND b.month = a.month + INTERVAL 1 MONTH
        WHERE a.month BETWEEN '2024-12-01' AND '2025-06-01'""",
    queries.segment_work_patterns: """
        SELECT employee_id, avg((is_billable IS TRUE)::INT) AS billable_share,
            avg((isodow(entry_date) > 5)::INT) AS weekend_share,
            coalesce(sum(hours), 0) / count(DISTINCT entry_date) AS hours_per_day,
            count(*) / count(DISTINCT entry_date) AS entries_per_day
        FROM (SELECT DISTINCT * FROM src_timesheet_entries)
        WHERE is_approved AND employee_id IS NOT NULL AND entry_date IS NOT NULL GROUP BY ALL""",
}

CLIENT_WORK_SQL = """
    SELECT employee_id, client_id, min(entry_date) < '2025-01-01' AS in_history
    FROM src_timesheet_entries JOIN src_projects USING (project_id)
    SEMI JOIN src_employees USING (employee_id)
    WHERE is_approved AND is_billable AND entry_date IS NOT NULL AND client_id IS NOT NULL
    GROUP BY ALL"""


def by_name(query) -> str:
    return query.__name__


@pytest.fixture(scope="module")
def large_source(data_dir) -> str:
    return str(data_dir / "sf0.1")


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels.astype(bool)
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@pytest.mark.parametrize("query", SCORED_ROWS_SQL, ids=by_name)
def test_all_eligible_rows_get_finite_scores_on_messy_data(spark, messy_source, query):
    result = query(spark, messy_source)
    prediction_col = result.columns[-1]
    assert_matches_sql(
        result.drop(prediction_col), SCORED_ROWS_SQL[query], messy_source
    )
    upper_bound = {"risk": 1, "probability": 1, "segment": 4}.get(prediction_col, 1e6)
    assert all(0 <= row[prediction_col] <= upper_bound for row in result.collect())


@pytest.mark.parametrize(
    "query",
    [
        queries.classify_billable_flag,
        queries.impute_hourly_rates,
        queries.segment_work_patterns,
    ],
    ids=by_name,
)
def test_single_entry_is_scored_without_training_data(spark, tmp_path, query):
    entry = {
        "entry_id": 5,
        "employee_id": 1,
        "entry_date": "2024-01-01",
        "is_billable": True,
        "is_approved": True,
    }
    (scored_row,) = query(
        spark, write_source(tmp_path, src_timesheet_entries=[entry])
    ).collect()
    assert scored_row[-1] in (0, 0.5)


def hide_rate(entry: dict) -> dict:
    held_out = entry["entry_id"] % 5 == 0 and entry["hourly_rate_usd"] is not None
    return {"hourly_rate_usd": 7777} if held_out else {}


def hide_flag(entry: dict) -> dict:
    held_out = entry["entry_id"] % 5 == 0 and entry["is_billable"] is not None
    return {"is_billable": not entry["is_billable"]} if held_out else {}


def hide_approval(entry: dict) -> dict:
    held_out = (
        entry["created_at"]
        and entry["created_at"].year >= 2025
        and entry["is_approved"] is not None
    )
    return (
        {"is_approved": not entry["is_approved"], "approved_at": None}
        if held_out
        else {}
    )


def hide_future(entry: dict) -> dict:
    return (
        {"hours": 77, "project_id": 1}
        if entry["entry_date"] and entry["entry_date"].year >= 2025
        else {}
    )


@pytest.mark.parametrize(
    ("query", "hide", "where"),
    [
        (queries.impute_hourly_rates, hide_rate, "true"),
        (queries.classify_billable_flag, hide_flag, "true"),
        (queries.predict_unapproved_entries, hide_approval, "true"),
        (queries.forecast_project_hours, hide_future, "target_month = '2025-01-01'"),
        (queries.recommend_client_staffing, hide_future, "true"),
    ],
)
def test_holdout_does_not_leak_into_predictions(
    spark, messy_source, tmp_path, query, hide, where
):
    tables = messy_firm.tables()
    perturbed = [{**entry, **hide(entry)} for entry in tables["src_timesheet_entries"]]
    perturbed_source = write_source(
        tmp_path, **{**tables, "src_timesheet_entries": perturbed}
    )

    def get_predictions(source: str) -> np.ndarray:
        return np.array(
            sorted(
                (row[0], row[-1]) for row in query(spark, source).where(where).collect()
            )
        )

    original = get_predictions(messy_source)
    assert len(original) > 0
    np.testing.assert_allclose(get_predictions(perturbed_source), original, rtol=1e-6)


def test_overrun_risk_ignores_future_entries_and_status(spark, messy_source, tmp_path):
    original = (
        queries.predict_budget_overrun(spark, messy_source)
        .toPandas()
        .set_index("project_id")
    )
    tables = messy_firm.tables()
    tables["src_projects"] = [
        (
            {**row, "status": "Active", "actual_end_date": None}
            if row["project_id"] in original.index
            else row
        )
        for row in tables["src_projects"]
    ]
    future_entry = {
        "entry_date": "2026-01-01",
        "hours": 999,
        "hourly_rate_usd": 999,
        "is_billable": True,
        "is_approved": True,
    }
    tables["src_timesheet_entries"] += [
        {**future_entry, "entry_id": -1 - index, "project_id": project_id}
        for index, project_id in enumerate(original.index)
    ]
    perturbed = queries.predict_budget_overrun(
        spark, write_source(tmp_path, **tables)
    ).toPandas()
    np.testing.assert_allclose(
        perturbed.risk, original.risk[perturbed.project_id], rtol=1e-6
    )


@pytest.mark.parametrize(
    ("query", "least_area"),
    [
        (queries.classify_billable_flag, 0.8),
        (queries.predict_unapproved_entries, 0.6),
        (queries.predict_budget_overrun, 0.65),
    ],
)
def test_classifier_meets_minimum_holdout_auc(spark, large_source, query, least_area):
    held_out = query(spark, large_source).where("split = 'test'").toPandas()
    assert area_under_roc(held_out.iloc[:, 2], held_out.iloc[:, 3]) >= least_area


def test_imputed_rates_outperform_median_baseline(spark, sample_source):
    held_out = (
        queries.impute_hourly_rates(spark, sample_source)
        .where("split = 'test'")
        .toPandas()
    )
    actual = held_out.actual_rate_usd
    assert (held_out.predicted_rate_usd - actual).abs().mean() < 0.5 * (
        actual.median() - actual
    ).abs().mean()


def test_forecast_outperforms_previous_month_baseline(spark, sample_source):
    backtest = queries.forecast_project_hours(spark, sample_source).dropna().toPandas()
    mae = (
        backtest[["predicted_hours", "previous_hours"]]
        .sub(backtest.actual_hours, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_hours < 0.95 * mae.previous_hours


def test_clusters_are_compact_and_converged(spark, large_source):
    employees = queries.segment_work_patterns(spark, large_source).toPandas()
    features = employees.iloc[:, 1:5]
    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    centroids = np.array(
        [points[employees.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == employees.segment).mean() >= 0.95
    assert ((points - centroids[employees.segment]) ** 2).sum() <= 0.6 * (
        points**2
    ).sum()


@pytest.mark.parametrize("source_name", ["messy_source", "sample_source"])
def test_recommends_up_to_five_new_clients_per_employee(spark, request, source_name):
    source = request.getfixturevalue(source_name)
    with create_duckdb_connection(source) as db:
        history = db.sql(CLIENT_WORK_SQL).df().query("in_history")
    recommendations = queries.recommend_client_staffing(spark, source).toPandas()
    assert set(recommendations.employee_id) <= set(history.employee_id)
    for employee_id, known_clients in history.groupby("employee_id").client_id:
        new_clients = set(history.client_id) - set(known_clients)
        employee_recs = recommendations[recommendations.employee_id == employee_id]
        assert sorted(employee_recs.place) == list(
            range(1, min(5, len(new_clients)) + 1)
        )
        assert (
            employee_recs.client_id.is_unique
            and set(employee_recs.client_id) <= new_clients
        )


def test_recommendations_outperform_popularity_baseline(spark, large_source):
    with create_duckdb_connection(large_source) as db:
        pairs = db.sql(CLIENT_WORK_SQL).df()
    history = pairs[pairs.in_history]
    popular = (
        history.groupby("client_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline_pairs = {
        (employee_id, client_id)
        for employee_id, known_clients in history.groupby("employee_id").client_id
        for client_id in popular.drop(known_clients)[:5]
    }
    recommendations = (
        queries.recommend_client_staffing(spark, large_source).drop("place").collect()
    )
    new_pairs = {
        (row.employee_id, row.client_id)
        for row in pairs[~pairs.in_history].itertuples()
    }
    assert len(new_pairs & set(map(tuple, recommendations))) > len(
        new_pairs & baseline_pairs
    )


def test_flags_only_weeks_with_injected_anomalies(spark, small_source):
    def make_entry(employee_id: int, day, hours: float) -> dict:
        return {
            "employee_id": employee_id,
            "project_id": 1,
            "entry_date": str(day),
            "hours": hours,
        }

    rng = np.random.default_rng(1)
    workdays = pd.bdate_range("2024-01-01", "2024-12-27").date
    saturdays = pd.date_range("2024-01-01", "2024-12-29", freq="W-SAT").date
    rows = [
        make_entry(emp_id, day, rng.integers(7, 10))
        for emp_id in (1, 2)
        for day in workdays
    ]
    # Saturday work is normal for employee 2 but anomalous for employee 1.
    rows += [make_entry(2, day, 14) for day in saturdays]
    rows += [make_entry(1, "2024-06-15", 14), make_entry(2, "2024-03-05", 80)]
    entries = [{**row, "entry_id": entry_id} for entry_id, row in enumerate(rows)]

    weeks = queries.unusual_timesheet_weeks(
        spark, small_source(src_timesheet_entries=entries)
    )
    assert_same_rows(
        weeks.selectExpr("place", "employee_id", "string(week_start)", "reason"),
        [(1, 2, "2024-03-04", "total_hours"), (2, 1, "2024-06-10", "weekend_hours")],
    )
