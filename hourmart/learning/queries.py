"""Entry points that train and apply each model on a source.

Functions that take a `target` publish the fitted model there and score with the persisted copy.
Rows in the 'test' split are held out of training and can be used for model evaluation.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from hourmart.defaults import REPORT_START_DATE, REPORT_DATE
from hourmart.functions.measures import cast_decimals_to_double
from hourmart.learning import (
    anomalies,
    entries,
    forecast,
    overruns,
    rates,
    recommendations,
    segments,
)
from hourmart.learning.scorecard import Scorecard
from hourmart.sources.readers import read_source, read_sources
from hourmart.sources.schemas import STAR_SOURCES
from hourmart.sources.staged import read_approved, read_billed
from hourmart.storage.scratch import materialize
from hourmart.storage.tables import Warehouse


def forecast_project_hours(
    spark: SparkSession,
    source: str,
    first_target: date = date(2025, 1, 1),
    last_target: date = date(2025, 7, 1),
) -> DataFrame:
    """Forecast next month's hours for each active project and backtest earlier months."""
    projects = read_source(spark, source, "src_projects")
    approved_entries = read_approved(spark, source)
    return cast_decimals_to_double(
        forecast.forecast_hours(approved_entries, projects, first_target, last_target)
    )


def impute_hourly_rates(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Impute missing hourly rates for billable entries."""
    src_entries, versions, projects = read_sources(spark, source, *STAR_SOURCES)
    features = entries.build_entry_features(
        src_entries.filter("is_billable"), versions, projects
    )
    required_cols = (
        "entry_id",
        "project_id",
        "employee_id",
        "role",
        "entry_date",
        "hourly_rate_usd",
    )
    dataset = entries.split_by_id(
        materialize(features.select(*required_cols)), "hourly_rate_usd"
    )
    fitted_model = rates.fit_rate_table(dataset.filter("split = 'train'"))
    model = Warehouse(spark, target).publish("rate_model", fitted_model)
    return rates.predict_rates(dataset.filter("split != 'train'"), model).selectExpr(
        "entry_id",
        "split",
        "double(hourly_rate_usd) AS actual_rate_usd",
        "predicted_rate_usd",
    )


def classify_billable_flag(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict the probability that an entry with a null billable flag is billable."""
    dataset = entries.split_by_id(_load_entry_features(spark, source), "is_billable")
    return _fit_and_score(
        entries.BILLABLE_MODEL, dataset, "entry_id", "probability", target
    )


def predict_unapproved_entries(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    test_from: datetime = datetime(2025, 1, 1),
    open_from: datetime = datetime(2025, 6, 1),
) -> DataFrame:
    """Predict the risk that a recent entry will not be approved."""
    dataset = entries.split_by_creation(
        _load_entry_features(spark, source), test_from, open_from
    )
    return _fit_and_score(entries.UNAPPROVED_MODEL, dataset, "entry_id", "risk", target)


def predict_budget_overrun(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_day: date = REPORT_START_DATE,
    test_from: date = date(2024, 7, 1),
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Predict a project's budget overrun risk from its plan and first four weeks."""
    projects = read_source(spark, source, "src_projects")
    approved_entries = read_approved(spark, source)
    dataset = overruns.build_project_features(
        approved_entries, projects, first_day, test_from, report_date
    )
    return _fit_and_score(overruns.OVERRUN_MODEL, dataset, "project_id", "risk", target)


def segment_work_patterns(
    spark: SparkSession, source: str, count: int = 5
) -> DataFrame:
    """Segment employees by their timesheet patterns."""
    return segments.assign_segments(
        segments.build_work_pattern_features(read_approved(spark, source)), count
    )


def recommend_client_staffing(
    spark: SparkSession, source: str, before: date = date(2025, 1, 1), count: int = 5
) -> DataFrame:
    """Recommend clients for each employee based on work history before a cutoff date."""
    versions, projects = read_sources(spark, source, "src_employees", "src_projects")
    history = recommendations.build_client_history(
        read_billed(spark, source), versions, projects, before
    )
    return recommendations.recommend_clients(history, count)


def unusual_timesheet_weeks(
    spark: SparkSession, source: str, threshold: float = 5.0
) -> DataFrame:
    """Flag anomalous timesheet weeks for audit, with the reason for each."""
    weekly_hours = anomalies.aggregate_weekly_hours(
        *read_sources(spark, source, *STAR_SOURCES)
    )
    return anomalies.detect_anomalous_weeks(weekly_hours, threshold)


def _load_entry_features(spark: SparkSession, source: str) -> DataFrame:
    return entries.build_entry_features(*read_sources(spark, source, *STAR_SOURCES))


def _fit_and_score(
    scorecard: Scorecard, dataset: DataFrame, key: str, name: str, target: str | None
) -> DataFrame:
    """Fit the scorecard on the training split and score the remaining rows.

    Return `key`, `split`, the label, and the predicted probability in column `name`.
    """
    features = materialize(scorecard.features(dataset, key, "split"))
    fitted_model = scorecard.fit(features.filter("split = 'train'"))
    model = Warehouse(dataset.sparkSession, target).publish(
        f"{scorecard.outcome}_model", fitted_model
    )
    return scorecard.score(features.filter("split != 'train'"), model, name)
