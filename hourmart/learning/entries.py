"""Entry-level classifiers that predict billability and approval."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmart.functions.dates import timestamp_ntz_literal
from hourmart.learning.scorecard import Scorecard
from hourmart.operators.history import attach_effective_version
from hourmart.operators.joins import (
    deduplicate_entries,
    hint_shuffle_join,
    join_projects,
)

# One in every N entries is held out of training for model evaluation.
HOLDOUT_MODULUS = 5

_COMMON_FEATURES = {
    "has_rate": "hourly_rate_usd IS NOT NULL",
    "has_client": "client_id IS NOT NULL",
    "on_weekend": "weekday(entry_date) >= 5",
    "is_short": "hours < 2",
    "is_long": "hours > 10",
}

BILLABLE_MODEL = Scorecard(
    outcome="is_billable",
    signals=_COMMON_FEATURES,
    groups={"project": "project_id", "employee": "employee_id"},
)

UNAPPROVED_MODEL = Scorecard(
    outcome="unapproved",
    signals={
        **_COMMON_FEATURES,
        "is_internal": "NOT is_billable",
        "is_late": "datediff(date(created_at), entry_date) > 30",
    },
    groups={
        "employee": "employee_id",
        "manager": "project_manager_id",
        "role": "xxhash64(role)",
    },
    small_groups=("role",),
)


def build_entry_features(
    src_entries: DataFrame, versions: DataFrame, projects: DataFrame
) -> DataFrame:
    """Deduplicate entries and add the client, project manager and role as of the entry date."""
    with_role = attach_effective_version(
        deduplicate_entries(src_entries), versions, "role"
    )
    project_cols = ("client_id", "project_manager_id")
    return join_projects(
        with_role, hint_shuffle_join(projects), *project_cols, how="left"
    )


def split_by_id(entries: DataFrame, label_col: str) -> DataFrame:
    """Add `split`: 'missing' if `label_col` is null, otherwise 'test' or 'train' by entry ID."""
    split = (
        F.when(F.col(label_col).isNull(), "missing")
        .when(F.col("entry_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return entries.withColumn("split", split)


def split_by_creation(
    entries: DataFrame, test_from: datetime, open_from: datetime
) -> DataFrame:
    """Add a time-based `split` ('train', 'test' or 'open') and the `unapproved` label.

    Entries with a null approval flag or creation time are dropped. The most recent entries are
    'open': they may still be approved, so their label is null.
    """
    created_at = F.col("created_at")
    is_label_final = created_at < timestamp_ntz_literal(open_from)
    is_training = created_at < timestamp_ntz_literal(test_from)
    split = F.when(is_training, "train").when(is_label_final, "test").otherwise("open")
    return entries.filter(
        "is_approved IS NOT NULL AND created_at IS NOT NULL"
    ).withColumns(
        {"split": split, "unapproved": F.when(is_label_final, ~F.col("is_approved"))}
    )
