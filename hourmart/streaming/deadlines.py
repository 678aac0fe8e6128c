"""Match submissions in the change log to their approvals, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourmart.functions.dates import week_start
from hourmart.operators.id_ranges import near_ids
from hourmart.operators.joins import semi_join
from hourmart.operators.ordering import add_following_min
from hourmart.reports.approvals import APPROVAL_DEADLINE_HOURS
from hourmart.storage.tables import Warehouse, partition_values
from hourmart.streaming.runner import Sink

EVENTS_TABLE = "approval_events"
MATCHES_TABLE = "approval_deadlines"


def track_deadlines(change_log: DataFrame, sink: Sink) -> StreamingQuery:
    """Track each submission's first approval within the deadline, if any.

    Each batch looks up its entries' events in the same and adjacent weeks and appends the matches.
    New events can only make the first approval earlier, so a submission's earliest match takes
    precedence and both steps are idempotent.
    """
    events_table = sink.warehouse.table(EVENTS_TABLE)
    matches_table = sink.warehouse.table(MATCHES_TABLE)

    def write_batch(batch: DataFrame, run_id: str) -> None:
        events_table.append(batch, run_id, "week_start")
        events_table.merge_loads(
            lambda events: events.distinct().orderBy("week_start", "entry_id")
        )

        lookup_weeks = F.explode(
            F.array(*(F.date_add("week_start", days) for days in (-7, 0, 7)))
        )
        candidate_events = events_table.read_partitions(
            partition_values(batch, lookup_weeks)
        )
        events = semi_join(
            candidate_events.filter(near_ids(batch)), batch, "entry_id"
        ).distinct()
        matches_table.append(match_approvals(events), run_id, "week_start")
        matches_table.merge_loads(_keep_earliest_approval)

    return sink.start(
        "approval_deadlines",
        approval_events(change_log),
        write_batch,
        DataFrame.distinct,
    )


def tracked_deadlines(warehouse: Warehouse) -> DataFrame:
    """Return one row per submission received so far."""
    return _keep_earliest_approval(warehouse.read(MATCHES_TABLE)).drop("week_start")


def approval_events(change_log: DataFrame) -> DataFrame:
    """Return the changes that submit an entry, approve it, or both."""
    return change_log.select(
        "change_id",
        "entry_id",
        "changed_at",
        F.expr("change_type = 'insert' AS submits"),
        F.expr("is_approved IS TRUE AND change_type != 'delete' AS approves"),
        week_start(F.col("changed_at").cast("date")),
    ).filter("submits OR approves")


def match_approvals(events: DataFrame) -> DataFrame:
    """Return one row per submission, with the entry's next approval if it met the deadline.

    The next approval is backfilled across each entry's events, which avoids a many-to-many join
    between submissions and approvals for entries that change often.
    """
    timeline = events.selectExpr(
        "*",
        "unix_date(date(changed_at)) * 24 + hour(changed_at) AS hour",
        "if(approves, changed_at, NULL) AS approval",
    )
    # Approvals sort last on ties, so they match a submission with the same timestamp.
    with_next_approval = add_following_min(
        timeline, ["entry_id"], ["hour", "changed_at", "approves"], "approval", "next"
    )
    first_approval = "coalesce(approval, next)"
    within_deadline = f"({first_approval} <= changed_at + INTERVAL {APPROVAL_DEADLINE_HOURS} HOURS) IS TRUE"
    return with_next_approval.filter("submits").selectExpr(
        "change_id",
        "entry_id",
        "changed_at AS submitted_at",
        f"if({within_deadline}, {first_approval}, NULL) AS first_approved_at",
        f"{within_deadline} AS in_time",
        "week_start",
    )


def _keep_earliest_approval(matches: DataFrame) -> DataFrame:
    return matches.groupBy("change_id", "entry_id", "submitted_at").agg(
        F.min("first_approved_at").alias("first_approved_at"),
        F.max("in_time").alias("in_time"),
        F.min("week_start").alias("week_start"),
    )
