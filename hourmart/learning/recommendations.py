"""Client recommendations based on the clients that similar employees work for.

Label propagation groups employees who share clients into communities, without an employee or
client self-join. Each employee is recommended their community's top clients by recency-weighted
demand, followed by the firm-wide top clients.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmart.operators.joins import (
    filter_not_null,
    semi_join,
    join_projects,
    join_summary,
)
from hourmart.operators.ordering import rank_and_accumulate, top_rows
from hourmart.storage.scratch import materialize

# The recency weight decays exponentially with this half-life, down to the floor.
HALF_LIFE_DAYS = 120
RECENCY_FLOOR = 0.2


def build_client_history(
    entries: DataFrame, versions: DataFrame, projects: DataFrame, cutoff_date: date
) -> DataFrame:
    """Compute the `projects` count and `recency` per employee and client before `cutoff_date`."""
    engagements = (
        entries.filter(F.col("entry_date") < cutoff_date)
        .groupBy("project_id", "employee_id")
        .agg(F.max("entry_date").alias("last_day"))
    )
    valid_engagements = semi_join(engagements, versions, "employee_id")
    recency = RECENCY_FLOOR + F.pow(
        0.5, F.datediff(F.lit(cutoff_date), F.max("last_day")) / HALF_LIFE_DAYS
    )
    return (
        join_projects(
            valid_engagements, filter_not_null(projects, "client_id"), "client_id"
        )
        .groupBy("employee_id", "client_id")
        .agg(F.count("*").alias("projects"), recency.alias("recency"))
    )


def detect_communities(history: DataFrame) -> DataFrame:
    """Assign each employee a community (`circle`), labelled with one of its client ids.

    Each employee is initialized with their highest-weight client. Labels then propagate to clients
    by project count, and back to employees. Clients shared by many employees are down-weighted
    because they carry little signal.
    """
    staff_counts = history.groupBy("client_id").agg(F.count("*").alias("staff"))
    edges = join_summary(history, staff_counts, ["client_id"]).withColumn(
        "tie", F.expr("projects / sqrt(staff)")
    )
    initial_communities = _select_top_community(
        edges.withColumn("circle", F.col("client_id")), "employee_id", "tie"
    )
    client_communities = _select_top_community(
        join_summary(history, initial_communities, ["employee_id"]),
        "client_id",
        "projects",
    )
    return _select_top_community(
        join_summary(edges, client_communities, ["client_id"]), "employee_id", "tie"
    )


def recommend_clients(history: DataFrame, top_k: int) -> DataFrame:
    """Return each employee's `top_k` clients that are not in their history, ranked by `place`."""
    history = materialize(history)
    communities = materialize(detect_communities(history))
    # A null `circle` represents the whole firm, which every employee also belongs to.
    community_and_firm = F.expr("explode(array(circle, NULL)) AS circle")
    demand = (
        join_summary(history, communities, ["employee_id"])
        .select("client_id", "recency", community_and_firm)
        .groupBy("circle", "client_id")
        .agg(F.round(F.sum("recency"), 6).alias("demand"))
    )
    ranked_clients = rank_and_accumulate(
        demand, ["circle"], [F.desc("demand"), F.asc("client_id")], "demand"
    )

    # An employee with n existing clients only needs the first n + top_k of each ranking.
    rank_limits = history.groupBy("employee_id").agg(
        (F.count("*") + top_k).alias("depth")
    )
    candidate_ranks = (
        communities.join(rank_limits, "employee_id")
        .select("employee_id", "depth", community_and_firm)
        .selectExpr("employee_id", "circle", "explode(sequence(1, depth)) AS place")
    )
    candidates = (
        join_summary(
            candidate_ranks, ranked_clients, ["circle", "place"], match_nulls=True
        )
        .groupBy("employee_id", "client_id")
        .agg(
            F.expr("min(place) FILTER (WHERE circle IS NOT NULL) AS in_circle"),
            F.min("place").alias("best"),
        )
        .join(history, ["employee_id", "client_id"], "left_anti")
    )
    order = [F.asc_nulls_last("in_circle"), F.asc("best")]
    return top_rows(candidates, ["employee_id"], order, top_k).select(
        "employee_id", "place", "client_id"
    )


def _select_top_community(votes: DataFrame, key_col: str, weight_col: str) -> DataFrame:
    return (
        votes.groupBy(key_col, "circle")
        .agg(F.round(F.sum(weight_col), 6).alias("support"))
        .groupBy(key_col)
        .agg(F.expr("max_by(circle, (support, circle)) AS circle"))
    )
