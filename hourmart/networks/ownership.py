"""Revenue rollups over the client ownership hierarchy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmart.functions.measures import (
    MONEY_TYPE,
    sum_entry_measures,
    zero_if_null,
    sum_measures,
)
from hourmart.networks.algorithms import roll_up_tree
from hourmart.operators.joins import join_projects


def group_revenue(
    entries: DataFrame, projects: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return each client's root owner, depth, own revenue and revenue including subsidiaries."""
    project_revenue = entries.groupBy("project_id").agg(
        *sum_entry_measures("revenue_usd")
    )
    client_revenue = (
        join_projects(project_revenue, projects, "client_id")
        .groupBy("client_id")
        .agg(*sum_measures("revenue_usd"))
    )
    nodes = clients.join(client_revenue, "client_id", "left").select(
        F.col("client_id").alias("node"),
        F.col("parent_client_id").alias("parent"),
        zero_if_null("revenue_usd").cast(MONEY_TYPE).alias("amount"),
    )
    return roll_up_tree(nodes).selectExpr(
        "node AS client_id",
        "root AS root_client_id",
        "depth",
        "amount AS own_revenue_usd",
        "total AS group_revenue_usd",
    )
