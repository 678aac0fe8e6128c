"""Analyses of the employee-project graph. Input entries must be approved and billable."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourmart.functions import dates
from hourmart.functions.measures import sum_hours
from hourmart.networks import algorithms
from hourmart.operators.joins import (
    deduplicate_entries,
    filter_not_null,
    semi_join,
    join_summary,
)
from hourmart.session import shuffle_partitions
from hourmart.storage.scratch import materialize

RANK_ITERATIONS = 20
RANK_DAMPING = 0.85

# Target block size for the self-join of an employee-month's projects.
PROJECTS_PER_BLOCK = 128


def filter_known_entries(
    entries: DataFrame, versions: DataFrame, projects: DataFrame
) -> DataFrame:
    """Keep the rows whose project and employee both exist."""
    return semi_join(
        semi_join(entries, projects, "project_id"), versions, "employee_id"
    )


def project_overlap(
    entries: DataFrame, block_size: int = PROJECTS_PER_BLOCK
) -> DataFrame:
    """Return project pairs that share employee-months, with overlap counts and Jaccard similarity.

    Only overlapping pairs are generated. To handle skew, an employee-month with many projects is
    salted into blocks, which distributes its pairs across tasks.
    """
    employee_month_keys = ["employee_id", "report_month"]
    valid_entries = filter_not_null(entries, "project_id", "employee_id", "entry_date")
    staffing = materialize(
        valid_entries.select(
            "project_id", "employee_id", dates.report_month()
        ).distinct()
    )

    project_counts = staffing.groupBy(*employee_month_keys).count().filter("count > 1")
    shared_staffing = join_summary(
        staffing, project_counts, employee_month_keys
    ).withColumn("blocks", F.ceil(F.col("count") / block_size))
    salted = shared_staffing.selectExpr(
        *employee_month_keys,
        "project_id AS project_a",
        "pmod(xxhash64(project_id), blocks) AS block",
    )
    replicated = shared_staffing.selectExpr(
        *employee_month_keys,
        "project_id AS project_b",
        "explode(sequence(0, blocks - 1)) AS block",
    )
    # An explicit partition count stops AQE from coalescing blocks with small inputs.
    num_partitions = shuffle_partitions(entries.sparkSession)
    pairs = (
        salted.repartition(num_partitions, *employee_month_keys, "block")
        .join(replicated, [*employee_month_keys, "block"])
        .filter("project_a < project_b")
        .groupBy("project_a", "project_b")
        .agg(
            F.count("*").alias("shared_person_months"),
            F.count_distinct("employee_id").alias("shared_people"),
        )
    )
    project_sizes = staffing.groupBy("project_id").count()
    with_sizes = join_summary(
        pairs, project_sizes.toDF("project_a", "size_a"), ["project_a"]
    )
    with_sizes = join_summary(
        with_sizes, project_sizes.toDF("project_b", "size_b"), ["project_b"]
    )
    return with_sizes.selectExpr(
        *pairs.columns,
        "shared_person_months / (size_a + size_b - shared_person_months) AS overlap_share",
    )


def staffing_clusters(
    entries: DataFrame, versions: DataFrame, projects: DataFrame
) -> DataFrame:
    """Find each quarter's connected components of employees linked by shared projects."""
    team_keys = ["quarter_start", "project_id"]
    assignments = filter_not_null(entries, "entry_date").select(
        dates.quarter_start(), "project_id", "employee_id"
    )
    members = materialize(
        filter_known_entries(assignments.distinct(), versions, projects)
    )
    # Linking each member to one team representative gives the same components as linking all pairs.
    representatives = members.groupBy(*team_keys).agg(
        F.min("employee_id").alias("neighbour")
    )
    edges = join_summary(members, representatives, team_keys).selectExpr(
        "quarter_start", "employee_id AS node", "neighbour"
    )

    components = materialize(
        algorithms.connected_components(edges.distinct(), ["quarter_start"])
    )
    cluster_keys = ["quarter_start", "component"]
    clusters = components.groupBy(*cluster_keys).agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return join_summary(components, clusters, cluster_keys).selectExpr(
        "quarter_start", "node AS employee_id", "cluster_id", "cluster_size"
    )


def centrality(
    entries: DataFrame, versions: DataFrame, projects: DataFrame
) -> DataFrame:
    """Compute PageRank on the bipartite employee-project graph, weighted by billed hours."""
    billed_hours = (
        deduplicate_entries(entries)
        .groupBy("project_id", "employee_id")
        .agg(sum_hours().alias("weight"))
        .filter("weight > 0")
    )
    edges = filter_known_entries(billed_hours, versions, projects).selectExpr(
        "weight",
        """stack(2, false, employee_id, true, project_id, true, project_id, false, employee_id)
           AS (is_project, node_id, to_is_project, to_node_id)""",
    )
    scores = algorithms.page_rank(
        edges, ["is_project", "node_id"], RANK_ITERATIONS, RANK_DAMPING
    )
    return scores.selectExpr(
        "if(is_project, 'project', 'employee') AS kind", "node_id", "score"
    )


def delay_exposure(
    entries: DataFrame, versions: DataFrame, projects: DataFrame, report_date: date
) -> DataFrame:
    """Count shared-staff hops from each project billed this quarter to the nearest overdue one."""
    as_of = F.lit(report_date)
    quarter_entries = entries.filter(
        F.col("entry_date").between(F.trunc(as_of, "quarter"), as_of)
    )
    assignments = filter_known_entries(
        quarter_entries.select("project_id", "employee_id").distinct(),
        versions,
        projects,
    )
    staffing = materialize(
        assignments.selectExpr("project_id AS node", "employee_id AS group")
    )

    nodes = staffing.select("node").distinct()
    overdue = projects.filter(
        (F.col("status") == "Active") & (F.col("planned_end_date") < as_of)
    )
    seeds = nodes.join(overdue.selectExpr("project_id AS node").distinct(), "node")
    return nodes.join(
        algorithms.nearest_seeds(staffing, seeds), "node", "left"
    ).selectExpr("node AS project_id", "hops", "seed AS source_project_id")
