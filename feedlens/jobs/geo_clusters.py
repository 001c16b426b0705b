"""Cluster geotagged posts and list their messages by cluster."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from feedlens.concurrency import side_by_side
from feedlens.frames import (
    cached,
    materialize,
    create_small_dataframe,
    store,
    estimate_num_partitions,
)
from feedlens.functions.geometry import Center, centers_literal
from feedlens.operators.clustering import kmeans
from feedlens.operators.clustering.kmeans import Cluster, total_cost
from feedlens.operators.clustering.regions import assign_nearest_center, store_centers
from feedlens.operators.ordering import number_sorted_rows
from feedlens.sinks import reports
from feedlens.sources.geo import parse_geo_lines
from feedlens.sources.lines import raise_if_malformed

# Parquet rows expand to several times their on-disk size during a sort.
BYTES_PER_RANGE = 64 * 2**20


def _sorted_by_cluster(points: DataFrame, centers: Sequence[Center]) -> DataFrame:
    sort_cols = ["center_id", "line_id"]
    assigned = assign_nearest_center(points, centers).select(
        *points.columns, "center_id"
    )
    partitioned = assigned.repartitionByRange(
        estimate_num_partitions(points, BYTES_PER_RANGE), *sort_cols
    )
    return partitioned.sortWithinPartitions(sort_cols)


def assign_cluster_positions(points: DataFrame, centers: Sequence[Center]) -> DataFrame:
    """Add each point's `center_id` and a `list_position` ordered by center, then input order."""
    return number_sorted_rows(_sorted_by_cluster(points, centers), "list_position")


def write_cluster_listing(
    points: DataFrame, centers: Sequence[Center], output_dir: str
) -> DataFrame:
    """Write the `listing` report, one line per message sorted by cluster, and return its rows.

    The sorted rows are cached so the report and `list_position` share a single sort.
    """
    report_cols = {
        "report_line": reports.format_template(
            reports.CLUSTER_LINE, "last_field", "center_id"
        )
    }
    with cached(_sorted_by_cluster(points, centers)) as sorted_points:
        reports.write_report(
            sorted_points.withColumns(report_cols), output_dir, "listing"
        )
        return number_sorted_rows(sorted_points, "list_position").withColumns(
            report_cols
        )


def _write_summary(
    spark: SparkSession, clusters: Sequence[Cluster], output_dir: str
) -> None:
    center_lines = [
        reports.CENTER_LINE % (cluster.center.x, cluster.center.y)
        for cluster in clusters
    ]
    cost_line = reports.COST_LINE % total_cost(clusters)
    reports.write_summary(
        spark, output_dir, [reports.CENTERS_HEADING, *center_lines, cost_line]
    )


def cluster_locations(
    lines: DataFrame,
    output_dir: str,
    k: int = kmeans.N_CLUSTERS,
    seed: int = kmeans.SEED,
    *,
    strict: bool = False,
) -> DataFrame:
    """Fit k-means to geotagged post lines and return every point with its cluster assignment.

    The lines are read and parsed once. Overwrites these subdirectories of `output_dir`:

    - `quarantine`: lines without valid coordinates; if `strict`, they also fail the job;
    - `geo_centers.parquet`: the fitted centers, saved as a clustering model;
    - `listing`: text report of every message and its cluster, sorted by cluster, then input order;
    - `summary`: text report of the centers and the total cost.
    """
    spark = lines.sparkSession
    is_valid = col("is_valid")
    fields = ("x", "y", "last_field")
    parsed = parse_geo_lines(lines).withColumn("line", when(~is_valid, col("line")))
    parsed = materialize(parsed.select(*lines.columns, is_valid, *fields), "parsed")
    rejected = parsed.where(~is_valid).select(lines.columns)
    points = parsed.where(is_valid).select("line_id", *fields)
    with side_by_side(spark) as submit:
        submit(store, rejected, output_dir, "quarantine")
        if strict:
            raise_if_malformed(rejected)
        clusters = kmeans.fit_clusters(points, k, seed)
        centers = [cluster.center for cluster in clusters]
        submit(store_centers, spark, centers, output_dir)
        listing = write_cluster_listing(points, centers, output_dir)
    _write_summary(spark, clusters, output_dir)

    centers_col = centers_literal(centers)
    return listing.select(
        *points.columns,
        col("center_id").cast("int").alias("cluster_id"),
        centers_col["xs"][col("center_id")].alias("center_x"),
        centers_col["ys"][col("center_id")].alias("center_y"),
        "list_position",
        lit(total_cost(clusters)).alias("total_cost"),
    )


def store_best_of_restarts(
    points: DataFrame, output_dir: str, n_runs: int = 5
) -> DataFrame:
    """Run k-means with random restarts, save the lowest-cost run's centers, and return all runs."""
    spark = points.sparkSession
    runs = kmeans.fit_restarts(points, n_runs)
    best_run = min(runs, key=total_cost)
    store_centers(spark, [cluster.center for cluster in best_run], output_dir)
    rows = [
        (run_no, *cluster.center, cluster.n_points, total_cost(run), run is best_run)
        for run_no, run in enumerate(runs, start=1)
        for cluster in run
    ]
    schema = (
        "run_no int, cluster_id int, center_x double, center_y double, n_points bigint, "
        "run_cost double, is_best boolean"
    )
    return create_small_dataframe(spark, rows, schema)


def store_refined_centers(
    points: DataFrame, centers: Sequence[Center], output_dir: str
) -> DataFrame:
    """Refit and save existing centers, preserving their ids, and return per-iteration results."""
    spark = points.sparkSession
    iterations = kmeans.refine_clusters(points, centers)
    store_centers(spark, [cluster.mean for cluster in iterations[-1]], output_dir)
    rows = [
        (
            iteration,
            cluster.center.center_id,
            cluster.n_points,
            cluster.cost,
            *cluster.mean[1:],
        )
        for iteration, clusters in enumerate(iterations, start=1)
        for cluster in clusters
    ]
    schema = (
        "round_no int, center_id bigint, n_points bigint, cost double, "
        "center_x double, center_y double"
    )
    return create_small_dataframe(spark, rows, schema)
