"""Queries for the individual steps of the location clustering pipeline."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.frames import create_small_dataframe
from feedlens.jobs import geo_clusters
from feedlens.operators.clustering import kmeans, regions
from feedlens.plans import sql
from feedlens.plans.inputs import read_points
from feedlens.sources.lines import scan_numbered_text
from feedlens.sources.tables import read_centers
from feedlens.storage import create_scratch_dir


def geo_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates of each well-formed line."""
    return read_points(spark, data_dir).select("line_id", "x", "y")


GEO_COORDINATES_SQL = f"WITH {sql.GEO_LINES} SELECT line_id, x, y FROM points"


def geo_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each geotagged message in full, plus the last field shown in the cluster listing."""
    return read_points(spark, data_dir).select("line_id", "message", "last_field")


GEO_MESSAGE_SQL = (
    f"WITH {sql.GEO_LINES} SELECT line_id, message, last_field FROM points"
)


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit four clusters and return each one's center, size, cost and remaining center drift."""
    clusters = kmeans.fit_clusters(read_points(spark, data_dir))
    rows = [(*c.center, c.n_points, c.cost, c.drift) for c in clusters]
    schema = "center_id bigint, x double, y double, n_points bigint, cost double, drift double"
    return create_small_dataframe(spark, rows, schema)


def kmeans_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted centers in the schema used for stored centers."""
    return regions.centers_to_df(
        spark, kmeans.fit_centers(read_points(spark, data_dir))
    )


def kmeans_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum of squared distances from all points to their fitted centers."""
    clusters = kmeans.fit_clusters(read_points(spark, data_dir))
    totals = (
        sum(cluster.n_points for cluster in clusters),
        kmeans.total_cost(clusters),
    )
    return create_small_dataframe(spark, [totals], "n_points bigint, total_cost double")


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to its nearest fitted center."""
    points = read_points(spark, data_dir)
    assigned = regions.assign_nearest_center(points, kmeans.fit_centers(points))
    return assigned.select("line_id", "x", "y", "center_id", "distance")


def attach_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each message with the fitted cluster for its coordinates."""
    points = read_points(spark, data_dir)
    assigned = regions.assign_nearest_center(points, kmeans.fit_centers(points))
    return assigned.select("line_id", "message", "center_id")


def sort_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each message its position in the listing, by fitted cluster and then input order."""
    points = read_points(spark, data_dir).select("line_id", "x", "y", "message")
    return geo_clusters.assign_cluster_positions(
        points, kmeans.fit_centers(points)
    ).drop("x", "y")


def report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cluster listing for the stored centers to text files and read it back."""
    points = read_points(spark, data_dir).select("line_id", "x", "y", "last_field")
    output_dir = create_scratch_dir(spark, "cluster-report")
    geo_clusters.write_cluster_listing(
        points, read_centers(spark, data_dir), output_dir
    )
    return scan_numbered_text(spark, f"{output_dir}/listing")


REPORT_SINK_SQL = f"""WITH {sql.GEO_LINES}
    SELECT row_number() OVER (ORDER BY center_id, a.line_id) AS line_id,
        'Tweet' || last_field || ' is in cluster ' || center_id AS line
    FROM {sql.with_nearest_center("points")} a"""
