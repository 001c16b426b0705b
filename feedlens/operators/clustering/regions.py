"""Point assignment and metrics for stored centers. A region is a center and its assigned points.

Regions are few and can be heavily skewed, so no operator here shuffles a whole region into one
task: points are assigned map-side and only aggregates are shuffled.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    get,
    greatest,
    lit,
    reverse,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
)

from feedlens.frames import materialize, create_small_dataframe, store
from feedlens.functions.columns import nested_literal
from feedlens.functions.geometry import (
    CENTER_SCHEMA,
    Center,
    NearestCenter,
    centers_literal,
    squared_distance_to,
)
from feedlens.operators.ordering import top_n_per_group
from feedlens.operators.posts.hashtags import explode_tags
from feedlens.operators.posts.trends import TOP_TAGS, rank_tags
from feedlens.operators.skew import skew_aware_left_join

_CLUSTER_STATS_TYPE = (
    "array<struct<center_id: bigint, n: bigint, x: double, y: double, spread: double>>"
)


def centers_to_df(spark: SparkSession, centers: Iterable[Center]) -> DataFrame:
    """Convert centers to a single-partition DataFrame with the storage schema."""
    return create_small_dataframe(spark, centers, CENTER_SCHEMA).coalesce(1)


def store_centers(spark: SparkSession, centers: Iterable[Center], folder: str) -> None:
    """Write centers to `folder` so that `read_centers` can load them."""
    store(centers_to_df(spark, centers), folder, "geo_centers.parquet")


def assign_nearest_center(points: DataFrame, centers: Sequence[Center]) -> DataFrame:
    """Add the `center_id`, `squared_distance` and `distance` of each point's nearest center."""
    with_nearest = NearestCenter(centers_literal(centers), len(centers))
    return with_nearest(points).withColumn("distance", sqrt("squared_distance"))


def _join_to_centers(
    metrics: DataFrame, centers: Sequence[Center], zero_fill_cols: list[str]
) -> DataFrame:
    """Join per-region metrics to the centers' `x` and `y`, keeping centers with no points."""
    centers_df = centers_to_df(metrics.sparkSession, centers)
    return centers_df.join(metrics, "center_id", "left").fillna(0, zero_fill_cols)


def cost_by_center(points: DataFrame, centers: Sequence[Center]) -> DataFrame:
    """Compute each center's point count, cost, max distance and drift from the cluster mean."""
    metrics = (
        assign_nearest_center(points, centers)
        .groupBy("center_id")
        .agg(
            count("*").alias("n_points"),
            F.sum("squared_distance").alias("cost"),
            F.max("distance").alias("max_distance"),
            avg("x").alias("mean_x"),
            avg("y").alias("mean_y"),
        )
    )
    return _join_to_centers(metrics, centers, ["n_points", "cost"]).select(
        "center_id",
        "n_points",
        "cost",
        "max_distance",
        sqrt(squared_distance_to(col("mean_x"), col("mean_y"))).alias("drift"),
        F.sum("cost").over(Window.partitionBy()).alias("total_cost"),
    )


def silhouette_scores(points: DataFrame, centers: Sequence[Center]) -> DataFrame:
    """Compute the mean silhouette score per non-empty region and overall, using squared distances.

    The mean squared distance from a point to a cluster is its squared distance to the cluster's
    mean plus the cluster's variance, so this needs only two passes and no pairwise distances.
    """
    assigned = assign_nearest_center(points, centers)
    cluster_stats = assigned.groupBy("center_id").agg(
        count("*").alias("n"),
        avg("x").alias("x"),
        avg("y").alias("y"),
        (var_pop("x") + var_pop("y")).alias("spread"),
    )
    cluster_distances = transform(
        nested_literal(
            [row.asDict() for row in cluster_stats.collect()], _CLUSTER_STATS_TYPE
        ),
        lambda stats: struct(
            (stats["center_id"] != col("center_id")).alias("is_other"),
            (squared_distance_to(stats["x"], stats["y"]) + stats["spread"]).alias(
                "mean"
            ),
            stats["n"].alias("n"),
        ),
    )
    # After sorting, the point's own cluster is first and the nearest other cluster is second.
    own = get("clusters", 0)
    neighbor = get("clusters", 1)
    a = try_divide(own["mean"] * own["n"], own["n"] - 1)
    b = neighbor["mean"]
    score = when(
        neighbor.isNotNull(), coalesce(try_divide(b - a, greatest(a, b)), lit(0.0))
    )
    global_window = Window.partitionBy()
    overall_score = F.sum("total").over(global_window) / F.sum("n_points").over(
        global_window
    )
    return (
        assigned.withColumn("clusters", sort_array(cluster_distances))
        .groupBy("center_id")
        .agg(count("*").alias("n_points"), F.sum(score).alias("total"))
        .select(
            "center_id",
            "n_points",
            (col("total") / col("n_points")).alias("mean_silhouette"),
            overall_score.alias("overall_silhouette"),
        )
    )


def find_outliers(
    points: DataFrame, centers: Sequence[Center], limit: int = 100
) -> DataFrame:
    """Return each center's farthest points with their `outlier_rank`, breaking ties by `line_id`."""
    order_by = [desc("distance"), "line_id"]
    return top_n_per_group(
        assign_nearest_center(points, centers),
        ["center_id"],
        order_by,
        limit,
        "outlier_rank",
    )


def find_swapped_coordinates(points: DataFrame, min_ratio: int = 20) -> DataFrame:
    """Find points that would be in a cell at least `min_ratio` times as dense with x and y swapped.

    Points are counted in one-degree grid cells: `n_here` for their own cell and `n_swapped` for the
    transposed one. Cell counts are compared first, so only suspect cells are joined to the points.
    """
    binned = points.withColumn("cell", array(floor("x"), floor("y")))
    counts = binned.groupBy("cell").agg(count("*").alias("n_here"))
    swapped = counts.select(
        reverse("cell").alias("cell"), col("n_here").alias("n_swapped")
    )
    suspect_cells = counts.join(swapped, "cell").where(
        col("n_swapped") >= min_ratio * col("n_here")
    )
    joined = skew_aware_left_join(binned, materialize(suspect_cells, "cells"), "cell")
    return joined.where(col("n_here").isNotNull()).select(
        *points.columns, "n_here", "n_swapped"
    )


def top_tags_by_region(
    points: DataFrame, centers: Sequence[Center], limit: int = TOP_TAGS
) -> DataFrame:
    """Return the most frequent tags in each region's messages, with totals across all regions."""
    counts = (
        explode_tags(
            assign_nearest_center(points, centers), "center_id", text="message"
        )
        .groupBy("center_id", "tag")
        .agg(count("*").alias("n_occurrences"))
        .withColumn(
            "n_everywhere", F.sum("n_occurrences").over(Window.partitionBy("tag"))
        )
    )
    return rank_tags(counts, group=["center_id"], limit=limit)


def spam_profiles(points: DataFrame, centers: Sequence[Center]) -> DataFrame:
    """Count points, authors and spam per region. Null spam flags are excluded from `spam_share`."""
    has_author = col("user_id").isNotNull()
    aggregations = {
        "n_points": F.sum("n_points"),
        "n_users": count_if(has_author),
        "n_flagged": F.sum("n_flagged"),
        "n_spam": F.sum("n_spam"),
        "n_spam_users": count_if(has_author & (col("n_spam") > 0)),
    }
    metrics = (
        assign_nearest_center(points, centers)
        .groupBy("center_id", "user_id")
        .agg(
            count("*").alias("n_points"),
            count("spam").alias("n_flagged"),
            count_if(col("spam") == 1).alias("n_spam"),
        )
        .groupBy("center_id")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    return _join_to_centers(metrics, centers, list(aggregations)).select(
        "center_id",
        *aggregations,
        try_divide("n_spam", "n_flagged").alias("spam_share")
    )
