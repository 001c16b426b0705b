"""Infer each author's home region, used as a fallback for posts without coordinates.

A single account may produce a large share of the feed, skewing `user_id`. Posts are pre-aggregated
per region on the map side, and home regions are attached to posts with a skew-aware join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from feedlens.frames import materialize
from feedlens.functions.columns import weighted_mode
from feedlens.functions.geometry import Center
from feedlens.operators.clustering.regions import assign_nearest_center
from feedlens.operators.skew import skew_aware_left_join
from feedlens.sources.geo import has_position, with_coordinates


def _with_nearest_region(posts: DataFrame, centers: Sequence[Center]) -> DataFrame:
    """Add the `center_id` nearest to a post's position, or null if it has none."""
    region = when(has_position(), col("center_id")).alias("center_id")
    return assign_nearest_center(with_coordinates(posts), centers).select(
        *posts.columns, region
    )


def home_regions(posts: DataFrame, centers: Sequence[Center]) -> DataFrame:
    """Return each author's home region: the most frequent among their geotagged posts, if any."""
    located_count = when(col("center_id").isNotNull(), col("count")).otherwise(0)
    return (
        _with_nearest_region(posts.where(col("user_id").isNotNull()), centers)
        .groupBy("user_id", "center_id")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("n_posts"),
            F.sum(located_count).alias("n_located"),
            count("center_id").alias("n_regions"),
            weighted_mode("center_id", "count").alias("home_center_id"),
            F.max(located_count).alias("n_at_home"),
        )
    )


def assign_post_regions(posts: DataFrame, centers: Sequence[Center]) -> DataFrame:
    """Add each post's `center_id` from its position, falling back to its author's home region.

    `placed_by` records the source, `position` or `home`. Both columns are null if neither is known.
    """
    homes = home_regions(posts, centers).where(col("n_located") > 0)
    homes = materialize(homes.select("user_id", "home_center_id"), "homes")
    nearest = col("center_id")
    home = col("home_center_id")
    return skew_aware_left_join(
        _with_nearest_region(posts, centers), homes, "user_id"
    ).select(
        *posts.columns,
        coalesce(nearest, home).alias("center_id"),
        when(nearest.isNotNull(), "position")
        .when(home.isNotNull(), "home")
        .alias("placed_by"),
    )
