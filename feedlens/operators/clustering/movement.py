"""Movement between regions: author moves, tag propagation and point reassignment after a refit."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    first,
    lag,
    lead,
    unix_millis,
    when,
)

from feedlens.frames import materialize
from feedlens.functions.geometry import Center
from feedlens.functions.periods import DAY_MS, SECOND_MS, period_start
from feedlens.operators.clustering.regions import assign_nearest_center
from feedlens.operators.posts.hashtags import explode_tags
from feedlens.sources.geo import filter_located_posts


def _assign_timestamped_posts(posts: DataFrame, centers: Sequence[Center]) -> DataFrame:
    timestamped = posts.where(col("ts").isNotNull()).withColumn(
        "written_ms", unix_millis("ts")
    )
    return assign_nearest_center(filter_located_posts(timestamped), centers)


def _merge_segments(segments: DataFrame, period_ms: int | None) -> DataFrame:
    """Merge the segments of each author and period into one, and emit the moves between them.

    A segment has a `start` time and the author's `first` and `last` region. The result has a row
    per move, with `from_center_id` and `to_center_id`, and one per merged segment.
    """
    partition_keys = ["user_id"]
    if period_ms:
        partition_keys.append(period_start(unix_millis("start"), period_ms))
    window = Window.partitionBy(*partition_keys).orderBy("start", "first")
    return segments.select(
        "user_id",
        lag("last").over(window).alias("from_center_id"),
        col("first").alias("to_center_id"),
        when(lead("start").over(window).isNull(), col("start")).alias("start"),
        first("first").over(window).alias("first"),
        "last",
    ).where(col("start").isNotNull() | (col("from_center_id") != col("to_center_id")))


def author_moves(posts: DataFrame, centers: Sequence[Center]) -> DataFrame:
    """Count moves between consecutive posts, and their distinct authors, for each pair of regions.

    Each author's geotagged posts are ordered by event time, with ties broken by region. Segments
    are merged per second, then per day, then across days, so that even the most active account is
    spread over many tasks.
    """
    assigned = _assign_timestamped_posts(
        posts.where(col("user_id").isNotNull()), centers
    )
    segments = assigned.select("user_id", "ts", "center_id", "center_id").distinct()
    segments = segments.toDF("user_id", "start", "first", "last")
    levels = []
    for period_ms in SECOND_MS, DAY_MS:
        levels.append(materialize(_merge_segments(segments, period_ms), "stretches"))
        segments = levels[-1].where(col("start").isNotNull())
    return (
        reduce(DataFrame.union, [*levels, _merge_segments(segments, None)])
        .where(col("from_center_id") != col("to_center_id"))
        .groupBy("from_center_id", "to_center_id")
        .agg(count("*").alias("n_moves"), count_distinct("user_id").alias("n_users"))
    )


def tag_spread(posts: DataFrame, centers: Sequence[Center]) -> DataFrame:
    """Return each tag's first-seen time per region, and its `delay_ms` after the earliest region."""
    global_first_ms = F.min("first_ms").over(Window.partitionBy("tag"))
    return (
        explode_tags(
            _assign_timestamped_posts(posts, centers), "center_id", "written_ms"
        )
        .groupBy("tag", "center_id")
        .agg(count("*").alias("n_occurrences"), F.min("written_ms").alias("first_ms"))
        .withColumn("delay_ms", col("first_ms") - global_first_ms)
    )


def count_reassignments(
    points: DataFrame, old_centers: Sequence[Center], new_centers: Sequence[Center]
) -> DataFrame:
    """Count points for each pair of old and new centers, with their `share` of the old region."""
    old_assignments = assign_nearest_center(points, old_centers).select(
        "x", "y", col("center_id").alias("old_center_id")
    )
    old_size = F.sum("n_points").over(Window.partitionBy("old_center_id"))
    return (
        assign_nearest_center(old_assignments, new_centers)
        .groupBy("old_center_id", col("center_id").alias("new_center_id"))
        .agg(count("*").alias("n_points"))
        .withColumn("share", col("n_points") / old_size)
    )
