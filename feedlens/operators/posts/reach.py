"""Approximate distinct counts of authors and tags, using sketches that can be stored and merged.

Theta sketches retain the smallest hashes of a set. Small sets are therefore counted exactly, and
estimates are unaffected by row order or duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    stack,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_millis,
    xxhash64,
)

from feedlens.functions.columns import ColumnOrName
from feedlens.functions.periods import (
    DAY_MS,
    HOUR_MS,
    LAST_FIVE_MINUTES,
    SlidingWindows,
    period_start,
)
from feedlens.operators.posts.hashtags import explode_tags
from feedlens.operators.posts.lengths import filter_has_text

# 2^13 hashes: at most 64 KiB per sketch, and a standard error of 1.1%.
LOG2_SKETCH_SIZE = 13


def _build_sketch(column: ColumnOrName) -> Column:
    return theta_sketch_agg(column, LOG2_SKETCH_SIZE)


def _merged_estimate(sketch_col: str) -> Column:
    return theta_sketch_estimate(theta_union_agg(sketch_col, LOG2_SKETCH_SIZE))


def window_distinct_counts(
    posts: DataFrame, windows: SlidingWindows = LAST_FIVE_MINUTES
) -> DataFrame:
    """Compute the exact post count and approximate distinct author and tag counts per window."""
    valid_posts = filter_has_text(posts).where(col("ts").isNotNull())
    valid_posts = valid_posts.withColumn("pane_end_ms", windows.pane_end("ts"))
    author_sketches = valid_posts.groupBy("pane_end_ms").agg(
        count("*").alias("n_posts"), _build_sketch("user_id").alias("users")
    )
    # Hash tags first: sketches ignore empty strings, but the empty tag must be counted.
    tag_sketches = (
        explode_tags(valid_posts, "pane_end_ms")
        .groupBy("pane_end_ms")
        .agg(_build_sketch(xxhash64("tag")).alias("tags"))
    )
    return (
        author_sketches.unionByName(tag_sketches, allowMissingColumns=True)
        .withColumn("window_end_ms", explode(windows.ends_covering("pane_end_ms")))
        .groupBy("window_end_ms")
        .agg(
            F.sum("n_posts").alias("n_posts"),
            _merged_estimate("users").alias("est_users"),
            _merged_estimate("tags").alias("est_tags"),
        )
    )


def hourly_tag_sketches(posts: DataFrame) -> DataFrame:
    """Aggregate `n_occurrences` and an author sketch (`users`) per tag and UTC hour."""
    hour_start = period_start(unix_millis("ts"), HOUR_MS).alias("hour_start_ms")
    return (
        explode_tags(posts.where(col("ts").isNotNull()), "ts", "user_id")
        .groupBy("tag", hour_start)
        .agg(count("*").alias("n_occurrences"), _build_sketch("user_id").alias("users"))
    )


def tag_reach(hourly_sketches: DataFrame) -> DataFrame:
    """Compute each tag's occurrences and estimated distinct authors per hour, per day and overall.

    Reads only the output of `hourly_tag_sketches`.
    """
    hourly_reach = hourly_sketches.select(
        "tag",
        lit("hour").alias("scope"),
        col("hour_start_ms").alias("period_start_ms"),
        "n_occurrences",
        theta_sketch_estimate("users").alias("est_users"),
    )
    day_start = period_start("hour_start_ms", DAY_MS)
    epoch = lit(0).cast("bigint")
    periods = stack(lit(2), lit("day"), day_start, lit("all"), epoch)
    rollups = (
        hourly_sketches.select("*", periods.alias("scope", "period_start_ms"))
        .groupBy("tag", "scope", "period_start_ms")
        .agg(
            F.sum("n_occurrences").alias("n_occurrences"),
            _merged_estimate("users").alias("est_users"),
        )
    )
    return hourly_reach.unionByName(rollups)
