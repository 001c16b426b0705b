"""Hashtag trends: windowed counts and rankings, rising tags, spikes and streaks."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from feedlens.functions.periods import LAST_FIVE_MINUTES, SlidingWindows
from feedlens.operators.ordering import top_n_per_group
from feedlens.operators.posts.hashtags import explode_tags
from feedlens.operators.windows import aggregate_panes, pane_sums, window_sums

TOP_TAGS = 10


def pane_tag_counts(
    occurrences: DataFrame, windows: SlidingWindows, time_col: str
) -> DataFrame:
    """Compute `n_occurrences` per pane and tag, given one row per hashtag occurrence."""
    return pane_sums(occurrences, time_col, windows, ["tag"], {"n_occurrences": lit(1)})


def tag_counts(
    posts: DataFrame, windows: SlidingWindows, time_col: str = "ts"
) -> DataFrame:
    """Compute `n_occurrences` for each tag in every window where it occurs."""
    return window_sums(
        explode_tags(posts, time_col),
        time_col,
        windows,
        ["tag"],
        {"n_occurrences": lit(1)},
    )


def rank_tags(
    counts: DataFrame,
    by: str = "n_occurrences",
    group: Sequence[str] = ("window_end_ms",),
    limit: int = TOP_TAGS,
) -> DataFrame:
    """Return each group's top tags on `by`, with `tag_rank`. Ties break in code-point order."""
    ranked = top_n_per_group(counts, group, [desc(by), "tag"], limit, "tag_rank")
    return ranked.select(
        *group, "tag_rank", *(c for c in counts.columns if c not in group)
    )


def with_ranking_arrays(
    groups: DataFrame, ranked: DataFrame, group: list[str]
) -> DataFrame:
    """Add each group's top-N rows as the `top_tags` and `top_counts` arrays, which may be empty."""
    entries = sort_array(collect_list(struct("tag_rank", "tag", "n_occurrences")))
    array_cols = {
        "top_tags": coalesce("entries.tag", array()),
        "top_counts": coalesce("entries.n_occurrences", array()),
    }
    group_rankings = ranked.groupBy(*group).agg(entries.alias("entries"))
    return (
        groups.join(group_rankings, group, "left")
        .withColumns(array_cols)
        .drop("entries")
    )


def top_tags(
    posts: DataFrame,
    windows: SlidingWindows,
    time_col: str = "ts",
    limit: int = TOP_TAGS,
) -> DataFrame:
    """Return the most frequent tags in each window."""
    return rank_tags(tag_counts(posts, windows, time_col), limit=limit)


def top_tags_by_authors(
    posts: DataFrame, windows: SlidingWindows = LAST_FIVE_MINUTES, limit: int = TOP_TAGS
) -> DataFrame:
    """Return the top tags in each window by exact distinct author count.

    An author's use of a tag counts only in windows that do not contain their previous use. This
    reduces the distinct count to a sum and avoids replicating author rows for every window.
    """
    pane_end = col("pane_end_ms")
    author_panes = (
        explode_tags(
            posts.where(col("ts").isNotNull() & col("user_id").isNotNull()), "*"
        )
        .select("tag", "user_id", windows.pane_end("ts").alias("pane_end_ms"))
        .distinct()
    )
    prev_pane_end = lag(pane_end).over(
        Window.partitionBy("tag", "user_id").orderBy(pane_end)
    )
    panes = (
        author_panes.withColumn(
            "first_end_ms", greatest(pane_end, prev_pane_end + windows.length_ms)
        )
        .groupBy("tag", "first_end_ms", "pane_end_ms")
        .count()
    )
    n_users = F.sum("count").alias("n_users")
    counts = aggregate_panes(panes, windows, ["tag"], [n_users], "first_end_ms")
    return rank_tags(counts, by="n_users", limit=limit)


def rising_tags(
    posts: DataFrame, windows: SlidingWindows = LAST_FIVE_MINUTES, limit: int = TOP_TAGS
) -> DataFrame:
    """Return each window's top tags by count increase over the preceding non-overlapping window."""
    doubled_windows = replace(windows, length_ms=2 * windows.length_ms)
    is_current = col("window_end_ms") - col("pane_end_ms") < windows.length_ms
    count = col("n_occurrences")
    current_count = F.sum(when(is_current, count).otherwise(0)).alias("n_now")
    prev_count = F.sum(when(is_current, 0).otherwise(count)).alias("n_before")
    panes = pane_tag_counts(explode_tags(posts, "ts"), windows, "ts")
    counts = aggregate_panes(
        panes, doubled_windows, ["tag"], [current_count, prev_count]
    )
    gains = counts.withColumn("gain", col("n_now") - col("n_before"))
    return rank_tags(gains.where(col("gain") > 0), by="gain", limit=limit)


def is_spike(
    baseline: SlidingWindows = LAST_FIVE_MINUTES, min_count: int = 5, factor: int = 3
) -> Column:
    """Check if a tag's pane count `n_now` reaches `min_count` and `factor` times its baseline rate.

    `n_before` is the tag's count in the `baseline` window immediately preceding the pane.
    """
    n_now = col("n_now")
    n_panes = baseline.length_ms // baseline.slide_ms
    return (n_now >= min_count) & (n_now * n_panes >= col("n_before") * factor)


def ranking_streaks(ranked: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Find each tag's streaks of consecutive ranked windows, with the best rank and peak count."""
    window_spec = Window.partitionBy("tag").orderBy("window_end_ms")
    # Gaps and islands: within a streak, the window end and the row number advance together.
    streak_id = (
        col("window_end_ms")
        - row_number().over(window_spec).cast("bigint") * windows.slide_ms
    )
    return (
        ranked.withColumn("run", streak_id)
        .groupBy("tag", "run")
        .agg(
            F.min("window_end_ms").alias("first_end_ms"),
            F.max("window_end_ms").alias("last_end_ms"),
            F.count("*").alias("n_windows"),
            F.min("tag_rank").alias("best_rank"),
            F.max("n_occurrences").alias("peak_occurrences"),
        )
        .drop("run")
    )
