"""Stateful streaming window aggregations and the metrics shared by most outputs.

Each row is exploded into its windows before aggregation, and each window is keyed by its close
time. Spark's watermark then evaluates lateness per window, so a late row still counts toward
windows that remain open, and different window types can share one state store.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    timestamp_millis,
    when,
)

from feedlens.functions.columns import ColumnOrName
from feedlens.functions.periods import EVERY_SECOND, LAST_FIVE_MINUTES, SlidingWindows
from feedlens.functions.text import tags
from feedlens.operators.ordering import top_n_per_group
from feedlens.operators.posts.trends import TOP_TAGS
from feedlens.streaming.job import LiveJob

SCOPES = {"second": EVERY_SECOND, "sliding": LAST_FIVE_MINUTES}


def aggregate_closed_windows(
    job: LiveJob, df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate by `window_end_ms` and `keys`, emitting once the watermark passes the window end.

    An optional `grace_ms` column keeps a window open for that much longer.
    """
    close_time_ms = col("window_end_ms") + (
        col("grace_ms") if "grace_ms" in df.columns else 0
    )
    watermarked_df = job.watermarks.on(
        df.withColumn("_due", timestamp_millis(close_time_ms)), "_due"
    )
    return (
        watermarked_df.groupBy("_due", "window_end_ms", *keys)
        .agg(*aggregates)
        .drop("_due")
    )


def build_scope_windows(
    scope: str,
    windows: SlidingWindows,
    time_col: ColumnOrName = "received_at",
    **fields: Column
) -> Column:
    """Build a struct of `scope`, the `ends` of the windows containing `time_col`, and `fields`."""
    window_ends = windows.ends_covering(windows.pane_end(time_col)).alias("ends")
    return struct(
        lit(scope).alias("scope"),
        window_ends,
        *(fields[name].alias(name) for name in fields),
    )


def explode_scope_windows(df: DataFrame, *scopes: Column) -> DataFrame:
    """Explode each row into its windows, given `build_scope_windows` structs (default: `SCOPES`)."""
    scopes = scopes or [build_scope_windows(*scope) for scope in SCOPES.items()]
    scoped_df = df.select("*", inline(array(*scopes)))
    return scoped_df.withColumn("window_end_ms", explode("ends")).drop("ends")


def build_post_and_tag_entries(
    posts_df: DataFrame, metrics: Mapping[str, Column]
) -> DataFrame:
    """Return one row per post, with a null `tag` and the `metrics`, and one per tag occurrence."""
    entries_df = posts_df.withColumn(
        "tag", explode(array_prepend(tags("text"), lit(None)))
    )
    post_metrics = {
        name: when(col("tag").isNull(), value) for name, value in metrics.items()
    }
    return entries_df.withColumns(post_metrics).drop("text")


def select_top_entries(
    df: DataFrame, group_cols: Sequence[str], limit: int = TOP_TAGS
) -> DataFrame:
    """Select each group's post-level row (`tag_rank` 0) and its top `limit` tags.

    Expects the aggregated output of `build_post_and_tag_entries`.
    """
    order_by = [col("tag").isNotNull(), desc("n_occurrences"), "tag"]
    ranked_df = top_n_per_group(df, group_cols, order_by, limit + 1, "tag_rank")
    return ranked_df.withColumn("tag_rank", col("tag_rank") - 1)


def collect_top_tags(
    df: DataFrame, group_cols: Sequence[str], metric_cols: Sequence[str]
) -> DataFrame:
    """Return one row per group with the post-level `metric_cols`, `top_tags` and `top_counts`.

    Expects the output of `select_top_entries`.
    """
    tag_entry = when(col("tag_rank") > 0, struct("tag_rank", "tag", "n_occurrences"))
    ranked_tags = sort_array(collect_list(tag_entry))
    return df.groupBy(*group_cols).agg(
        *(F.max(name).alias(name) for name in metric_cols),
        ranked_tags["tag"].alias("top_tags"),
        ranked_tags["n_occurrences"].alias("top_counts"),
    )
