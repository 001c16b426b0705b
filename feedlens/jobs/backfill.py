"""Backfill the streaming window averages from the archive.

The streaming metrics count every delivery by arrival time. With the full archive available, posts
can be deduplicated and counted by event time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from feedlens.frames import materialize
from feedlens.functions.periods import LAST_FIVE_MINUTES, SlidingWindows
from feedlens.operators.posts.deliveries import first_deliveries
from feedlens.operators.posts.lengths import window_averages, filter_has_text
from feedlens.sinks.tables import DELETED_COL, KeyedTable

_METRIC_COLUMNS = ("n_posts", "avg_chars", "avg_words")
_SCHEMA = "window_end_ms bigint, n_posts bigint, avg_chars bigint, avg_words bigint"


def averages_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the target table of window averages, keyed by window end."""
    return KeyedTable(spark, path, _SCHEMA, ["window_end_ms"])


def _compute_merge_actions(target_df: DataFrame, source_df: DataFrame) -> DataFrame:
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(old != new, "update")
        .otherwise("keep")
    )
    old_metrics = target_df.select(
        "window_end_ms", struct(*_METRIC_COLUMNS).alias("old")
    )
    new_metrics = source_df.select(
        "window_end_ms", struct(*_METRIC_COLUMNS).alias("new")
    )
    joined = old_metrics.join(new_metrics, "window_end_ms", "full")
    return joined.select("window_end_ms", action.alias("merge_action"), "new.*")


def backfill_averages(
    posts: DataFrame, table_path: str, windows: SlidingWindows = LAST_FIVE_MINUTES
) -> DataFrame:
    """Sync the table with the recomputed metrics and return the merge action for each window.

    A missing table is first initialized with the arrival-time metrics. Only changed rows are
    applied, in a single merge, so the backfill is idempotent and safe to retry after a failure.
    """
    text_posts = filter_has_text(posts).select("post_id", "received_at", "ts", "text")
    table = averages_table(posts.sparkSession, table_path)
    if table.latest_version() < 0:
        table.merge(window_averages(text_posts, windows, "received_at"))

    deduplicated = first_deliveries(
        text_posts.where(col("ts").isNotNull()), ["ts", "text"]
    )
    actions = materialize(
        _compute_merge_actions(table.read(), window_averages(deduplicated, windows)),
        "backfill",
    )
    changes = actions.where(col("merge_action") != "keep")
    if not changes.isEmpty():
        table.merge(changes.withColumn(DELETED_COL, col("merge_action") == "delete"))
    return actions
