"""Streaming post counts and average text lengths."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, stack, unix_millis, when

from feedlens.functions.geometry import Center
from feedlens.functions.periods import EVERY_SECOND, LAST_FIVE_MINUTES, SlidingWindows
from feedlens.operators.clustering.regions import assign_nearest_center
from feedlens.operators.posts.lengths import (
    length_means,
    length_totals,
    filter_has_text,
)
from feedlens.operators.windows import explode_windows
from feedlens.sinks.reports import AVERAGE_LINES, format_template
from feedlens.sources.geo import filter_located_posts
from feedlens.streaming.batches import MicroBatch, BatchHandler
from feedlens.streaming.job import LiveJob
from feedlens.streaming.tuning import small_state_conf
from feedlens.streaming.windowing import (
    SCOPES,
    aggregate_closed_windows,
    explode_scope_windows,
)

_METRIC_FIELDS = "n_posts bigint, avg_chars bigint, avg_words bigint"
AVERAGES_SCHEMA = f"window_end_ms bigint, {_METRIC_FIELDS}"
_METRICS_LOG_SCHEMA = (
    "scope string, window_end_ms bigint, metric string, average bigint, log_line string"
)


def union_scopes(get_scope_df: Callable[[str], DataFrame]) -> DataFrame:
    """Union the results of calling `get_scope_df` for each scope, adding a `scope` column."""
    second_df, sliding_df = (
        get_scope_df(scope).select(lit(scope).alias("scope"), "*") for scope in SCOPES
    )
    return second_df.unionByName(sliding_df)


def _compute_text_lengths(text_posts: DataFrame, *extra_cols: str) -> DataFrame:
    return text_posts.withColumns(length_totals()).select(
        "received_at", *extra_cols, *length_totals()
    )


def _compute_window_averages(
    job: LiveJob, entries: DataFrame, group_key: str
) -> DataFrame:
    totals = aggregate_closed_windows(
        job, entries, [group_key], [F.sum(name).alias(name) for name in length_totals()]
    )
    return totals.select("window_end_ms", group_key, "n_posts", *length_means())


def _register_averages_handler(
    posts: DataFrame, job: LiveJob, query_name: str, handler: BatchHandler
) -> None:
    text_posts = filter_has_text(posts)
    averages = _compute_window_averages(
        job, explode_scope_windows(_compute_text_lengths(text_posts)), "scope"
    )
    first_window_end = EVERY_SECOND.pane_end("received_at")
    job.on_windows(
        query_name,
        text_posts,
        first_window_end,
        averages,
        handler,
        settings=small_state_conf(),
    )


def publish_averages(posts: DataFrame, job: LiveJob) -> None:
    """Append one row per closed window to the `second_averages` and `sliding_averages` tables."""
    tables = {
        scope: job.append_table(f"{scope}_averages", AVERAGES_SCHEMA)
        for scope in SCOPES
    }

    def publish_batch(batch: MicroBatch) -> None:
        for scope, table in tables.items():
            batch.alongside(
                table.append, batch.closed.where(col("scope") == scope), batch.id
            )

    _register_averages_handler(posts, job, "averages", publish_batch)


def read_published_averages(job: LiveJob) -> DataFrame:
    """Return the union of both tables written by `publish_averages`, with a `scope` column."""
    return union_scopes(lambda scope: job.read(f"{scope}_averages"))


def publish_metrics_log(posts: DataFrame, job: LiveJob) -> None:
    """Write the same averages as `publish_averages` to `metrics_log`, one labeled line each."""
    metrics = stack(lit(2), lit("characters"), "avg_chars", lit("words"), "avg_words")
    second_line, sliding_line = (
        format_template(template, "metric", "average")
        for template in AVERAGE_LINES.values()
    )
    log_line = when(col("scope") == "second", second_line).otherwise(sliding_line)
    log_table = job.append_table("metrics_log", _METRICS_LOG_SCHEMA)

    def publish_batch(batch: MicroBatch) -> None:
        entries = batch.closed.select(
            "scope", "window_end_ms", metrics.alias("metric", "average")
        )
        log_table.append(entries.withColumn("log_line", log_line), batch.id)

    _register_averages_handler(posts, job, "metrics_log", publish_batch)


def publish_region_averages(
    posts: DataFrame,
    job: LiveJob,
    centers: Sequence[Center],
    windows: SlidingWindows = LAST_FIVE_MINUTES,
) -> None:
    """Append one row to `region_averages` per closed window and region with geotagged posts."""
    schema = f"window_end_ms bigint, center_id bigint, {_METRIC_FIELDS}"
    table = job.append_table("region_averages", schema)
    located_posts = filter_located_posts(filter_has_text(posts))
    entries = explode_windows(
        _compute_text_lengths(
            assign_nearest_center(located_posts, centers), "center_id"
        ),
        "received_at",
        windows,
    )
    job.on_windows(
        "region_averages",
        located_posts.select(posts.columns),
        windows.pane_end("received_at"),
        _compute_window_averages(job, entries, "center_id"),
        lambda batch: table.append(batch.closed, batch.id),
        every_ms=windows.slide_ms,
        settings=small_state_conf(),
    )


def keep_revised_averages(
    posts: DataFrame, job: LiveJob, windows: SlidingWindows = LAST_FIVE_MINUTES
) -> None:
    """Upsert event-time averages into `revised_averages`, updating them as late posts arrive.

    Late posts are always accepted, so there is no watermark. State is four numbers per window, so
    it grows with the time range rather than post volume. `n_after_end` counts the posts that
    arrived after the window ended.
    """
    is_late = unix_millis("received_at") >= col("window_end_ms")
    averages = (
        explode_windows(
            filter_has_text(posts).withColumns(length_totals()), "ts", windows
        )
        .groupBy("window_end_ms")
        .agg(
            *(F.sum(name).alias(name) for name in length_totals()),
            count_if(is_late).alias("n_after_end"),
        )
        .select("window_end_ms", "n_posts", *length_means(), "n_after_end")
    )
    job.merge(
        "revised_averages",
        averages,
        ["window_end_ms"],
        windows.slide_ms,
        small_state_conf(),
    )
