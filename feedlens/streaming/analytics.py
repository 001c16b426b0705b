"""End-to-end streaming post analytics as a single job, from landed posts or the raw feed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from feedlens.functions.geometry import Center
from feedlens.functions.periods import EVERY_SECOND, LAST_FIVE_MINUTES, SECOND_MS
from feedlens.operators.clustering.regions import assign_nearest_center
from feedlens.operators.posts.deliveries import LATENESS_TOLERANCE_MS, lateness_reason
from feedlens.operators.posts.lengths import (
    length_means,
    length_totals,
    filter_has_text,
)
from feedlens.operators.posts.trends import rank_tags, with_ranking_arrays
from feedlens.sinks.reports import format_window
from feedlens.sources.geo import has_position, with_coordinates
from feedlens.sources.landing import read_landing_stream, read_with_arrival_times
from feedlens.sources.tables import FEED_LINE_SCHEMA
from feedlens.streaming.averages import (
    AVERAGES_SCHEMA,
    union_scopes,
    read_published_averages,
)
from feedlens.streaming.batches import MicroBatch
from feedlens.streaming.ingest import ingest_feed
from feedlens.streaming.job import LiveJob
from feedlens.streaming.previews import (
    make_hashtag_preview_handler,
    make_post_preview_handler,
    print_previews,
)
from feedlens.streaming.trends import RANKING_SCHEMA
from feedlens.streaming.tuning import large_state_conf
from feedlens.streaming.windowing import (
    SCOPES,
    aggregate_closed_windows,
    explode_scope_windows,
    select_top_entries,
    build_post_and_tag_entries,
    build_scope_windows,
    collect_top_tags,
)

NO_REGION = -1
_WINDOW_KEYS = ["scope", "window_end_ms"]
_OVERVIEW_SCHEMA = (
    "scope string, window_end_ms bigint, center_id bigint, n_posts bigint, avg_chars bigint, "
    "avg_words bigint, top_tags array<string>, top_counts array<bigint>"
)


def _aggregate_window_totals(
    job: LiveJob, posts: DataFrame, group_keys: Sequence[str], *windows: Column
) -> DataFrame:
    """Aggregate text length totals and tag counts per window, using a single state store."""
    entries = explode_scope_windows(
        build_post_and_tag_entries(filter_has_text(posts), length_totals()), *windows
    )
    sum_exprs = [F.sum(name).alias(name) for name in length_totals()]
    count_expr = count("*").alias("n_occurrences")
    return aggregate_closed_windows(
        job, entries, [*group_keys, "tag"], [*sum_exprs, count_expr]
    )


def _build_overview(closed_windows: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    top_tags = collect_top_tags(
        select_top_entries(closed_windows, group_keys),
        group_keys,
        list(length_totals()),
    )
    return top_tags.select(
        *group_keys, "n_posts", *length_means(), "top_tags", "top_counts"
    )


def _show_windows(overview: DataFrame, show: Callable[[str], None]) -> None:
    """Display the arrival-time windows in chronological order.

    One partition is enough: there is one row per second and one per 30 seconds at any feed volume.
    """
    arrival_windows = overview.where(col("scope").isin(*SCOPES)).repartition(1)
    for window in arrival_windows.sortWithinPartitions(
        "window_end_ms", "scope"
    ).toLocalIterator():
        show(format_window(window))


def publish_post_analytics(posts: DataFrame, job: LiveJob) -> None:
    """Publish previews, averages and top tags for one-second and sliding five-minute windows.

    Writes `post_previews`, `hashtag_previews`, `second_averages`, `sliding_averages`,
    `second_top_tags` and `sliding_top_tags`. Rows with null text are excluded from all metrics and
    written to `without_text`.

    Two queries each read the text once. `analytics` computes all averages and rankings, so they
    cover the same rows, and lists the posts that arrived too late for a window. `previews` stores
    such late posts in full.
    """
    average_tables = {
        scope: job.append_table(f"{scope}_averages", AVERAGES_SCHEMA)
        for scope in SCOPES
    }
    ranking_tables = {
        scope: job.append_table(f"{scope}_top_tags", RANKING_SCHEMA) for scope in SCOPES
    }

    def publish_batch(batch: MicroBatch) -> None:
        is_tag = col("tag").isNotNull()
        for scope, windows in SCOPES.items():
            if batch.closes_any(windows):
                scope_totals = batch.closed.where(col("scope") == scope)
                batch.alongside(
                    ranking_tables[scope].append,
                    rank_tags(scope_totals.where(is_tag)),
                    batch.id,
                )
                averages = scope_totals.where(~is_tag).select("*", *length_means())
                batch.alongside(average_tables[scope].append, averages, batch.id)

    job.on_windows(
        "analytics",
        posts.select("post_id", "received_at"),
        EVERY_SECOND.pane_end("received_at"),
        _aggregate_window_totals(job, posts.select("received_at", "text"), ["scope"]),
        publish_batch,
        settings=large_state_conf(job.spark),
    )
    preview_handlers = make_post_preview_handler(job), make_hashtag_preview_handler(job)
    job.on_batch(
        "previews", posts, *preview_handlers, set_aside={"without_text": isnull("text")}
    )


def print_post_analytics(
    posts: DataFrame, job: LiveJob, show: Callable[[str], None] = print
) -> None:
    """Print per-batch previews and per-window averages and top tags instead of writing tables."""
    text_posts = filter_has_text(posts).select("received_at", "post_id", "text")
    job.on_windows(
        "console",
        text_posts,
        EVERY_SECOND.pane_end("received_at"),
        _aggregate_window_totals(job, text_posts.drop("post_id"), ["scope"]),
        lambda batch: _show_windows(_build_overview(batch.closed, _WINDOW_KEYS), show),
        lambda batch: print_previews(batch.rows, show),
        settings=large_state_conf(job.spark),
    )


def publish_feed_analytics(
    lines: DataFrame,
    job: LiveJob,
    centers: Sequence[Center],
    show: Callable[[str], None] = print,
) -> None:
    """Ingest the raw feed and publish averages and top tags for four scopes to `windows`.

    The analytics query streams from the ingested `posts` table. The `second` and `sliding` scopes
    use arrival time and are also displayed. `region` groups geotagged posts by nearest center.
    `on_time` uses event time and excludes the posts routed to `not_on_time`.
    """
    posts = ingest_feed(lines, job).withColumn(
        "reason", lateness_reason(LATENESS_TOLERANCE_MS)
    )
    table = job.append_table("windows", _OVERVIEW_SCHEMA)

    def publish_batch(batch: MicroBatch) -> None:
        overview = batch.cache(
            _build_overview(batch.closed, [*_WINDOW_KEYS, "center_id"])
        )
        table.append(overview, batch.id)
        _show_windows(overview, show)

    default_fields = {"center_id": lit(NO_REGION).cast("bigint"), "grace_ms": lit(0)}
    region_fields = default_fields | {"center_id": col("region")}
    on_time_fields = default_fields | {"grace_ms": lit(LATENESS_TOLERANCE_MS)}
    enriched_posts = assign_nearest_center(with_coordinates(posts), centers).select(
        "received_at",
        "text",
        col("center_id").alias("region"),
        when(has_position(), col("received_at")).alias("located_at"),
        when(col("reason").isNull(), col("ts")).alias("written_at"),
    )
    windows = (
        *(build_scope_windows(*scope, **default_fields) for scope in SCOPES.items()),
        build_scope_windows("region", LAST_FIVE_MINUTES, "located_at", **region_fields),
        build_scope_windows(
            "on_time", LAST_FIVE_MINUTES, "written_at", **on_time_fields
        ),
    )
    job.on_windows(
        "windows",
        posts,
        EVERY_SECOND.pane_end("received_at"),
        _aggregate_window_totals(job, enriched_posts, ["scope", "center_id"], *windows),
        publish_batch,
        set_aside={"not_on_time": col("reason").isNotNull()},
        settings=large_state_conf(job.spark),
    )


def build_post_analytics_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    state_dir: str,
    watermark_delay_ms: int = SECOND_MS,
) -> LiveJob:
    """Build the analytics job for Parquet files of posts landing in `input_dir`."""
    job = LiveJob(spark, output_dir, state_dir, watermark_delay_ms)
    publish_post_analytics(read_landing_stream(spark, input_dir), job)
    return job


def build_feed_analytics_job(
    spark: SparkSession,
    feed_dir: str,
    output_dir: str,
    state_dir: str,
    centers: Sequence[Center],
    file_format: str = "parquet",
    watermark_delay_ms: int = SECOND_MS,
) -> LiveJob:
    """Build the analytics job for raw feed files landing in `feed_dir`."""
    job = LiveJob(spark, output_dir, state_dir, watermark_delay_ms)
    lines = read_with_arrival_times(
        spark, feed_dir, FEED_LINE_SCHEMA, file_format=file_format
    )
    publish_feed_analytics(lines, job, centers)
    return job


def read_window_overview(job: LiveJob) -> DataFrame:
    """Return one row per published window and scope, with its averages and tag ranking arrays."""
    rankings = union_scopes(lambda scope: job.read(f"{scope}_top_tags"))
    return with_ranking_arrays(read_published_averages(job), rankings, _WINDOW_KEYS)
