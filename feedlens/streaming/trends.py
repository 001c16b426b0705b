"""Live hashtag rankings and alerts."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    size,
    when,
)

from feedlens.functions.periods import LAST_FIVE_MINUTES, SlidingWindows
from feedlens.functions.text import tags
from feedlens.operators.posts.deliveries import LATENESS_TOLERANCE_MS, lateness_reason
from feedlens.operators.posts.hashtags import explode_tags
from feedlens.operators.posts.lengths import filter_has_text
from feedlens.operators.posts.trends import is_spike, rank_tags
from feedlens.operators.windows import explode_windows, panes_to_windows
from feedlens.sinks.appends import BY_SLOT
from feedlens.streaming.batches import MicroBatch
from feedlens.streaming.carry import PaneStateStore
from feedlens.streaming.job import LiveJob
from feedlens.streaming.tuning import large_state_conf
from feedlens.streaming.windowing import aggregate_closed_windows

# With m counters per pane, a count is underestimated by at most 1 / (m + 1) of the window total.
COUNTERS_PER_PANE = 999
_RANK_FIELDS = "window_end_ms bigint, tag_rank int, tag string"
RANKING_SCHEMA = f"{_RANK_FIELDS}, n_occurrences bigint"
_ALERTS_SCHEMA = "slot_end_ms bigint, tag string, n_now bigint, n_before bigint"


def publish_on_time_top_tags(
    posts: DataFrame,
    job: LiveJob,
    windows: SlidingWindows = LAST_FIVE_MINUTES,
    tolerance_ms: int = LATENESS_TOLERANCE_MS,
) -> None:
    """Publish final event-time rankings to `on_time_top_tags` and excluded posts to `not_on_time`.

    Each post's event time is compared with its own arrival time, and windows close once arrival
    time is `tolerance_ms` past their end. A future-dated post therefore cannot close a window
    early, as it would with an event-time watermark.
    """
    flagged_df = posts.withColumn("reason", lateness_reason(tolerance_ms))
    is_on_time = col("reason").isNull()
    rankings_table = job.append_table("on_time_top_tags", RANKING_SCHEMA)
    tags_df = explode_tags(flagged_df.where(is_on_time), "ts").withColumn(
        "grace_ms", lit(tolerance_ms)
    )
    count_expr = F.count("*").alias("n_occurrences")
    job.on_windows(
        "on_time_top_tags",
        flagged_df,
        when(is_on_time, windows.pane_end("ts") + tolerance_ms),
        aggregate_closed_windows(
            job, explode_windows(tags_df, "ts", windows), ["tag"], [count_expr]
        ),
        lambda batch: rankings_table.append(rank_tags(batch.closed), batch.id),
        set_aside={"not_on_time": ~is_on_time},
        every_ms=windows.slide_ms,
        settings=large_state_conf(job.spark),
    )


def _prune_to_heavy_hitters(
    panes_df: DataFrame, batch: MicroBatch, counters: int
) -> DataFrame:
    """Keep the `counters` most frequent tags in each pane.

    For open panes, also subtract the largest evicted count from every remaining counter. This is
    the Misra-Gries merge (Agarwal et al., "Mergeable Summaries", 2012), whose error bound holds
    over any number of merges.
    """
    rank = col("tag_rank")
    count = col("n_occurrences")
    max_evicted_count = F.max(when(rank > counters, count).otherwise(0))
    decrement = when(
        col("pane_end_ms") > batch.complete_ms,
        max_evicted_count.over(Window.partitionBy("pane_end_ms")),
    ).otherwise(0)
    return (
        rank_tags(panes_df, group=["pane_end_ms"], limit=counters + 1)
        .withColumn("n_occurrences", count - decrement)
        .where(rank != counters + 1)
        .drop("tag_rank")
    )


def publish_approximate_top_tags(
    posts: DataFrame,
    job: LiveJob,
    windows: SlidingWindows = LAST_FIVE_MINUTES,
    counters: int = COUNTERS_PER_PANE,
) -> None:
    """Publish rankings to `approximate_top_tags`, using a fixed number of counters per pane."""
    name = "approximate_top_tags"
    table = job.append_table(name, f"{_RANK_FIELDS}, n_estimate bigint, n_total bigint")
    summary_store = PaneStateStore(job.carry_dir(name), windows, ["tag"])
    totals_store = PaneStateStore(job.carry_dir(f"{name}_totals"), windows, [])

    def handle_batch(batch: MicroBatch) -> None:
        tags_df = batch.rows.select("received_at", explode("tags").alias("tag"))
        increments = {"n_occurrences": lit(1).cast("bigint")}
        counts_df = summary_store.advance(
            batch,
            tags_df,
            increments,
            lambda panes_df: _prune_to_heavy_hitters(panes_df, batch, counters),
        )
        totals_df = totals_store.advance(
            batch, batch.rows, {"n_total": size("tags").cast("bigint")}
        )
        estimates_df = panes_to_windows(counts_df, windows, ["tag"]).where(
            batch.closes("window_end_ms")
        )
        ranked_df = rank_tags(estimates_df).withColumnRenamed(
            "n_occurrences", "n_estimate"
        )
        table.append(
            ranked_df.join(panes_to_windows(totals_df, windows, []), "window_end_ms"),
            batch.id,
        )

    tag_arrays_df = posts.select(
        "received_at", coalesce(tags("text"), array()).alias("tags")
    )
    job.on_batch(name, tag_arrays_df, handle_batch, every_ms=windows.slide_ms)


def publish_spike_alerts(
    posts: DataFrame, job: LiveJob, baseline: SlidingWindows = LAST_FIVE_MINUTES
) -> None:
    """Publish tags whose count in a slot far exceeds the preceding baseline to `spike_alerts`."""
    alerts_table = job.append_table("spike_alerts", _ALERTS_SCHEMA, BY_SLOT)
    extended_windows = replace(
        baseline, length_ms=baseline.length_ms + baseline.slide_ms
    )
    slot_end_ms = baseline.pane_end("received_at")
    in_current_slot = col("window_end_ms") == slot_end_ms
    agg_exprs = count_if(in_current_slot).alias("n_now"), count_if(
        ~in_current_slot
    ).alias("n_before")
    tags_df = explode_windows(
        explode_tags(posts, "received_at"), "received_at", extended_windows
    )
    slot_counts_df = aggregate_closed_windows(job, tags_df, ["tag"], agg_exprs)
    slot_counts_df = slot_counts_df.withColumnRenamed("window_end_ms", "slot_end_ms")
    job.on_windows(
        "spike_alerts",
        filter_has_text(posts),
        slot_end_ms,
        slot_counts_df.where(is_spike(baseline)),
        lambda batch: alerts_table.append(batch.closed, batch.id),
        every_ms=baseline.slide_ms,
        settings=large_state_conf(job.spark),
    )
