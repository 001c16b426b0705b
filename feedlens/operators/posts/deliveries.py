"""Feed delivery monitoring: redeliveries, lateness, outages and sampling of received posts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lag,
    lit,
    row_number,
    struct,
    try_divide,
    try_sum,
    unix_micros,
    unix_millis,
    when,
)

from feedlens.frames import materialize
from feedlens.functions.columns import seeded_fraction
from feedlens.functions.numbers import integer_divide
from feedlens.functions.periods import (
    EVERY_HALF_MINUTE,
    MINUTE_MS,
    SlidingWindows,
    period_start,
)
from feedlens.operators.ordering import top_n_per_group, number_rows
from feedlens.operators.posts.lengths import filter_has_text
from feedlens.operators.skew import can_broadcast

# A post is on time if its event time and arrival time differ by no more than this.
LATENESS_TOLERANCE_MS = 2 * MINUTE_MS
SAMPLE_SEED = 6


def delay_micros() -> Column:
    """Return arrival time minus event time in microseconds; negative for future-dated posts."""
    return unix_micros("received_at") - unix_micros("ts")


def lateness_reason(tolerance_ms: int = LATENESS_TOLERANCE_MS) -> Column:
    """Classify a post as `no_ts`, `late` or `ahead`, or return null if it is on time."""
    return (
        when(col("ts").isNull(), "no_ts")
        .when(delay_micros() > tolerance_ms * 1000, "late")
        .when(delay_micros() < -tolerance_ms * 1000, "ahead")
    )


def first_deliveries(posts: DataFrame, tie_breakers: Sequence[str]) -> DataFrame:
    """Keep each post's earliest delivery, breaking ties by `tie_breakers` ascending, nulls last."""
    order_by = [asc_nulls_last(name) for name in ("received_at", *tie_breakers)]
    return top_n_per_group(posts, ["post_id"], order_by, 1, "_delivery").drop(
        "_delivery"
    )


def _arrival_stats_by_minute(posts: DataFrame) -> DataFrame:
    """Compute row counts, first and last arrival times and longest inter-arrival gap per minute.

    Arrivals are pre-aggregated by millisecond, so each minute has at most 60,000 rows to sort.
    """
    conditions = {
        "n_rows": lit(True),
        "n_no_text": col("text").isNull(),
        "n_no_ts": col("ts").isNull(),
        "n_late": delay_micros() > LATENESS_TOLERANCE_MS * 1000,
        "n_ahead": delay_micros() < 0,
    }
    arrival_us = unix_micros("received_at")
    first_us = col("first_us")
    last_us = col("last_us")
    previous_us = lag(last_us).over(
        Window.partitionBy("minute_start_ms").orderBy("arrival_ms")
    )
    return (
        posts.groupBy(unix_millis("received_at").alias("arrival_ms"))
        .agg(
            F.min(arrival_us).alias("first_us"),
            F.max(arrival_us).alias("last_us"),
            *(
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ),
        )
        .withColumn("minute_start_ms", period_start("arrival_ms", MINUTE_MS))
        .withColumn(
            "gap_us", greatest(first_us - previous_us, when(last_us > first_us, 0))
        )
        .groupBy("minute_start_ms")
        .agg(
            F.min(first_us).alias("first_us"),
            F.max(last_us).alias("last_us"),
            F.max("gap_us").alias("gap_us"),
            *(F.sum(name).alias(name) for name in conditions),
        )
    )


def health_by_minute(posts: DataFrame) -> DataFrame:
    """Report rows, redeliveries, nulls, late or early posts and the longest gap per arrival minute.

    An outage is reported as the gap before the next arrival, even if it spans several minutes.
    """
    minutes = number_rows(
        _arrival_stats_by_minute(posts), ["minute_start_ms"], "position"
    )
    previous_minutes = minutes.select(
        (col("position") + 1).alias("position"), col("last_us").alias("previous_us")
    )
    new_posts = (
        posts.groupBy("post_id")
        .agg(F.min(unix_millis("received_at")).alias("first_ms"))
        .groupBy(period_start("first_ms", MINUTE_MS).alias("minute_start_ms"))
        .agg(count("*").alias("n_new"))
    )
    longest_gap = greatest("gap_us", col("first_us") - col("previous_us"))
    return (
        minutes.join(previous_minutes, "position", "left")
        .join(new_posts, "minute_start_ms", "left")
        .select(
            "minute_start_ms",
            "n_rows",
            (col("n_rows") - coalesce("n_new", lit(0))).alias("n_redelivered"),
            "n_no_text",
            "n_no_ts",
            "n_late",
            "n_ahead",
            integer_divide(longest_gap, lit(1000)).alias("longest_gap_ms"),
        )
    )


def coverage_by_minute(messages: DataFrame) -> DataFrame:
    """Count decoded messages by kind, and posts dropped by rate limiting, per arrival minute.

    `n_missed` sums the counts in the rate limit notices. `coverage` is the fraction of posts
    delivered, and therefore the factor by which that minute is undercounted.
    """
    kinds = {
        "n_posts": "post",
        "n_deletions": "delete",
        "n_limits": "limit",
        "n_bad": "bad",
    }
    minute = period_start(unix_millis("received_at"), MINUTE_MS).alias(
        "minute_start_ms"
    )
    counts = messages.groupBy(minute).agg(
        count("*").alias("n_lines"),
        *(count_if(col("kind") == kind).alias(name) for name, kind in kinds.items()),
        try_sum(greatest("n_missed", lit(0))).alias("n_missed"),
    )
    n_expected = col("n_posts") + col("n_missed").cast("double")
    return counts.withColumn("coverage", try_divide("n_posts", n_expected))


def tolerance_profile(
    posts: DataFrame, tolerances_s: Sequence[int] = (1, 5, 30, 120, 600, 3_600, 21_600)
) -> DataFrame:
    """Count late, early and on-time rows for each tolerance, ignoring rows with no event time."""
    tolerance_counts = [
        struct(
            lit(seconds).alias("tolerance_s"),
            count_if(delay_micros() > seconds * 10**6).alias("n_late"),
            count_if(delay_micros() < -seconds * 10**6).alias("n_ahead"),
        )
        for seconds in tolerances_s
    ]
    return (
        posts.agg(
            count("ts").alias("n_timed"), array(*tolerance_counts).alias("outcomes")
        )
        .select("n_timed", inline("outcomes"))
        .withColumn("n_on_time", col("n_timed") - col("n_late") - col("n_ahead"))
        .withColumn("on_time_share", try_divide("n_on_time", "n_timed"))
        .drop("n_timed")
    )


def random_sample(
    posts: DataFrame,
    slots: SlidingWindows = EVERY_HALF_MINUTE,
    size: int = 10,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Return a uniform, deterministic sample of the distinct posts that arrived in each slot.

    Selects the posts with the lowest seeded random keys. Each slot's cutoff is computed from post
    IDs alone. If the cutoffs can be broadcast, only the sampled posts' texts are shuffled.
    """
    slot_cols = ["slot_end_ms"]
    order_by = ["draw", "post_id"]
    sample_key = seeded_fraction(seed, *slot_cols, "post_id")
    deliveries = filter_has_text(posts).withColumn(
        *slot_cols, slots.pane_end("received_at")
    )
    ids = (
        deliveries.select(*slot_cols, "post_id")
        .distinct()
        .withColumn("draw", sample_key)
    )
    cutoffs = materialize(
        top_n_per_group(ids, slot_cols, order_by, size, "place")
        .groupBy(slot_cols)
        .agg(F.max("draw").alias("cutoff"))
        .join(ids.groupBy(slot_cols).agg(count("*").alias("n_candidates")), slot_cols),
        "cutoffs",
    )
    if can_broadcast(cutoffs):
        deliveries = deliveries.join(broadcast(cutoffs), slot_cols).where(
            sample_key <= col("cutoff")
        )
    texts = deliveries.groupBy(*slot_cols, "post_id").agg(F.min("text").alias("text"))
    return (
        top_n_per_group(
            texts.withColumn("draw", sample_key), slot_cols, order_by, size, "place"
        )
        .withColumn(
            "sample_no",
            row_number().over(Window.partitionBy(slot_cols).orderBy("post_id")),
        )
        .join(cutoffs, slot_cols)
        .select(*slot_cols, "sample_no", "post_id", "text", "n_candidates")
    )
