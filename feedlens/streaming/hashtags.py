"""Streaming hashtag aggregations: running totals and activity sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, session_window, unix_micros

from feedlens.functions.periods import MINUTE_MS, SECOND_MS
from feedlens.operators.posts.hashtags import explode_tags
from feedlens.operators.posts.lengths import filter_has_text
from feedlens.sinks.appends import HourlyPartitioning
from feedlens.streaming.job import LiveJob
from feedlens.streaming.tuning import large_state_conf, session_window_conf


def keep_tag_totals(posts: DataFrame, job: LiveJob) -> None:
    """Upsert each tag's all-time count and first and last arrival times into `tag_totals`."""
    totals = (
        explode_tags(posts, "received_at")
        .groupBy("tag")
        .agg(
            count("*").alias("n_occurrences"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    job.merge("tag_totals", totals, ["tag"], settings=large_state_conf(job.spark))


def publish_tag_spells(
    posts: DataFrame, job: LiveJob, quiet_ms: int = 5 * MINUTE_MS
) -> None:
    """Append each tag session to `tag_spells` once its inactivity gap exceeds `quiet_ms`.

    An out-of-order occurrence merges into an open session or starts a new one. It is treated as
    late data only if that new session would already be closed.
    """
    sessions = (
        job.watermarks.on(explode_tags(posts, "received_at"), "received_at")
        .groupBy("tag", session_window("received_at", f"{quiet_ms} milliseconds"))
        .agg(
            F.min("received_at").alias("started_at"),
            F.max("received_at").alias("ended_at"),
            count("*").alias("n_occurrences"),
        )
        .drop("session_window")
    )
    table = job.append_table(
        "tag_spells", sessions.schema.toDDL(), HourlyPartitioning("end", "ended_at")
    )
    job.on_windows(
        "tag_spells",
        filter_has_text(posts),
        ceil(unix_micros("received_at").cast("decimal(20,0)") / 1000).cast("bigint")
        + quiet_ms,
        sessions,
        lambda batch: table.append(batch.closed, batch.id),
        every_ms=30 * SECOND_MS,
        settings=session_window_conf(job.spark),
    )
