"""Ingestion of the raw feed into post tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when

from feedlens import storage
from feedlens.concurrency import side_by_side
from feedlens.frames import cached
from feedlens.functions.periods import SECOND_MS
from feedlens.sinks.appends import BY_ARRIVAL
from feedlens.sinks.tables import DELETED_COL
from feedlens.sources.feed import POST_FIELDS, decode_feed, with_post_columns
from feedlens.sources.geo import with_coordinates
from feedlens.sources.landing import read_landing_stream, with_arrival_times
from feedlens.sources.tables import POST_SCHEMA
from feedlens.streaming.job import LiveJob

_LINE_FIELDS = "line_id bigint, received_at timestamp"
_INGESTED_POSTS_SCHEMA = f"{POST_SCHEMA}, line_id bigint, created_ms bigint"
_NOTICES_SCHEMA = f"{_LINE_FIELDS}, kind string, post_id bigint, n_missed bigint"
_QUARANTINE_SCHEMA = f"{_LINE_FIELDS}, line string"
_CURRENT_POSTS_SCHEMA = "post_id bigint, text string, first_line_id bigint, last_line_id bigint, n_deliveries bigint"


def ingest_feed(lines: DataFrame, job: LiveJob) -> DataFrame:
    """Route each feed line to exactly one of the `posts`, `notices` and `quarantine` tables.

    Missing arrival timestamps are assigned once, at this stage. Notices are deletions, rate limits
    and keep-alive lines. The quarantine table stores the raw text of lines that fail to decode.

    Returns `posts` as a stream. The table has the columns that all streaming jobs read and is
    partitioned by UTC arrival date and hour. Its files are immutable, so it can be their source.
    """
    kind = col("kind")
    posts_table = job.append_table(
        "posts", _INGESTED_POSTS_SCHEMA, BY_ARRIVAL, compact_every=None
    )
    routes = [
        (kind == "post", posts_table),
        (
            ~kind.isin("post", "bad"),
            job.append_table("notices", _NOTICES_SCHEMA, BY_ARRIVAL),
        ),
        (kind == "bad", job.append_table("quarantine", _QUARANTINE_SCHEMA, BY_ARRIVAL)),
    ]

    def route_batch(messages: DataFrame, batch_id: int) -> None:
        with cached(messages), side_by_side(messages.sparkSession) as submit:
            # Materialize the cache first so the three writes don't each decode the batch.
            messages.count()
            for condition, table in routes:
                submit(
                    table.append, with_post_columns(messages.where(condition)), batch_id
                )

    decoded = decode_feed(with_arrival_times(lines))
    job.add("ingest", decoded.writeStream.foreachBatch(route_batch), feeds_from=lines)
    storage.make_folder(job.spark, posts_table.path)
    return read_landing_stream(job.spark, posts_table.path)


def read_ingested_lines(job: LiveJob) -> DataFrame:
    """Return one row per line stored by `ingest_feed`, with its kind and decoded fields."""
    return (
        with_coordinates(job.read("posts"))
        .withColumn("kind", lit("post"))
        .unionByName(job.read("notices"), allowMissingColumns=True)
        .unionByName(
            job.read("quarantine").withColumn("kind", lit("bad")),
            allowMissingColumns=True,
        )
        .select("line_id", "kind", "post_id", *POST_FIELDS)
    )


def keep_current_posts(lines: DataFrame, job: LiveJob) -> None:
    """Maintain the latest text of every non-deleted post in the `current_posts` table.

    Each batch's changes are merged into the table, so the stream itself is stateless. The table
    retains tombstones, so a post stays deleted even if it arrives after its deletion notice.
    """
    is_deleted = F.max(DELETED_COL)
    merge_exprs = [
        when(~is_deleted, max_by("text", "last_line_id")).alias("text"),
        F.min("first_line_id").alias("first_line_id"),
        F.max("last_line_id").alias("last_line_id"),
        F.sum("n_deliveries").alias("n_deliveries"),
        is_deleted.alias(DELETED_COL),
    ]
    table = job.keyed_table(
        "current_posts", _CURRENT_POSTS_SCHEMA, ["post_id"], merge_exprs
    )

    def upsert_batch(changes: DataFrame, batch_id: int) -> None:
        table.merge(changes.groupBy("post_id").agg(*merge_exprs), batch_id)

    is_post = col("kind") == "post"
    post_line_id = when(is_post, col("line_id"))
    changes = decode_feed(lines, kinds=("post", "delete")).select(
        "post_id",
        "text",
        post_line_id.alias("first_line_id"),
        post_line_id.alias("last_line_id"),
        is_post.cast("bigint").alias("n_deliveries"),
        (~is_post).alias(DELETED_COL),
    )
    job.add(
        "current_posts", changes.writeStream.foreachBatch(upsert_batch), 30 * SECOND_MS
    )
