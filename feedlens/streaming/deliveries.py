"""Streaming deduplication of redelivered posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, unix_millis

from feedlens.functions.columns import min_struct
from feedlens.functions.periods import SECOND_MS
from feedlens.sinks.appends import BY_ARRIVAL
from feedlens.streaming.batches import MicroBatch
from feedlens.streaming.carry import PendingRowStore
from feedlens.streaming.job import LiveJob
from feedlens.streaming.tuning import large_state_conf

# Columns retained for each delivery, in the sort order used to select the first one.
_FIELDS = ("received_at", "ts", "user_id", "text")


def publish_first_deliveries(posts: DataFrame, job: LiveJob) -> None:
    """Write the earliest delivery of each post to the append-only `first_deliveries` table.

    `dropDuplicates` would keep an arbitrary delivery within a batch and shuffle all duplicates of
    a post to one task. Instead, the state counts deliveries per post, and a post is new if the
    current and buffered rows account for that whole count. Redeliveries can arrive at any time, so
    counts never expire, but the state holds no text. The most recent rows are buffered for one
    batch in case a delivery with an earlier or equal timestamp follows.
    """
    deliveries = posts.select("post_id", *_FIELDS)
    delivery_counts = deliveries.groupBy("post_id").agg(
        count("*").alias("n_ever"), F.max("received_at").alias("last_received_at")
    )
    table = job.append_table("first_deliveries", deliveries.schema.toDDL(), BY_ARRIVAL)
    pending_store = PendingRowStore(job.carry_dir("first_deliveries"))

    def process_batch(batch: MicroBatch) -> None:
        combined_rows = pending_store.added_to(batch, batch.rows)
        arrival_ms = unix_millis(coalesce("received_at", "last_received_at"))
        pending_store.keep(batch, combined_rows.where(arrival_ms >= batch.complete_ms))
        first_deliveries = (
            combined_rows.groupBy("post_id")
            .agg(
                min_struct(*_FIELDS).alias("first"),
                (count("received_at") == F.max("n_ever")).alias("is_new"),
            )
            .where(
                col("is_new") & (unix_millis("first.received_at") < batch.complete_ms)
            )
        )
        table.append(first_deliveries.select("post_id", "first.*"), batch.id)

    job.on_batch(
        "first_deliveries",
        deliveries.unionByName(delivery_counts, allowMissingColumns=True),
        process_batch,
        every_ms=30 * SECOND_MS,
        settings=large_state_conf(job.spark),
    )
