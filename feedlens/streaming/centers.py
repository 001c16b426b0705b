"""Incremental updates of region centers from the live feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from feedlens.frames import create_small_dataframe
from feedlens.functions.geometry import CENTER_SCHEMA, Center
from feedlens.functions.periods import EVERY_FIVE_MINUTES, MINUTE_MS, SlidingWindows
from feedlens.operators.clustering.sequential_kmeans import (
    MovingCenter,
    update_centers_by_slot,
)
from feedlens.sinks.appends import BY_SLOT
from feedlens.sources.geo import filter_located_posts
from feedlens.streaming.batches import MicroBatch
from feedlens.streaming.carry import PendingRowStore
from feedlens.streaming.job import LiveJob

_CURRENT_CENTERS_SCHEMA = f"{CENTER_SCHEMA}, n_total bigint, n_new bigint"
_CENTER_HISTORY_SCHEMA = (
    "slot_end_ms bigint, center_id bigint, n_new bigint, n_total bigint, "
    "center_x double, center_y double"
)


def keep_centers_current(
    posts: DataFrame,
    job: LiveJob,
    centers: Sequence[Center],
    slots: SlidingWindows = EVERY_FIVE_MINUTES,
) -> None:
    """Maintain current positions in `centers` and one row per slot and center in `center_history`.

    When a time slot closes, its points are assigned to their nearest center, and each center is
    updated to the mean of all points ever assigned to it. The `centers` table is versioned by batch
    ID and restarts resume from it, so no slot is applied twice.
    """
    centers_table = job.keyed_table("centers", _CURRENT_CENTERS_SCHEMA, ["center_id"])
    history_table = job.append_table("center_history", _CENTER_HISTORY_SCHEMA, BY_SLOT)
    pending_store = PendingRowStore(job.carry_dir("centers"))

    def process_batch(batch: MicroBatch) -> None:
        slot_end = slots.pane_end("received_at").alias("slot_end_ms")
        points = pending_store.added_to(batch, batch.rows.select(slot_end, "x", "y"))
        pending_store.keep(batch, points.where(batch.leaves_open("slot_end_ms")))
        if centers_table.latest_version() == batch.id:
            return
        previous_centers = [
            MovingCenter(*row) for row in centers_table.read().collect() or centers
        ]
        centers_by_slot = update_centers_by_slot(
            points.where(batch.closes("slot_end_ms")), previous_centers
        )
        if centers_by_slot:
            history_rows = [
                (
                    slot_end_ms,
                    center.center_id,
                    center.n_new,
                    center.n_total,
                    center.x,
                    center.y,
                )
                for slot_end_ms, updated_centers in centers_by_slot.items()
                for center in updated_centers
            ]
            history_table.append(
                create_small_dataframe(
                    job.spark, history_rows, _CENTER_HISTORY_SCHEMA
                ).coalesce(1),
                batch.id,
            )
            centers_table.merge(
                create_small_dataframe(
                    job.spark,
                    centers_by_slot[max(centers_by_slot)],
                    _CURRENT_CENTERS_SCHEMA,
                ).coalesce(1),
                batch.id,
            )

    located_posts = filter_located_posts(posts).select("received_at", "x", "y")
    job.on_batch("centers", located_posts, process_batch, every_ms=MINUTE_MS)
