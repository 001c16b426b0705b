"""State persisted between `foreachBatch` calls.

A streaming aggregation cannot limit a group to a fixed size, which previews and heavy-hitter
counters require. They are computed with batch operators instead, and store a small amount of state
for open windows here.

State is double-buffered in two alternating slots. Each batch reads the previous batch's slot and
overwrites the other, so a retried batch starts from the same state and old state never accumulates.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedlens.functions.periods import SlidingWindows
from feedlens.streaming.batches import MicroBatch


def _get_slot_path(state_dir: str, batch_id: int) -> str:
    return f"{state_dir}/slot-{batch_id % 2}"


class PendingRowStore:
    """Buffers rows for the next batch. Every batch must call `keep`, even with no rows."""

    def __init__(self, state_dir: str) -> None:
        self._folder = state_dir

    def added_to(self, batch: MicroBatch, df: DataFrame) -> DataFrame:
        """Union `df` with the rows saved by the previous batch."""
        if batch.id == 0:
            return df
        reader = df.sparkSession.read.schema(df.schema)
        return df.unionByName(
            reader.parquet(_get_slot_path(self._folder, batch.id - 1))
        )

    def keep(self, batch: MicroBatch, df: DataFrame) -> None:
        batch.alongside(
            df.write.mode("overwrite").parquet, _get_slot_path(self._folder, batch.id)
        )


class PaneStateStore:
    """Stores aggregates per pane and key until every window containing the pane is published."""

    def __init__(
        self, state_dir: str, windows: SlidingWindows, keys: Sequence[str]
    ) -> None:
        self._carried = PendingRowStore(state_dir)
        self._windows = windows
        self._keys = keys

    def advance(
        self,
        batch: MicroBatch,
        df: DataFrame,
        value_exprs: Mapping[str, Column],
        prune: Callable[[DataFrame], DataFrame] = lambda panes: panes,
    ) -> DataFrame:
        """Merge `df` into the state and return the panes of all windows open before this batch.

        Sums are cast back to their input type, so each of `value_exprs` must already have the type
        needed to store its sum. `prune` may replace the panes with a smaller summary.
        """
        new_rows = df.select(
            self._windows.pane_end("received_at").alias("pane_end_ms"),
            *self._keys,
            *(expr.alias(name) for name, expr in value_exprs.items()),
        )
        sum_exprs = [
            F.sum(name).cast(new_rows.schema[name].dataType).alias(name)
            for name in value_exprs
        ]
        grouped = self._carried.added_to(batch, new_rows).groupBy(
            "pane_end_ms", *self._keys
        )
        panes = prune(grouped.agg(*sum_exprs))
        if self._windows.overlap_ms:
            # Cache the panes because they are both published and saved as state.
            panes = batch.cache(panes)
        in_open_window = batch.leaves_open(
            col("pane_end_ms") + self._windows.overlap_ms
        )
        self._carried.keep(batch, panes.where(in_open_window))
        return panes
