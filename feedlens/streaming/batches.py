"""Micro-batch context and handler execution for streaming jobs."""

import math
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from feedlens import storage
from feedlens.concurrency import SubmitFn, side_by_side
from feedlens.frames import cached
from feedlens.functions.columns import ColumnOrName, as_column, nested_literal
from feedlens.functions.periods import SlidingWindows

# Row counts that a single task can process in a fraction of a second.
ARRIVALS_PER_TASK = 50_000
AGGREGATES_PER_TASK = 250_000


def coalesce_batch(
    batch: DataFrame, n_arrivals: int, n_aggregates: int = 0
) -> DataFrame:
    """Coalesce a cached, materialized batch to a partition count based on its row counts.

    The batch has one partition per input file and state partition, and Spark does not coalesce
    these in a stateful query. A single-partition batch is ranked without a shuffle and written as
    one file.
    """
    estimated_tasks = (
        n_arrivals / ARRIVALS_PER_TASK + n_aggregates / AGGREGATES_PER_TASK
    )
    return batch.coalesce(max(math.ceil(estimated_tasks), 1))


def is_after(timestamp_ms: ColumnOrName, bound_ms: int) -> Column:
    """Return the predicate `timestamp_ms > bound_ms`.

    Compares structs because a numeric literal would be inlined in the generated code, forcing
    recompilation for every batch.
    """
    return struct(as_column(timestamp_ms).alias("ms")) > nested_literal(
        {"ms": bound_ms}, "ms bigint"
    )


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch, with the feed's completeness watermark before and after it.

    `rows` holds the input rows, and `closed` the aggregates of any windows the batch closes.
    Actions submitted through `alongside` run concurrently with the caller and finish before the
    batch completes. DataFrames passed to `cache` stay cached until then.
    """

    id: int
    rows: DataFrame
    closed: DataFrame | None
    previous_ms: int
    complete_ms: int
    alongside: SubmitFn
    cache: Callable[[DataFrame], DataFrame]

    def closes(self, end_ms: ColumnOrName) -> Column:
        """Return a predicate for whether this batch closes the window ending at `end_ms`."""
        return is_after(end_ms, self.previous_ms) & ~self.leaves_open(end_ms)

    def closes_any(self, windows: SlidingWindows) -> bool:
        """Return whether any of `windows` ends in the interval `(previous_ms, complete_ms]`."""
        since_last_end_ms = (self.complete_ms - windows.offset_ms) % windows.slide_ms
        return self.complete_ms - since_last_end_ms > self.previous_ms

    def leaves_open(self, end_ms: ColumnOrName) -> Column:
        """Return a predicate for whether the window ending at `end_ms` is open after this batch."""
        return is_after(end_ms, self.complete_ms)


BatchHandler = Callable[[MicroBatch], None]


def run_handlers(
    handlers: Sequence[BatchHandler],
    batch_id: int,
    batch_df: DataFrame,
    closed_windows: DataFrame | None,
    previous_ms: int,
    complete_ms: int,
) -> None:
    """Run handlers concurrently, releasing each one's caches and scratch space when it finishes."""
    spark = batch_df.sparkSession

    def run_handler(handler: BatchHandler) -> None:
        with storage.brief_scratch(spark), ExitStack() as cache_stack, side_by_side(
            spark
        ) as submit_action:

            def cache(df: DataFrame) -> DataFrame:
                return cache_stack.enter_context(cached(df))

            handler(
                MicroBatch(
                    batch_id,
                    batch_df,
                    closed_windows,
                    previous_ms,
                    complete_ms,
                    submit_action,
                    cache,
                )
            )

    with side_by_side(spark) as submit:
        for handler in handlers:
            submit(run_handler, handler)
