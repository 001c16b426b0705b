"""Manage the streaming queries, output tables and checkpoints for a single feed."""

import logging
import threading
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import compress
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, unix_millis
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedlens import storage
from feedlens.frames import cached
from feedlens.functions.periods import SECOND_MS
from feedlens.session import scoped_settings
from feedlens.sinks.appends import (
    BY_ARRIVAL,
    BY_WINDOW,
    COMPACT_EVERY,
    AppendTable,
    HourlyPartitioning,
)
from feedlens.sinks.tables import DELETED_COL, KeyedTable
from feedlens.sources.landing import is_rate_limited, read_landing_stream
from feedlens.streaming import tuning
from feedlens.streaming.batches import (
    MicroBatch,
    BatchHandler,
    coalesce_batch,
    is_after,
    run_handlers,
)
from feedlens.streaming.watermarks import SIGNAL_COL, Watermarks, read_batch_watermark

logger = logging.getLogger(__name__)

# A query copies the session config on startup, so queries must be started one at a time.
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class _Output:
    writer: DataStreamWriter
    every_ms: int
    settings: Mapping[str, str]
    feeds_others: bool


class LiveJob:
    """A group of streaming outputs that are registered first and then run together.

    Each table is a subdirectory of `output_dir`. A job recreated with the same directories resumes
    from its checkpoints without losing or duplicating rows.

    Windows close by arrival time (`received_at`), and rows may be up to `disorder_ms` out of
    order. Later rows still count toward every open window, and are written to an `out_of_order`
    table if they miss one. With a rate-limited source, no window closes until the whole backlog
    has been read.

    `partitions` is the number of state partitions. It cannot be changed after the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        state_dir: str,
        disorder_ms: int = SECOND_MS,
        partitions: int | None = None,
    ) -> None:
        self.spark = spark
        self.output_dir = output_dir
        self.state_dir = state_dir
        self.watermarks = Watermarks(spark, f"{state_dir}/signals", disorder_ms)
        self._partitions = partitions or tuning.get_default_state_partitions(spark)
        self._outputs: dict[str, _Output] = {}
        self._readers: dict[str, Callable[[], DataFrame]] = {}
        self._late_tables: dict[str, AppendTable] = {}
        self._latest_arrivals: dict[str, int] = {}
        self._closing_steps: list[Callable[[], None]] = []

    # Tables

    @property
    def table_names(self) -> list[str]:
        return list(self._readers)

    def read(self, table_name: str) -> DataFrame:
        """Return the current contents of an output table."""
        return self._readers[table_name]()

    def out_of_order(self, output: str) -> DataFrame:
        """Return an output's late rows. Each missed the windows that closed by its `closed_ms`."""
        return self._late_tables[output].read()

    def append_table(
        self,
        name: str,
        schema: str,
        hours: HourlyPartitioning | None = BY_WINDOW,
        compact_every: int | None = COMPACT_EVERY,
    ) -> AppendTable:
        table = AppendTable(
            self.spark, f"{self.output_dir}/{name}", schema, hours, compact_every
        )
        self._readers[name] = table.read
        return table

    def keyed_table(
        self, name: str, schema: str, key: Sequence[str], combine: Sequence[Column] = ()
    ) -> KeyedTable:
        table = KeyedTable(
            self.spark, f"{self.output_dir}/{name}", schema, key, combine=combine
        )
        self._readers[name] = table.read
        return table

    def carry_dir(self, name: str) -> str:
        """Return the directory where a batch handler persists state between micro-batches."""
        return f"{self.state_dir}/carried/{name}"

    # Output registration

    def append(
        self, table_name: str, stream_df: DataFrame, every_ms: int = SECOND_MS
    ) -> None:
        """Append a stream to a table partitioned by arrival time, with exactly-once semantics."""
        target = self.append_table(table_name, stream_df.schema.toDDL(), BY_ARRIVAL)
        self.add(
            table_name, stream_df.writeStream.foreachBatch(target.append), every_ms
        )

    def merge(
        self,
        table_name: str,
        stream_df: DataFrame,
        key: Sequence[str],
        every_ms: int = 30 * SECOND_MS,
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Merge the changed rows of a streaming aggregation into a keyed table after each batch."""
        target = self.keyed_table(
            table_name, stream_df.drop(DELETED_COL).schema.toDDL(), key
        )
        writer = stream_df.writeStream.outputMode("update").foreachBatch(target.merge)
        self.add(table_name, writer, every_ms, settings)

    def on_windows(
        self,
        name: str,
        stream_df: DataFrame,
        first_close_ms: Column,
        windowed_df: DataFrame,
        window_handler: BatchHandler,
        *row_handlers: BatchHandler,
        set_aside: Mapping[str, Column] | None = None,
        every_ms: int = SECOND_MS,
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Call `window_handler` for each micro-batch in which `windowed_df` emits closed windows.

        `windowed_df` is an aggregation of `stream_df`. `first_close_ms` is when a row's earliest
        window closes, or null if it has none. Input rows go through the same query, so a single
        watermark also identifies exactly which rows missed a window. `row_handlers` receive the
        rows of every batch, and `set_aside` maps side output tables to their filter conditions.
        """
        is_closed = col("_closed").isNotNull()
        is_data = ~is_closed & col(SIGNAL_COL).isNull()
        side_routes = self._routes(stream_df, is_data, set_aside or {})
        make_late_handler = self._late_row_keeper(name, stream_df)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            previous_ms, complete_ms = (
                self._watermark(name, batch_id - lag) for lag in (1, 0)
            )
            missed_window = first_close_ms.isNotNull() & ~is_after(
                first_close_ms, previous_ms
            )
            is_late = missed_window | col("received_at").isNull()
            routes = [
                *side_routes,
                (is_data & is_late, make_late_handler(is_late)),
                (is_closed, window_handler),
            ]
            if not (row_handlers or self.watermarks.is_held):
                batch_df = batch_df.where(
                    reduce(or_, (condition for condition, _ in routes))
                )
            with cached(batch_df):
                conditions = is_data, *(condition for condition, _ in routes)
                n_rows, *counts = self._measure(
                    name, batch_df, *map(count_if, conditions)
                )
                active_handlers = [
                    *compress((handler for _, handler in routes), counts),
                    *row_handlers,
                ]
                coalesced_df = coalesce_batch(batch_df, n_rows, n_aggregates=counts[-1])
                closed_df = coalesced_df.where(is_closed).select("_closed.*")
                input_df = coalesced_df.where(is_data).select(stream_df.columns)
                run_handlers(
                    active_handlers,
                    batch_id,
                    input_df,
                    closed_df,
                    previous_ms,
                    complete_ms,
                )

        closed_df = windowed_df.select(struct("*").alias("_closed"))
        union_df = self._arrivals(stream_df).unionByName(
            closed_df, allowMissingColumns=True
        )
        self.add(
            name, union_df.writeStream.foreachBatch(process_batch), every_ms, settings
        )

    def on_batch(
        self,
        name: str,
        stream_df: DataFrame,
        *handlers: BatchHandler,
        set_aside: Mapping[str, Column] | None = None,
        every_ms: int = SECOND_MS,
        settings: Mapping[str, str] | None = None,
    ) -> None:
        """Cache each micro-batch and pass it to handlers that publish the windows it closes.

        Use this for outputs that cannot be expressed as a streaming aggregation. If `stream_df` is
        an aggregation, each batch contains only the updated groups. Rows behind the watermark are
        also written to the `out_of_order` table.
        """
        is_data = col(SIGNAL_COL).isNull()
        arrival_ms = unix_millis("received_at")
        side_routes = self._routes(stream_df, is_data, set_aside or {})
        make_late_handler = self._late_row_keeper(name, stream_df)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            previous_ms = self._watermark(name, batch_id)
            is_late = arrival_ms.isNotNull() & ~is_after(arrival_ms, previous_ms - 1)
            routes = [*side_routes, (is_data & is_late, make_late_handler(is_late))]
            with cached(batch_df):
                conditions = is_data, *(condition for condition, _ in routes)
                agg_exprs = self.watermarks.after(), *map(count_if, conditions)
                next_ms, n_rows, *counts = self._measure(name, batch_df, *agg_exprs)
                active_handlers = [
                    *compress((handler for _, handler in routes), counts),
                    *handlers,
                ]
                input_df = (
                    coalesce_batch(batch_df, n_rows)
                    .where(is_data)
                    .select(stream_df.columns)
                )
                complete_ms = max(previous_ms, next_ms or 0)
                run_handlers(
                    active_handlers, batch_id, input_df, None, previous_ms, complete_ms
                )

        writer = (
            self._arrivals(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        self.add(name, writer, every_ms, settings)

    def relay(
        self,
        name: str,
        stream_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        schema: str,
        every_ms: int = SECOND_MS,
    ) -> tuple[DataFrame, BatchHandler]:
        """Apply a batch transform to each micro-batch and write the results to a staging table.

        Return a stream over that table and a row handler that cleans up consumed files. Register
        the handler on the output that reads the stream, which must be its only consumer.
        """
        staging_dir, staging_schema = (
            f"{self.state_dir}/relayed/{name}",
            f"{schema}, relayed_in bigint",
        )
        table = AppendTable(self.spark, staging_dir, staging_schema, compact_every=None)
        last_consumed_id = -1

        def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
            with storage.brief_scratch(self.spark):
                table.append(
                    transform(batch_df).withColumn("relayed_in", lit(batch_id)),
                    batch_id,
                )

        def clean_up_consumed(batch: MicroBatch) -> None:
            nonlocal last_consumed_id
            table.forget(last_consumed_id - 1)
            last_consumed_id = (
                batch.rows.agg(F.max("relayed_in")).first()[0] or last_consumed_id
            )

        storage.make_folder(self.spark, staging_dir)
        self.add(
            name,
            stream_df.writeStream.foreachBatch(stage_batch),
            every_ms,
            feeds_from=stream_df,
        )
        return (
            read_landing_stream(self.spark, staging_dir, staging_schema),
            clean_up_consumed,
        )

    def add(
        self,
        name: str,
        writer: DataStreamWriter,
        every_ms: int = SECOND_MS,
        settings: Mapping[str, str] | None = None,
        feeds_from: DataFrame | None = None,
    ) -> None:
        """Register a streaming output. The job sets its checkpoint location and trigger.

        If other outputs read what this one writes, pass its input stream as `feeds_from`.
        """
        if name in self._outputs:
            raise ValueError(f"the job already has an output named {name}")
        if feeds_from is not None:
            self.watermarks.is_held |= is_rate_limited(feeds_from)
        writer = writer.option("checkpointLocation", self._checkpoint(name))
        self._outputs[name] = _Output(
            writer, every_ms, settings or {}, feeds_from is not None
        )

    def when_finished(self, callback: Callable[[], None]) -> None:
        self._closing_steps.append(callback)

    def _arrivals(self, stream_df: DataFrame) -> DataFrame:
        self.watermarks.is_held |= is_rate_limited(stream_df)
        return self.watermarks.arrivals(stream_df)

    def _checkpoint(self, name: str) -> str:
        return f"{self.state_dir}/checkpoints/{name}"

    def _watermark(self, name: str, batch_id: int) -> int:
        return read_batch_watermark(self.spark, self._checkpoint(name), batch_id)

    def _measure(self, name: str, batch_df: DataFrame, *agg_exprs: Column) -> list:
        """Aggregate a batch, materializing its cache, and record its latest arrival time."""
        latest_ms, *values = batch_df.agg(
            unix_millis(F.max("received_at")), *agg_exprs
        ).first()
        if latest_ms is not None:
            self._latest_arrivals[name] = max(
                latest_ms, self._latest_arrivals.get(name, 0)
            )
        return values

    def _routes(
        self, stream_df: DataFrame, is_data: Column, conditions: Mapping[str, Column]
    ) -> list[tuple[Column, BatchHandler]]:
        """Build a (filter condition, append handler) pair for each side output table."""

        def make_append_handler(name: str) -> BatchHandler:
            table = self.append_table(name, stream_df.schema.toDDL(), BY_ARRIVAL)
            return lambda batch: table.append(
                batch.rows.where(conditions[name]), batch.id
            )

        return [
            (is_data & condition, make_append_handler(name))
            for name, condition in conditions.items()
        ]

    def _late_row_keeper(
        self, name: str, stream_df: DataFrame
    ) -> Callable[[Column], BatchHandler]:
        """Return a factory that takes a lateness condition and builds a late-row write handler."""
        path = f"{self.output_dir}/out_of_order/{name}"
        schema = stream_df.schema.toDDL()
        table = AppendTable(self.spark, path, f"{schema}, closed_ms bigint", BY_ARRIVAL)
        self._late_tables[name] = table

        def write_late_rows(is_late: Column, batch: MicroBatch) -> None:
            late_df = batch.rows.where(is_late).withColumn(
                "closed_ms", lit(batch.previous_ms)
            )
            logger.warning(
                "%s: %d rows came too far out of arrival order", name, late_df.count()
            )
            table.append(late_df, batch.id)

        return lambda is_late: partial(write_late_rows, is_late)

    # Execution

    @contextmanager
    def running(self) -> Iterator[dict[str, StreamingQuery]]:
        """Run each output at its trigger interval for the duration of the context.

        Windows stay open if a source is rate-limited.
        """
        self._require_open()
        with self._started(
            self._outputs, _processing_time_trigger, defer_closing=False
        ) as queries:
            yield queries

    @contextmanager
    def running_unpaced(self) -> Iterator[Callable[[], None]]:
        """Run with no trigger delay and yield a function that waits for the backlog to drain.

        Aggregations emit the windows closed by one micro-batch in the following one.
        """
        self._require_open()
        with self._started(
            self._outputs, lambda _: _processing_time_trigger(0), defer_closing=True
        ) as queries:

            def process_all_available() -> None:
                # Wait twice: a file listing begun before the last file landed can end the first wait.
                for name in 2 * [*self._stage(feeding=True)] + 2 * [
                    *self._stage(feeding=False)
                ]:
                    queries[name].processAllAvailable()

            yield process_all_available
            process_all_available()

    def run_forever(self) -> None:
        """Run until a query fails or is stopped. If rate-limited, call `catch_up` in a loop."""
        while self.watermarks.is_held:
            self.catch_up()
            time.sleep(
                min(output.every_ms for output in self._outputs.values()) / SECOND_MS
            )
        with self.running() as queries:
            while not any(query.awaitTermination(5) for query in queries.values()):
                pass

    def catch_up(self, *, defer_closing: bool = False) -> None:
        """Process all available input, then stop.

        With `defer_closing`, aggregations emit newly closed windows in the next run, which saves
        a micro-batch.
        """
        self._require_open()
        self._drain(self._stage(feeding=True))
        self._drain(self._stage(feeding=False), defer_closing)
        if self.watermarks.is_held and self._latest_arrivals:
            self.watermarks.advance(min(self._latest_arrivals.values()))
            self._drain(self._stage(feeding=False), defer_closing)
            self._latest_arrivals.clear()

    def finish(self) -> None:
        """Signal the end of input and flush all open windows.

        The job accepts no further input afterwards.
        """
        self._drain(self._stage(feeding=True))
        if self.watermarks.is_held:
            self._drain(self._stage(feeding=False), defer_closing=True)
        self.watermarks.end()
        self._drain(self._stage(feeding=False))
        for callback in self._closing_steps:
            callback()

    def _require_open(self) -> None:
        if self.watermarks.has_ended():
            raise RuntimeError(
                f"the job in {self.state_dir} is finished and takes no more input"
            )

    def _stage(self, feeding: bool) -> dict[str, _Output]:
        return {
            name: output
            for name, output in self._outputs.items()
            if output.feeds_others == feeding
        }

    def _drain(
        self, outputs: Mapping[str, _Output], defer_closing: bool = False
    ) -> None:
        with self._started(
            outputs, lambda _: {"availableNow": True}, defer_closing
        ) as queries:
            for query in queries.values():
                query.awaitTermination()

    @contextmanager
    def _started(
        self,
        outputs: Mapping[str, _Output],
        make_trigger: Callable[[int], dict],
        defer_closing: bool,
    ) -> Iterator[dict[str, StreamingQuery]]:
        shared_conf = tuning.base_query_conf(self.spark, self._partitions)
        shared_conf |= tuning.checkpoint_file_conf(self.spark, self.state_dir)
        shared_conf |= tuning.batches_without_data(not defer_closing)
        queries: dict[str, StreamingQuery] = {}
        try:
            for name, output in outputs.items():
                with _query_start_lock, scoped_settings(
                    self.spark, {**shared_conf, **output.settings}
                ):
                    queries[name] = output.writer.trigger(
                        **make_trigger(output.every_ms)
                    ).start()
            yield queries
        finally:
            for query in queries.values():
                query.stop()


def _processing_time_trigger(millis: int) -> dict[str, str]:
    return {"processingTime": f"{millis} milliseconds"}
