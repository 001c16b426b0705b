"""Control Spark's watermark, which alone determines when a live job's windows close.

The watermark tracks arrival times. Small signal files, read as an additional stream, advance it
at the end of the input and once a rate-limited backlog has been fully consumed.
"""

import json
import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_millis, unix_millis

from feedlens import storage

# Sentinel timestamp past the year 9999. It closes every real window of a stream that reads it.
END_OF_INPUT_MS = 300_000_000_000_000
SIGNAL_COL = "_signal"


def read_batch_watermark(
    spark: SparkSession, checkpoint_dir: str, batch_id: int
) -> int:
    """Read a batch's watermark from the offset log, which Spark writes before the batch starts."""
    if batch_id < 0:
        return 0
    _, metadata, *_ = storage.read_text(
        spark, f"{checkpoint_dir}/offsets/{batch_id}"
    ).splitlines()
    return json.loads(metadata)["batchWatermarkMs"]


class Watermarks:
    """Manage a live job's watermark.

    While `is_held` is set, only signals advance it. The `disorder_ms` delay applies to signals too.
    """

    def __init__(self, spark: SparkSession, signal_dir: str, disorder_ms: int) -> None:
        if disorder_ms < 1:
            raise ValueError("disorder_ms must be positive")
        self._spark = spark
        self._folder = signal_dir
        self._owned = storage.OwnedDirectoryRegistry(spark)
        self._last_signal = ""
        self.disorder_ms = disorder_ms
        self.is_held = False

    def on(self, df: DataFrame, time_col: str) -> DataFrame:
        """Set `time_col` as the event time for an aggregation that immediately follows.

        Spark closes windows using a query's minimum watermark. `time_col` may therefore be later
        than the arrival time (e.g. a window end), provided that `arrivals` is in the same query.
        """
        # Catalyst pushes a filter below the watermark unless it references the event-time column.
        is_data_row = ~col(time_col).eqNullSafe(col(SIGNAL_COL))
        return (
            self._marked(self._with_signals(df, time_col), time_col)
            .where(is_data_row)
            .drop(SIGNAL_COL)
        )

    def arrivals(self, df: DataFrame) -> DataFrame:
        """Union the input with the signal stream and apply a watermark based on `received_at`."""
        with_clock_df = self._with_signals(df, "received_at").withColumn(
            "_clock", self._clock()
        )
        return self._marked(with_clock_df, "_clock").drop("_clock")

    def after(self) -> Column:
        """Return an aggregate expression for the watermark after a batch of `arrivals`.

        The actual watermark may already be later than this value.
        """
        return unix_millis(F.max(self._clock())) - self.disorder_ms

    def advance(self, timestamp_ms: int) -> None:
        """Signal that all rows up to `timestamp_ms`, and the previous signal, have been read."""
        signal_dir = f"{self._folder}/{timestamp_ms}"
        if signal_dir != self._last_signal:
            self._owned.discard(self._last_signal)
            self._owned.create(signal_dir)
            storage.publish_text(self._spark, f"{signal_dir}/time", str(timestamp_ms))
            self._last_signal = signal_dir

    def end(self) -> None:
        """Signal the end of the input.

        Each call writes a new file because a restarted query runs no batch without new input.
        """
        signal_path = f"{self._folder}/end/{uuid.uuid4().hex}"
        storage.publish_text(self._spark, signal_path, str(END_OF_INPUT_MS))

    def has_ended(self) -> bool:
        return storage.exists(self._spark, f"{self._folder}/end")

    def _clock(self) -> Column:
        return coalesce(
            SIGNAL_COL if self.is_held else "received_at", timestamp_millis(lit(0))
        )

    def _marked(self, df: DataFrame, time_col: str) -> DataFrame:
        return df.withWatermark(time_col, f"{self.disorder_ms} milliseconds")

    def _with_signals(self, df: DataFrame, time_col: str) -> DataFrame:
        signals_df = self._signals.withColumn(time_col, col(SIGNAL_COL))
        return df.unionByName(signals_df, allowMissingColumns=True)

    @cached_property
    def _signals(self) -> DataFrame:
        # Spark drops a source without files from a batch's plan. An empty file keeps this source in
        # the first batch, which determines the state schema, so the signals' null keys are allowed.
        storage.publish_text(self._spark, f"{self._folder}/start", "")
        lines_df = self._spark.readStream.text(self._folder, recursiveFileLookup=True)
        return lines_df.select(
            timestamp_millis(col("value").cast("bigint")).alias(SIGNAL_COL)
        )
