"""Replay an archived table through a live job to backfill its outputs or test a change."""

import math
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    percentile_approx,
    spark_partition_id,
    unix_micros,
)
from pyspark.sql.types import TimestampType

from feedlens import storage
from feedlens.session import task_count
from feedlens.sources.landing import read_landing_stream
from feedlens.streaming.job import LiveJob

MIN_SLICES = 3
# Controls the micro-batch size for large archives, and therefore the memory a replay needs.
ROWS_PER_CORE_AND_SLICE = 1_000_000
_MIN_ROWS_PER_FILE = 10_000
# Without a shuffle, each task writes one file per slice. Above this limit the files get too small.
_MAX_UNSHUFFLED_SLICES = 8

JobDefinition = Callable[[DataFrame, LiveJob], None]


def _with_slice_numbers(
    df: DataFrame, order: str, n_slices: int, cuts: Sequence[int]
) -> DataFrame:
    """Add a `slice` column by bucketing `order` at `cuts`, or at approximate quantiles if empty."""
    is_timestamp = isinstance(df.schema[order].dataType, TimestampType)
    sort_key = (unix_micros(order) if is_timestamp else col(order)).cast("double")
    probabilities = [i / n_slices for i in range(n_slices)]
    quantiles = percentile_approx(sort_key, probabilities, 100 * n_slices)
    cuts = cuts or df.select(quantiles).first()[0] or [0.0]
    splits = [-math.inf, *sorted(set(cuts)), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="_position", outputCol="slice")
    bucketed_df = bucketizer.transform(df.withColumn("_position", sort_key))
    return bucketed_df.select(*df.columns, col("slice").cast("int"))


def _write_slices(
    df: DataFrame, order: str, n_slices: int, cuts: Sequence[int], output_dir: str
) -> None:
    """Write `df` partitioned by `slice`, giving large slices enough files to use every core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    rows_per_core = df.count() / n_cores
    n_slices = n_slices or max(
        MIN_SLICES, math.ceil(rows_per_core / ROWS_PER_CORE_AND_SLICE)
    )
    sliced_df = _with_slice_numbers(df, order, n_slices, cuts)
    if n_slices > _MAX_UNSHUFFLED_SLICES:
        salted_df = sliced_df.withColumn("_file", spark_partition_id() % n_cores)
        sliced_df = salted_df.repartition(
            task_count(df.sparkSession), "slice", "_file"
        ).drop("_file")
    # Allow 25% headroom so that a slightly oversized task does not write a tiny second file.
    rows_per_file = max(_MIN_ROWS_PER_FILE, math.ceil(1.25 * rows_per_core / n_slices))
    sliced_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        output_dir, partitionBy="slice"
    )


class ArchiveReplaySource:
    """A file source that range-partitions a table on `order` and lands one slice at a time."""

    def __init__(
        self,
        df: DataFrame,
        order: str = "received_at",
        n_slices: int = 0,
        cuts: Sequence[int] = (),
    ) -> None:
        self._spark = df.sparkSession
        self._folder = f"{storage.create_scratch_dir(self._spark, 'replay')}/feed"
        self._waiting_dir, self._landed_dir = (
            f"{self._folder}/waiting",
            f"{self._folder}/landed",
        )
        self._owned = storage.OwnedDirectoryRegistry(self._spark)
        self._owned.create(self._folder)
        storage.make_folder(self._spark, self._landed_dir)
        _write_slices(df, order, n_slices, cuts, self._waiting_dir)
        self._waiting = storage.list_partition_values(
            self._spark, self._waiting_dir, "slice"
        )
        self.lands_atomically = storage.moves_atomically(self._spark, self._landed_dir)
        self.stream = read_landing_stream(self._spark, self._landed_dir, df.schema)

    @property
    def n_waiting(self) -> int:
        return len(self._waiting)

    def land_next(self) -> None:
        """Move the next slice, if any, into the stream's landing directory."""
        if self._waiting:
            slice_id = self._waiting.pop(0)
            target_dir = f"{self._landed_dir}/{slice_id}"
            storage.move(
                self._spark, f"{self._waiting_dir}/slice={slice_id}", target_dir
            )

    def landed(self) -> DataFrame:
        """Return the rows that have landed so far as a batch DataFrame."""
        reader = self._spark.read.schema(self.stream.schema)
        return reader.parquet(self._landed_dir, recursiveFileLookup=True)

    def close(self) -> None:
        """Delete the temporary slice files."""
        self._owned.discard(self._folder)


def create_scratch_job(df: DataFrame) -> LiveJob:
    """Create a job in the DataFrame's session, with outputs and state in shared scratch space."""
    scratch_dir = storage.create_scratch_dir(df.sparkSession, "job")
    return LiveJob(df.sparkSession, f"{scratch_dir}/output", f"{scratch_dir}/state")


def replay(
    df: DataFrame,
    define_outputs: JobDefinition,
    job: LiveJob | None = None,
    *,
    order: str = "received_at",
    n_slices: int = 0,
    cuts: Sequence[int] = (),
) -> LiveJob:
    """Stream `df` in order to the outputs from `define_outputs` and return the finished job.

    The job must never read a partial slice. If slices land atomically, it keeps running with its
    state loaded until the final slice. Otherwise it stops for each slice and resumes from its
    checkpoints. If results depend on batch boundaries, pass explicit `cuts` as values of `order`.
    """
    job = job or create_scratch_job(df)
    source = ArchiveReplaySource(df, order, n_slices, cuts)
    define_outputs(source.stream, job)
    restart_per_slice = nullcontext(partial(job.catch_up, defer_closing=True))
    source.land_next()
    if source.n_waiting:
        with (
            job.running_unpaced() if source.lands_atomically else restart_per_slice
        ) as catch_up:
            catch_up()
            while source.n_waiting > 1:
                source.land_next()
                catch_up()
        source.land_next()
    job.finish()
    source.close()
    return job
