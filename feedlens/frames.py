"""Helpers to cache, materialize and size DataFrames, and to create small ones from Python rows."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedlens.session import task_count
from feedlens.storage import brief_scratch, create_scratch_dir

BYTES_PER_TASK = 128 * 2**20
_MAX_TASKS = 2**21
# The size Spark reports for a source with no statistics.
_UNKNOWN_BYTES = 2**63 - 1


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` within the context. Lineage is preserved, so lost blocks are recomputed."""
    if frame.storageLevel != StorageLevel.NONE:
        yield frame
        return
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def store(frame: DataFrame, folder: str, table: str) -> DataFrame:
    """Overwrite the Parquet table `<folder>/<table>` with `frame` and read it back.

    Other contents of `folder` are left unchanged.
    """
    path = f"{folder}/{table}"
    frame.write.mode("overwrite").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write `frame` to shared scratch space so it is computed once and survives executor loss."""
    return store(frame, create_scratch_dir(frame.sparkSession, label), "rows")


def materialize_with_cleanup(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate scratch tables."""
    scratch_dir = create_scratch_dir(spark, label)
    with brief_scratch(spark):
        return store(compute(), scratch_dir, "rows")


def estimate_input_bytes(frame: DataFrame) -> int:
    """Sum the known source sizes of `frame` from plan statistics, without running a job."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_BYTES)


def estimate_num_partitions(
    frame: DataFrame, bytes_per_task: int = BYTES_PER_TASK
) -> int:
    """Estimate a partition count from the input size, with cluster parallelism as the minimum."""
    partitions_by_size = min(
        math.ceil(estimate_input_bytes(frame) / bytes_per_task), _MAX_TASKS
    )
    return max(task_count(frame.sparkSession), partitions_by_size)


def is_within_size_limit(frame: DataFrame, max_bytes: int) -> bool:
    """Return whether the JSON size of `frame`, computed on the cluster, is at most `max_bytes`."""
    size_bytes = frame.select(F.sum(octet_length(to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= max_bytes


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few Python rows via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
