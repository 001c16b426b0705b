"""Helpers for running this package's vectorized code in Spark tasks via Arrow."""

import io
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import feedlens
from feedlens import storage
from feedlens.functions.columns import ColumnOrName
from feedlens.llm.common.ragged import iter_chunks
from feedlens.llm.common.rows import sanitize_text, with_struct_fields
from feedlens.llm.common.texts import iter_slices

# Keep slices small: vectorized code needs dozens of bytes of memory per byte of input text.
SLICE_BYTES = 2 * 2**20
_ROWS_PER_CHUNK = 512

Columns = Sequence[pa.Array | np.ndarray | Sequence]

_contexts_with_library: WeakSet = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless it was loaded from an archive."""
    context = spark.sparkContext
    package_dir = Path(feedlens.__file__).parent
    if context in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{storage.create_app_scratch_dir(spark, 'code')}/feedlens-{uuid.uuid4().hex}.zip"
    storage.write_bytes(spark, path, buffer.getvalue())
    context.addPyFile(path)
    _contexts_with_library.add(context)


def _make_batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    """Ship the library and return a function that builds a `schema` record batch from columns."""
    ship_library(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            pa.array(column, dtype)
            for column, dtype in zip(columns, arrow_schema.types, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return build_batch


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's iterator of Arrow record batches."""
    build_batch = _make_batch_builder(df.sparkSession, schema)
    return df.mapInArrow(lambda batches: map(build_batch, func(batches)), schema)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for chunk in iter_chunks(batch, _ROWS_PER_CHUNK):
            yield from zip(
                *(column.to_pylist() for column in chunk.columns), strict=True
            )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to each partition's iterator of rows, streaming both input and output."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, buffered_bytes = [], 0
        for row in func(_iter_rows(batches)):
            buffer.append(row)
            buffered_bytes += sum(map(sys.getsizeof, row))
            if buffered_bytes >= SLICE_BYTES:
                yield list(zip(*buffer, strict=True))
                buffer, buffered_bytes = [], 0
        if buffer:
            yield list(zip(*buffer, strict=True))

    return map_batches(df, process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    n_partitions: int,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group as one record batch. The caller must bound the group size."""
    build_batch = _make_batch_builder(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(build_batch(func(pa.concat_batches(group.to_batches()))))

    return (
        df.repartition(n_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(process_group, schema)
    )


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Add or replace the columns in `schema`, which `func` yields in chunks for each input batch.

    Only `input_col` is serialized to the Python workers.
    """
    build_batch = _make_batch_builder(df.sparkSession, schema)

    @arrow_udf(schema)
    def compute_struct(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            build_batch(chunk).to_struct_array()
            for batch in batches
            for chunk in func(batch)
        )

    return with_struct_fields(df, compute_struct(input_col))


def with_text_columns(
    df: DataFrame,
    text_col: ColumnOrName,
    func: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace columns by applying `func` to whole texts, about `slice_bytes` at a time."""

    def process_batch(texts: pa.Array) -> Iterator[Columns]:
        return (func(texts[row_slice]) for row_slice in iter_slices(texts, slice_bytes))

    return with_computed_columns(df, sanitize_text(text_col), process_batch, schema)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds up to about `slice_bytes` in its `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"], slice_bytes)
    )
