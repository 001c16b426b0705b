"""Ranking and running totals that avoid shuffling a whole table or group into one partition."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from feedlens.frames import materialize
from feedlens.functions.columns import ColumnOrName, nested_literal

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROW_NUMBER_MASK = (1 << 33) - 1


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit in each task before the shuffle (for limits up to
    `spark.sql.optimizer.windowGroupLimitThreshold`), so even a large group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= limit)


def _partition_offsets(
    partitioned: DataFrame, values: Sequence[ColumnOrName]
) -> list[Column]:
    """Return the sum of each value over all partitions preceding the row's `_range`.

    Collects only one row per shuffle partition, regardless of input size.
    """
    sums = partitioned.groupBy("_range").agg(array(*(F.sum(value) for value in values)))
    sums_by_partition = dict(sums.collect())
    zeros = [0] * len(values)
    ordered_sums = [
        sums_by_partition.get(i, zeros)
        for i in range(max(sums_by_partition, default=0))
    ]
    offsets = (
        list(accumulate((totals[index] for totals in ordered_sums), initial=0))
        for index in range(len(values))
    )
    return [
        nested_literal(offset, "array<bigint>")[col("_range")] for offset in offsets
    ]


def number_sorted_rows(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add consecutive row numbers, starting at 1, to a DataFrame that has just been sorted.

    The sort leaves the data range-partitioned, and those partitions are materialized. Each row
    number is the row's position within its partition plus the sizes of all preceding partitions.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_row": monotonically_increasing_id().bitwiseAND(_ROW_NUMBER_MASK),
    }
    partitioned = materialize(sorted_df.withColumns(position_cols), "ranges")
    [offset] = _partition_offsets(partitioned, [lit(1)])
    return partitioned.withColumn(output_col, offset + col("_row") + 1).drop(
        *position_cols
    )


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Add consecutive row numbers, starting at 1. `order_by` must not produce ties."""
    return number_sorted_rows(df.orderBy(*order_by), output_col)


def with_running_totals(
    df: DataFrame, order_by: Sequence[ColumnOrName], totals: Mapping[str, str]
) -> DataFrame:
    """Add an inclusive running total of counts for each `name: column` entry in `totals`.

    `order_by` must not produce ties. Each range partition is summed independently, then offset by
    the totals of the preceding partitions.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = _partition_offsets(partitioned, list(totals.values()))
    running_totals = {
        name: offset + F.sum(column).over(window)
        for (name, column), offset in zip(totals.items(), offsets, strict=True)
    }
    return partitioned.withColumns(running_totals).drop("_range")
