"""Aggregations over tumbling and sliding time windows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence

from feedlens.frames import estimate_num_partitions
from feedlens.functions.periods import SlidingWindows, period_start

# Each time bucket (`_stretch`) spans N window lengths, so about 1 in N panes goes to two buckets.
WINDOWS_PER_STRETCH = 100


def _sum_exprs(values: Mapping[str, Column]) -> list[Column]:
    return [F.sum(value).alias(name) for name, value in values.items()]


def _merge_sum_exprs(names: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def pane_sums(
    df: DataFrame,
    time_col: str,
    windows: SlidingWindows,
    keys: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Sum `values` per `pane_end_ms` and keys. Rows with a null timestamp are dropped."""
    valid_rows = df.where(col(time_col).isNotNull())
    return valid_rows.groupBy(
        windows.pane_end(time_col).alias("pane_end_ms"), *keys
    ).agg(*_sum_exprs(values))


def aggregate_panes(
    panes: DataFrame,
    windows: SlidingWindows,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    first_end_col: str = "pane_end_ms",
) -> DataFrame:
    """Aggregate per `window_end_ms` and keys. A pane counts in its windows from `first_end_col` on.

    Panes are repartitioned before being exploded into windows, so the copies are not shuffled.
    Partitioning by key and time bucket also distributes keys with a long history.
    """
    bucket_ms = WINDOWS_PER_STRETCH * windows.length_ms
    offset_ms = windows.offset_ms
    first_end = col(first_end_col)
    last_end = col("pane_end_ms") + windows.overlap_ms
    bounds = (
        period_start(end - offset_ms, bucket_ms) + offset_ms
        for end in (first_end, last_end)
    )
    bucket_start = col("_stretch")
    last_end_in_bucket = least(last_end, bucket_start + (bucket_ms - windows.slide_ms))
    window_ends = sequence(
        greatest(first_end, bucket_start), last_end_in_bucket, lit(windows.slide_ms)
    )
    return (
        panes.withColumn("_stretch", explode(sequence(*bounds, lit(bucket_ms))))
        .repartition(estimate_num_partitions(panes), "_stretch", *keys)
        .withColumn("window_end_ms", explode(window_ends))
        .groupBy("_stretch", "window_end_ms", *keys)
        .agg(*agg_exprs)
        .drop("_stretch")
    )


def panes_to_windows(
    panes: DataFrame, windows: SlidingWindows, keys: Sequence[str]
) -> DataFrame:
    """Roll up pane sums into sums per `window_end_ms` and keys."""
    if not windows.overlap_ms:
        return panes.withColumnRenamed("pane_end_ms", "window_end_ms")
    value_cols = [name for name in panes.columns if name not in ("pane_end_ms", *keys)]
    if keys:
        return aggregate_panes(panes, windows, keys, _merge_sum_exprs(value_cols))
    exploded = panes.withColumn(
        "window_end_ms", explode(windows.ends_covering("pane_end_ms"))
    )
    return exploded.groupBy("window_end_ms", *keys).agg(*_merge_sum_exprs(value_cols))


def window_sums(
    df: DataFrame,
    time_col: str,
    windows: SlidingWindows,
    keys: Sequence[str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Sum `values` per `window_end_ms` and keys. Empty windows are omitted."""
    return panes_to_windows(
        pane_sums(df, time_col, windows, keys, values), windows, keys
    )


def explode_windows(df: DataFrame, time_col: str, windows: SlidingWindows) -> DataFrame:
    """Explode each row into one row per window containing its timestamp, adding `window_end_ms`."""
    window_ends = windows.ends_covering(windows.pane_end(time_col))
    return df.withColumn("window_end_ms", explode(window_ends))
