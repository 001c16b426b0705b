"""Joins that keep partitions balanced when the join key is skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from feedlens.frames import is_within_size_limit, estimate_num_partitions

MAX_BROADCAST_BYTES = 32 * 2**20
_MAX_SALTS = 2_000


def can_broadcast(df: DataFrame) -> bool:
    """Measure `df` and return whether it is small enough to broadcast."""
    return is_within_size_limit(df, MAX_BROADCAST_BYTES)


def _is_hot_key(key_counts: DataFrame, key: str, n_keys: int) -> Column:
    """Flag the `n_keys` most frequent keys. Any other key has under 1 / `n_keys` of the rows."""
    hot_keys = key_counts.toDF("hash", "count").orderBy(desc("count")).take(n_keys)
    return xxhash64(key).isin([key_hash for key_hash, _ in hot_keys])


def skew_aware_left_join(
    df: DataFrame, lookup: DataFrame, key: str, row_counts: str | None = None
) -> DataFrame:
    """Left-join `df` with a `lookup` table of any size that has one row per join key.

    `lookup` is measured first, so it should be cheap to read twice. If small, it is broadcast.
    Otherwise hot keys are salted, and their lookup rows are replicated for each salt value.
    The salt is derived from the input partition ID. This spreads even exact duplicates and, unlike
    a random salt, is deterministic across task retries. If `lookup` has a column with each key's
    row count in `df`, pass its name as `row_counts` to avoid recomputing the counts.
    """
    if can_broadcast(lookup):
        return df.join(broadcast(lookup), key, "left")
    n_salts = min(estimate_num_partitions(df), _MAX_SALTS)
    key_hash = xxhash64(key)
    key_counts = (
        lookup.select(key_hash, row_counts)
        if row_counts
        else df.groupBy(key_hash).count()
    )
    salts_per_key = when(_is_hot_key(key_counts, key, n_salts), n_salts).otherwise(1)
    salted = df.withColumn("_salt", spark_partition_id() % salts_per_key)
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted.join(replicated, [key, "_salt"], "left").drop("_salt")
