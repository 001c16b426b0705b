"""Feature hashing for text: raw word counts in a fixed number of buckets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    get,
    lit,
    pmod,
    posexplode_outer,
    sort_array,
    transform,
    when,
)

from feedlens.functions.columns import ColumnOrName
from feedlens.functions.text import words

N_BUCKETS = 100_000
# Stored with every model, so that weights are never applied to incompatible features.
FEATURE_RECIPE = (
    "words cut at U+0020, case kept, raw counts, bucket pmod(hash(word), n_buckets)"
)


def hash_bucket(word: ColumnOrName, n_buckets: int = N_BUCKETS) -> Column:
    """Return a word's hash bucket, which is independent of the rest of the data."""
    return pmod(F.hash(word), lit(n_buckets))


def word_buckets(text: ColumnOrName, n_buckets: int = N_BUCKETS) -> Column:
    """Return the hash bucket of each word in `text`, including duplicates."""
    return transform(words(text), lambda word: hash_bucket(word, n_buckets))


def with_value_counts(
    df: DataFrame, values: Column, distinct_col: str, counts_col: str
) -> DataFrame:
    """Add arrays of the sorted distinct values (`distinct_col`) and their counts (`counts_col`).

    Run-length encodes the sorted array to avoid an explode and a shuffle.
    """
    sorted_values = col("_ordered")
    ends = col("_run_ends")
    run_ends = transform(
        sorted_values, lambda v, i: when(~v.eqNullSafe(get(sorted_values, i + 1)), i)
    )
    run_lengths = transform(
        ends, lambda end, i: end - coalesce(get(ends, i - 1), lit(-1))
    )
    return (
        df.withColumn("_ordered", sort_array(values))
        .withColumn("_run_ends", array_compact(run_ends))
        .select(
            *df.columns,
            array_distinct(sorted_values).alias(distinct_col),
            run_lengths.alias(counts_col),
        )
    )


def with_features(df: DataFrame, text: str) -> DataFrame:
    """Add a sparse feature vector for `text`: sorted non-empty `buckets` and their `counts`."""
    return with_value_counts(df, word_buckets(text), "buckets", "counts")


def explain_features(examples: DataFrame, text: str, *keep_cols: str) -> DataFrame:
    """Return one row per example and distinct word, showing how it maps to the feature vector.

    The columns are `keep_cols`, `word`, `n_occurrences`, `bucket` and `bucket_count`, which exceeds
    `n_occurrences` when there is a hash collision.
    """
    bucket_position = array_position("buckets", col("bucket")).cast("int") - 1
    # posexplode_outer stops Catalyst from inferring a size filter that would recompute the counts.
    return (
        with_value_counts(examples, words(text), "_words", "_repeats")
        .select("*", posexplode_outer("_words").alias("_place", "word"))
        .where(col("word").isNotNull())
        .withColumn("bucket", hash_bucket("word"))
        .select(
            *keep_cols,
            "word",
            get("_repeats", "_place").alias("n_occurrences"),
            "bucket",
            get("counts", bucket_position).alias("bucket_count"),
        )
    )
