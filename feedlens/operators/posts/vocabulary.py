"""Tokenization and word frequencies for posts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    posexplode,
    posexplode_outer,
    sort_array,
    when,
)

from feedlens.frames import materialize
from feedlens.functions.text import words
from feedlens.operators.skew import skew_aware_left_join


def explode_post_words(posts: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode posts into one row per word, with `keep_cols`, a 1-based `word_no` and `word`."""
    exploded = posts.select(
        *keep_cols, posexplode(words("text")).alias("word_no", "word")
    )
    return exploded.withColumn("word_no", col("word_no") + 1)


def word_frequencies(posts: DataFrame) -> DataFrame:
    """Count each word's occurrences and the distinct posts that contain it.

    A plain distinct count would shuffle every word of every post. For posts delivered only once,
    distinct words can be counted map-side, so only redelivered posts include their ID in the
    shuffle key.
    """
    duplicate_id = col("shared_id")
    delivery_counts = posts.groupBy("post_id").count()
    redelivered = materialize(delivery_counts.where(col("count") > 1), "redelivered")
    is_first_occurrence = ~col("word").eqNullSafe(get("ordered", col("place") - 1))
    return (
        skew_aware_left_join(posts.select("post_id", "text"), redelivered, "post_id")
        .withColumn("shared_id", when(col("count") > 1, col("post_id")))
        .select(duplicate_id, sort_array(words("text")).alias("ordered"))
        .select("*", posexplode_outer("ordered").alias("place", "word"))
        .where(col("word").isNotNull())
        .groupBy("word", duplicate_id)
        .agg(
            count("*").alias("n_occurrences"),
            count_if(is_first_occurrence).alias("n_rows"),
        )
        .groupBy("word")
        .agg(
            F.sum("n_occurrences").alias("n_occurrences"),
            F.sum(when(duplicate_id.isNull(), col("n_rows")).otherwise(1)).alias(
                "n_posts"
            ),
        )
    )
