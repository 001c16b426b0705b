"""Posting volume and hashtag usage per author.

A single account may produce a large share of the feed. To limit skew, every metric is
pre-aggregated by author and text or tag, which spreads that account over many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from feedlens.functions.columns import weighted_mode
from feedlens.operators.posts.hashtags import explode_tags
from feedlens.operators.posts.lengths import (
    length_means,
    length_totals,
    filter_has_text,
)


def posting_profiles(posts: DataFrame) -> DataFrame:
    """Compute each author's post, distinct text and tag counts, mean lengths and top tag."""
    valid_posts = filter_has_text(posts.where(col("user_id").isNotNull()))
    frequency = col("count")
    text_stats = (
        valid_posts.groupBy("user_id", "text")
        .count()
        .groupBy("user_id")
        .agg(
            count("*").alias("n_distinct_texts"),
            *(
                F.sum(expr * frequency).alias(name)
                for name, expr in length_totals().items()
            ),
        )
    )
    tag_stats = (
        explode_tags(valid_posts, "user_id")
        .groupBy("user_id", "tag")
        .count()
        .groupBy("user_id")
        .agg(
            F.sum(frequency).alias("n_tags"),
            weighted_mode("tag", frequency).alias("top_tag"),
        )
    )
    return text_stats.join(tag_stats, "user_id", "left").select(
        "user_id",
        "n_posts",
        "n_distinct_texts",
        *length_means(),
        coalesce("n_tags", lit(0)).alias("n_tags"),
        "top_tag",
    )
