"""Lexicon-based post sentiment, aggregated by tag, region and time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    posexplode,
    size,
    unix_millis,
    when,
)

from feedlens.functions.geometry import Center
from feedlens.functions.periods import (
    HOUR_MS,
    LAST_FIVE_MINUTES,
    SlidingWindows,
    period_start,
)
from feedlens.functions.text import HASHTAG_MARK, tags
from feedlens.operators.classification.lexicon import TOTAL_MARGIN_TYPE, Lexicon
from feedlens.operators.clustering.regions import assign_nearest_center
from feedlens.operators.posts.lengths import filter_has_text
from feedlens.operators.posts.trends import TOP_TAGS, rank_tags
from feedlens.operators.windows import window_sums
from feedlens.sources.geo import filter_located_posts


def top_tag_sentiment(
    posts: DataFrame,
    lexicon: Lexicon,
    windows: SlidingWindows = LAST_FIVE_MINUTES,
    limit: int = TOP_TAGS,
) -> DataFrame:
    """Return the most frequent tags per window, with the sentiment of the posts containing them."""
    tagged = posts.where(col("ts").isNotNull() & col("text").contains(HASHTAG_MARK))
    # Emit each post's tags twice: as is to count occurrences, then deduplicated to count posts.
    exploded_tags = posexplode(concat("tags", array_distinct("tags"))).alias(
        "place", "tag"
    )
    is_occurrence = col("place") < size("tags")
    scored_tags = (
        lexicon.score(tagged.select("ts", "text"), "text")
        .withColumn("tags", tags("text"))
        .select("*", exploded_tags)
    )
    metrics = {
        "n_occurrences": is_occurrence.cast("int"),
        "n_posts": (~is_occurrence).cast("int"),
        "n_positive": when(~is_occurrence, col("prediction")),
        "total_margin": when(~is_occurrence, col("margin")),
    }
    sums = window_sums(scored_tags, "ts", windows, ["tag"], metrics)
    ranked = rank_tags(sums, limit=limit)
    return ranked.withColumn(
        "total_margin", col("total_margin").cast(TOTAL_MARGIN_TYPE)
    )


def hourly_region_sentiment(
    posts: DataFrame, centers: Sequence[Center], lexicon: Lexicon
) -> DataFrame:
    """Return the share of positive posts per UTC hour and region, and each hour's overall share."""
    valid = filter_has_text(filter_located_posts(posts)).where(col("ts").isNotNull())
    scored = lexicon.score(
        assign_nearest_center(valid, centers).select("ts", "center_id", "text"), "text"
    )
    by_hour = Window.partitionBy("hour_start_ms")
    shares = {
        "positive_share": col("n_positive") / col("n_posts"),
        "hour_positive_share": F.sum("n_positive").over(by_hour)
        / F.sum("n_posts").over(by_hour),
    }
    return (
        scored.withColumn("hour_start_ms", period_start(unix_millis("ts"), HOUR_MS))
        .groupBy("hour_start_ms", "center_id")
        .agg(count("*").alias("n_posts"), F.sum("prediction").alias("n_positive"))
        .withColumns(shares)
    )
