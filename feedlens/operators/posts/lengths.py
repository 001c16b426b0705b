"""Post length statistics: per post, per time window and across the whole archive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, grouping, lit, stack, when

from feedlens.functions.numbers import integer_divide
from feedlens.functions.periods import LAST_FIVE_MINUTES, SlidingWindows
from feedlens.functions.text import char_count, tags, word_count
from feedlens.operators.windows import window_sums

UNDETERMINED_LANGUAGE = "und"


def filter_has_text(posts: DataFrame) -> DataFrame:
    """Return posts with non-null text. Empty strings are kept."""
    return posts.where(col("text").isNotNull())


def with_lengths(posts: DataFrame) -> DataFrame:
    return posts.withColumns(
        {"n_chars": char_count("text"), "n_words": word_count("text")}
    )


def text_stats(posts: DataFrame) -> DataFrame:
    """Return each post with its lengths and tags. Null text yields null lengths and no tags."""
    tag_list = coalesce(tags("text"), array()).alias("tags")
    return with_lengths(posts).select("post_id", "text", "n_chars", "n_words", tag_list)


def length_totals() -> dict[str, Column]:
    """Return the per-post expressions to sum as input to `length_means`."""
    return {
        "n_posts": lit(1),
        "total_chars": char_count("text"),
        "total_words": word_count("text"),
    }


def length_means() -> list[Column]:
    """Compute `avg_chars` and `avg_words` from the summed `length_totals` by integer division."""
    return [
        integer_divide("total_chars", "n_posts").alias("avg_chars"),
        integer_divide("total_words", "n_posts").alias("avg_words"),
    ]


def window_averages(
    posts: DataFrame,
    windows: SlidingWindows,
    time_col: str = "ts",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the post count and mean lengths per window and keys. Expects non-null text."""
    sums = window_sums(posts, time_col, windows, keys, length_totals())
    return sums.select("window_end_ms", *keys, "n_posts", *length_means())


def language_summary(posts: DataFrame) -> DataFrame:
    """Aggregate post counts and lengths per language (scope `lang`) and overall (scope `all`)."""
    totals = length_totals()
    language = coalesce("lang", lit(UNDETERMINED_LANGUAGE)).alias("lang")
    scope = when(grouping("lang") == 1, "all").otherwise("lang").alias("scope")
    return (
        filter_has_text(posts)
        .groupBy(language)
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .rollup("lang")
        .agg(scope, *(F.sum(name).alias(name) for name in totals))
        .select(
            "scope", coalesce("lang", lit("")).alias("lang"), *totals, *length_means()
        )
    )


def length_quantiles(
    posts: DataFrame,
    windows: SlidingWindows = LAST_FIVE_MINUTES,
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute length percentiles and the maximum length per window, in characters and words.

    Lengths are small integers, so a per-pane histogram is as compact as a quantile sketch.
    Histograms also merge losslessly, so the quantiles are exact.
    """
    metrics = stack(
        lit(2), lit("characters"), char_count("text"), lit("words"), word_count("text")
    )
    lengths = filter_has_text(posts).select("ts", metrics.alias("metric", "length"))
    histogram = window_sums(lengths, "ts", windows, ["metric", "length"], {"n": lit(1)})
    window_spec = Window.partitionBy("window_end_ms", "metric")
    cumulative = histogram.withColumns(
        {
            "n_posts": F.sum("n").over(window_spec),
            "n_up_to": F.sum("n").over(window_spec.orderBy("length")),
        }
    )

    def percentile_expr(percentile: int) -> Column:
        reaches_percentile = col("n_up_to") * 100 >= col("n_posts") * percentile
        return F.min(when(reaches_percentile, col("length"))).alias(f"p{percentile}")

    return cumulative.groupBy("window_end_ms", "metric", "n_posts").agg(
        F.max("length").alias("max_length"), *map(percentile_expr, percentiles)
    )
