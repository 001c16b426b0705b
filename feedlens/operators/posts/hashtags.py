"""Hashtag analysis over a full archive: positions, counts, spelling variants and co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    posexplode,
    sequence,
    sort_array,
)

from feedlens.frames import materialize, estimate_num_partitions
from feedlens.functions.columns import weighted_mode
from feedlens.functions.text import (
    HASHTAG_MARK,
    normalize_tag,
    is_hashtag,
    extract_tag,
    tags,
)
from feedlens.operators.ordering import number_rows
from feedlens.operators.posts.vocabulary import explode_post_words
from feedlens.operators.skew import skew_aware_left_join

# Longer tag lists are paired in chunks of this many `tag_a` values to spread the work across tasks.
_TAGS_PER_CHUNK = 64


def explode_tags(posts: DataFrame, *keep_cols: str, text: str = "text") -> DataFrame:
    """Return one row per hashtag occurrence, with `keep_cols` and `tag`."""
    return posts.select(*keep_cols, explode(tags(text)).alias("tag"))


def hashtag_index(posts: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per hashtag occurrence, with `keep_cols`, `word_no`, `hashtag` and `tag`."""
    candidates = posts.where(col("text").contains(HASHTAG_MARK))
    return (
        explode_post_words(candidates, *keep_cols)
        .where(is_hashtag("word"))
        .select(
            *keep_cols,
            "word_no",
            col("word").alias("hashtag"),
            extract_tag("word").alias("tag")
        )
    )


def hashtag_totals(posts: DataFrame) -> DataFrame:
    """Rank tags by frequency, with distinct post and author counts and first and last timestamps."""
    totals = (
        explode_tags(posts, "post_id", "user_id", "ts")
        .groupBy("tag")
        .agg(
            count("*").alias("n_occurrences"),
            count_distinct("post_id").alias("n_posts"),
            count_distinct("user_id").alias("n_users"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    return number_rows(totals, [desc("n_occurrences"), "tag"], "tag_rank")


def spelling_variants(posts: DataFrame) -> DataFrame:
    """Group tags ignoring case and trailing punctuation, and report their most common spelling."""
    spellings = explode_tags(posts).groupBy("tag").count()
    return spellings.groupBy(normalize_tag("tag").alias("base_tag")).agg(
        F.sum("count").alias("n_occurrences"),
        count("*").alias("n_spellings"),
        weighted_mode("tag", "count").alias("top_spelling"),
        F.max("count").alias("top_spelling_count"),
    )


def _count_tag_pairs(tag_sets: DataFrame) -> DataFrame:
    """Count co-occurring pairs in sorted tag sets as `n_both`, weighting each set by `n_rows`."""
    size, start = F.size("tags"), col("start")
    small_sets = tag_sets.where(size.between(2, _TAGS_PER_CHUNK)).withColumn(
        "start", lit(1)
    )
    chunked_sets = (
        tag_sets.where(size > _TAGS_PER_CHUNK)
        .withColumn("start", explode(sequence(lit(1), size, lit(_TAGS_PER_CHUNK))))
        .repartition(estimate_num_partitions(tag_sets), "start", "tags")
    )
    left_tags = posexplode(F.slice("tags", start, _TAGS_PER_CHUNK)).alias(
        "offset", "tag_a"
    )
    right_tags = explode(F.slice("tags", start + col("offset") + 1, size)).alias(
        "tag_b"
    )
    return (
        small_sets.unionByName(chunked_sets)
        .select("*", left_tags)
        .select("tag_a", right_tags, "n_rows")
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("n_rows").alias("n_both"))
    )


def tag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Return co-occurring tag pairs with joint and per-tag row counts and Jaccard similarity.

    Avoids a self-join on posts. Identical tag sets are aggregated first, so duplicate posts add no
    cost to pair generation.
    """
    tag_set = sort_array(array_distinct(tags("text"))).alias("tags")
    tagged = posts.where(col("text").contains(HASHTAG_MARK))
    tag_sets = materialize(
        tagged.groupBy(tag_set).agg(count("*").alias("n_rows")), "tag-sets"
    )
    exploded = tag_sets.select(explode("tags").alias("tag"), "n_rows")
    rows_per_tag = materialize(
        exploded.groupBy("tag").agg(F.sum("n_rows").alias("n")), "tag-rows"
    )
    pairs = _count_tag_pairs(tag_sets)
    pairs = skew_aware_left_join(pairs, rows_per_tag.toDF("tag_a", "n_a"), "tag_a")
    pairs = skew_aware_left_join(pairs, rows_per_tag.toDF("tag_b", "n_b"), "tag_b")
    jaccard = col("n_both") / (col("n_a") + col("n_b") - col("n_both"))
    return pairs.select(
        "tag_a", "tag_b", "n_both", "n_a", "n_b", jaccard.alias("overlap")
    )
