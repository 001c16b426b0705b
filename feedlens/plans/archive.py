"""Queries over the whole post archive."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.frames import materialize
from feedlens.operators.posts import (
    authors,
    deliveries,
    hashtags,
    lengths,
    reach,
    vocabulary,
)
from feedlens.plans import sql
from feedlens.sources.feed import decode_feed
from feedlens.sources.tables import read_table


def post_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post with its character count, word count and tags."""
    return lengths.text_stats(read_table(spark, data_dir, "posts"))


POST_TEXT_STATS_SQL = f"""WITH {sql.POSTS}
    SELECT post_id, text, n_chars, n_words, coalesce(tags, []) AS tags FROM measured"""


def post_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per word of each post, with its position."""
    return vocabulary.explode_post_words(
        read_table(spark, data_dir, "posts"), "post_id"
    )


POST_WORDS_SQL = f"WITH {sql.POSTS} SELECT post_id, word_no, word FROM post_words"


def post_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from tags to posts, authors and word positions."""
    return hashtags.hashtag_index(
        read_table(spark, data_dir, "posts"), "post_id", "user_id"
    )


POST_HASHTAGS_SQL = f"""WITH {sql.POSTS}
    SELECT post_id, user_id, word_no, word AS hashtag, substr(word, 2) AS tag
    FROM post_words WHERE starts_with(word, '#')"""


def post_length_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post counts and mean lengths, per language and overall."""
    return lengths.language_summary(read_table(spark, data_dir, "posts"))


POST_LENGTH_SUMMARY_SQL = f"""WITH {sql.POSTS}
    SELECT scope, lang, count(*) AS n_posts, sum(n_chars)::BIGINT AS total_chars,
        sum(n_words)::BIGINT AS total_words, {sql.MEANS}
    FROM (SELECT 'lang' AS scope, coalesce(lang, 'und') AS lang, n_chars, n_words FROM texts
          UNION ALL SELECT 'all', '', n_chars, n_words FROM texts)
    GROUP BY ALL"""


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word's occurrences and the distinct posts that contain it."""
    return vocabulary.word_frequencies(read_table(spark, data_dir, "posts"))


WORD_FREQUENCIES_SQL = f"""WITH {sql.POSTS}
    SELECT word, count(*) AS n_occurrences, count(DISTINCT post_id) AS n_posts
    FROM post_words GROUP BY word"""


def hashtag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tags by frequency, with post and author counts and first and last timestamps."""
    return hashtags.hashtag_totals(read_table(spark, data_dir, "posts"))


HASHTAG_TOTALS_SQL = f"""WITH {sql.POSTS}
    SELECT tag, count(*) AS n_occurrences, count(DISTINCT post_id) AS n_posts,
        count(DISTINCT user_id) AS n_users,
        {sql.utc("min(ts)")} AS first_ts, {sql.utc("max(ts)")} AS last_ts,
        row_number() OVER (ORDER BY count(*) DESC, tag) AS tag_rank
    FROM uses GROUP BY tag"""


def hashtag_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and spelling variants per tag, ignoring case and trailing punctuation."""
    return hashtags.spelling_variants(read_table(spark, data_dir, "posts"))


# DuckDB lowercases one character at a time, so dotted I and final sigma need explicit handling.
HASHTAG_SPELLING_VARIANTS_SQL = rf"""WITH {sql.POSTS},
    spellings AS (
        SELECT tag, count(*) AS n, replace(rtrim(tag, '!.,?:;…'), 'İ', 'i' || chr(775)) AS bare
        FROM uses GROUP BY tag)
    SELECT lower(regexp_replace(bare, '([\p{{Lu}}\p{{Ll}}])Σ($|\PL)', '\1ς\2', 'g')) AS base_tag,
        sum(n)::BIGINT AS n_occurrences, count(*) AS n_spellings,
        first(tag ORDER BY n DESC, tag) AS top_spelling, max(n) AS top_spelling_count
    FROM spellings GROUP BY base_tag"""


def hashtag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and Jaccard similarity for tags used in the same post."""
    return hashtags.tag_cooccurrence(read_table(spark, data_dir, "posts"))


HASHTAG_PAIRS_SQL = f"""WITH {sql.POSTS},
    held AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY tag) AS n
        FROM (SELECT row_no, unnest(list_distinct(tags)) AS tag
              FROM (SELECT row_number() OVER () AS row_no, tags FROM texts)))
    SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
        count(*) / (a.n + b.n - count(*)) AS overlap
    FROM held a JOIN held b ON a.row_no = b.row_no AND a.tag < b.tag
    GROUP BY a.tag, b.tag, a.n, b.n"""


def user_posting_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each author's volume, mean lengths and top tag, to identify dominant accounts."""
    return authors.posting_profiles(read_table(spark, data_dir, "posts"))


USER_POSTING_PROFILE_SQL = f"""WITH {sql.POSTS},
    favorites AS (
        SELECT user_id, first(tag ORDER BY n DESC, tag) AS top_tag
        FROM (SELECT user_id, tag, count(*) AS n FROM uses GROUP BY ALL) GROUP BY user_id)
    SELECT user_id, count(*) AS n_posts, count(DISTINCT text) AS n_distinct_texts, {sql.MEANS},
        sum(len(tags))::BIGINT AS n_tags, top_tag
    FROM texts LEFT JOIN favorites USING (user_id) WHERE user_id IS NOT NULL GROUP BY ALL"""


def feed_health_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feed completeness and timeliness metrics per minute of arrival time."""
    return deliveries.health_by_minute(read_table(spark, data_dir, "posts"))


FEED_HEALTH_MINUTES_SQL = f"""
    SELECT {sql.period_start("received_at", 60)} AS minute_start_ms, count(*) AS n_rows,
        count(*) FILTER (delivery > 1) AS n_redelivered,
        count(*) FILTER (text IS NULL) AS n_no_text, count(*) FILTER (ts IS NULL) AS n_no_ts,
        count(*) FILTER (epoch_us(received_at) - epoch_us(ts) > 120000000) AS n_late,
        count(*) FILTER (ts > received_at) AS n_ahead,
        max(nullif(gap, 0)) // 1000 AS longest_gap_ms
    FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at) AS delivery,
            epoch_us(received_at) - lag(epoch_us(received_at)) OVER (ORDER BY received_at) AS gap
          FROM posts)
    GROUP BY minute_start_ms"""


def feed_coverage_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of posts the raw feed delivered per minute, from rate-limit notices."""
    return deliveries.coverage_by_minute(
        decode_feed(read_table(spark, data_dir, "feed_lines"))
    )


FEED_COVERAGE_MINUTES_SQL = f"""WITH {sql.FEED_LINES}
    SELECT {sql.period_start("received_at", 60)} AS minute_start_ms, count(*) AS n_lines,
        count(*) FILTER (kind = 'post') AS n_posts,
        count(*) FILTER (kind = 'delete') AS n_deletions,
        count(*) FILTER (kind = 'limit') AS n_limits, count(*) FILTER (kind = 'bad') AS n_bad,
        coalesce(sum(missed) FILTER (kind = 'limit' AND missed > 0), 0)::BIGINT AS n_missed,
        n_posts / nullif(n_posts + n_missed, 0) AS coverage
    FROM members GROUP BY minute_start_ms"""


def feed_tolerance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts each lateness tolerance would exclude, to help tune the live job."""
    return deliveries.tolerance_profile(read_table(spark, data_dir, "posts"))


FEED_TOLERANCE_PROFILE_SQL = """
    SELECT tolerance_s, count(*) FILTER (delay > tolerance_s) AS n_late,
        count(*) FILTER (delay < -tolerance_s) AS n_ahead,
        count(*) FILTER (abs(delay) <= tolerance_s) AS n_on_time,
        avg((abs(delay) <= tolerance_s)::INT) AS on_time_share
    FROM (SELECT delay, unnest([1, 5, 30, 120, 600, 3600, 21600]) AS tolerance_s
          FROM (SELECT (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay FROM posts
                UNION ALL SELECT NULL))
    GROUP BY tolerance_s"""


def approx_hashtag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tag's distinct authors per hour, per day and overall from stored sketches."""
    hourly_sketches = reach.hourly_tag_sketches(read_table(spark, data_dir, "posts"))
    return reach.tag_reach(materialize(hourly_sketches, "hourly-sketches"))


def post_random_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample ten posts uniformly from each 30-second window for manual review."""
    return deliveries.random_sample(read_table(spark, data_dir, "posts"))
