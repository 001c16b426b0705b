"""Event-time window queries over the archived posts.

`second_` queries use one-second tumbling windows. The others use five-minute windows that slide
every thirty seconds.
"""

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions.periods import EVERY_SECOND, LAST_FIVE_MINUTES
from feedlens.jobs.backfill import backfill_averages
from feedlens.operators.classification import mood
from feedlens.operators.posts import lengths, reach, trends
from feedlens.plans import sql
from feedlens.plans.inputs import read_lexicon
from feedlens.sources.tables import read_table
from feedlens.storage import create_scratch_dir

_SECOND_COUNTS = sql.tag_counts(sql.by_second("uses", "ts"))
_SLIDING_COUNTS = sql.tag_counts(sql.by_sliding_window("uses", "ts"))


def second_length_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post count and average lengths per one-second window."""
    text_posts = lengths.filter_has_text(read_table(spark, data_dir, "posts"))
    return lengths.window_averages(text_posts, EVERY_SECOND)


SECOND_LENGTH_AVERAGES_SQL = (
    f"WITH {sql.POSTS} {sql.averages(sql.by_second('texts', 'ts'))}"
)


def second_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each hashtag per one-second window."""
    return trends.tag_counts(read_table(spark, data_dir, "posts"), EVERY_SECOND)


SECOND_HASHTAG_COUNTS_SQL = f"WITH {sql.POSTS} {_SECOND_COUNTS}"


def second_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent hashtags per one-second window."""
    return trends.top_tags(read_table(spark, data_dir, "posts"), EVERY_SECOND)


SECOND_TOP_HASHTAGS_SQL = f"WITH {sql.POSTS} {sql.top_ten(_SECOND_COUNTS)}"


def sliding_length_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post count and average lengths per five-minute window."""
    text_posts = lengths.filter_has_text(read_table(spark, data_dir, "posts"))
    return lengths.window_averages(text_posts, LAST_FIVE_MINUTES)


SLIDING_LENGTH_AVERAGES_SQL = f"""WITH {sql.POSTS}
    {sql.averages(sql.by_sliding_window("texts", "ts"))}"""


def post_window_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the live five-minute averages from the archive, with each window's merge action."""
    table_path = create_scratch_dir(spark, "averages")
    return backfill_averages(read_table(spark, data_dir, "posts"), table_path)


POST_WINDOW_BACKFILL_SQL = f"""WITH {sql.POSTS},
    once_each AS (
        SELECT * FROM texts WHERE ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at, ts, text) = 1),
    live AS ({sql.averages(sql.by_sliding_window("texts", "received_at"))}),
    fixed AS ({sql.averages(sql.by_sliding_window("once_each", "ts"))})
    SELECT window_end_ms,
        CASE WHEN live.n_posts IS NULL THEN 'insert' WHEN fixed.n_posts IS NULL THEN 'delete'
             WHEN live = fixed THEN 'keep' ELSE 'update' END AS merge_action,
        fixed.n_posts, fixed.avg_chars, fixed.avg_words
    FROM live FULL JOIN fixed USING (window_end_ms)"""


def sliding_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each hashtag per five-minute window."""
    return trends.tag_counts(read_table(spark, data_dir, "posts"), LAST_FIVE_MINUTES)


SLIDING_HASHTAG_COUNTS_SQL = f"WITH {sql.POSTS} {_SLIDING_COUNTS}"


def sliding_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent hashtags per five-minute window."""
    return trends.top_tags(read_table(spark, data_dir, "posts"), LAST_FIVE_MINUTES)


SLIDING_TOP_HASHTAGS_SQL = f"WITH {sql.POSTS} {sql.top_ten(_SLIDING_COUNTS)}"


def sliding_top_hashtags_by_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each window's top ten hashtags by distinct authors, so no one account sets a trend."""
    return trends.top_tags_by_authors(read_table(spark, data_dir, "posts"))


SLIDING_TOP_HASHTAGS_BY_AUTHORS_SQL = f"""WITH {sql.POSTS},
    counts AS (
        SELECT window_end_ms, tag, count(DISTINCT user_id) AS n_users
        FROM {sql.by_sliding_window("uses", "ts")} WHERE user_id IS NOT NULL GROUP BY ALL)
    {sql.top_ten("FROM counts", by="n_users")}"""


def rising_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten hashtags per window whose counts grew most over the preceding five minutes."""
    return trends.rising_tags(read_table(spark, data_dir, "posts"))


RISING_HASHTAGS_SQL = f"""WITH {sql.POSTS}, counts AS ({_SLIDING_COUNTS}),
    gains AS (
        SELECT a.window_end_ms, a.tag, a.n_occurrences AS n_now,
            coalesce(b.n_occurrences, 0) AS n_before, n_now - n_before AS gain
        FROM counts a
        LEFT JOIN counts b ON b.tag = a.tag AND b.window_end_ms = a.window_end_ms - 300000)
    {sql.top_ten("FROM gains WHERE gain > 0", by="gain")}"""


def top_hashtag_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each hashtag entered and left the five-minute top ten, and its best rank."""
    return trends.ranking_streaks(
        sliding_top_hashtags(spark, data_dir), LAST_FIVE_MINUTES
    )


TOP_HASHTAG_STREAKS_SQL = f"""WITH {sql.POSTS}, ranked AS ({sql.top_ten(_SLIDING_COUNTS)}),
    starts AS (
        SELECT tag, window_end_ms AS first_end_ms FROM ranked
        EXCEPT SELECT tag, window_end_ms + 30000 FROM ranked)
    SELECT r.tag, first_end_ms, max(window_end_ms) AS last_end_ms, count(*) AS n_windows,
        min(tag_rank) AS best_rank, max(n_occurrences) AS peak_occurrences
    FROM ranked r ASOF JOIN starts s ON r.tag = s.tag AND r.window_end_ms >= s.first_end_ms
    GROUP BY ALL"""


def top_hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post sentiment for each window's top ten hashtags, using the stored lexicon."""
    return mood.top_tag_sentiment(
        read_table(spark, data_dir, "posts"), read_lexicon(spark, data_dir)
    )


TOP_HASHTAG_SENTIMENT_SQL = f"""WITH {sql.POSTS},
    held AS (
        SELECT ts, margin, unnest(list_distinct(tags)) AS tag FROM {sql.with_sentiment_scores("texts", "text")})
    SELECT window_end_ms, tag_rank, tag, n_occurrences, count(*) AS n_posts,
        count(*) FILTER (margin > 0) AS n_positive, sum(margin)::DECIMAL(28, 3) AS total_margin
    FROM ({sql.top_ten(_SLIDING_COUNTS)})
    JOIN {sql.by_sliding_window("held", "ts")} USING (window_end_ms, tag) GROUP BY ALL"""


def approx_window_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of authors and hashtags per window."""
    return reach.window_distinct_counts(read_table(spark, data_dir, "posts"))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median and tail post length quantiles per window, which are robust to outliers."""
    return lengths.length_quantiles(read_table(spark, data_dir, "posts"))


APPROX_LENGTH_QUANTILES_SQL = f"""WITH {sql.POSTS},
    sizes AS (
        SELECT ts, 'characters' AS metric, n_chars AS size FROM texts
        UNION ALL SELECT ts, 'words', n_words FROM texts)
    SELECT window_end_ms, metric, len(s) AS n_posts, s[-1] AS max_length,
        s[(len(s) * 50 + 99) // 100] AS p50, s[(len(s) * 90 + 99) // 100] AS p90,
        s[(len(s) * 99 + 99) // 100] AS p99
    FROM (SELECT window_end_ms, metric, list(size ORDER BY size) AS s
          FROM {sql.by_sliding_window("sizes", "ts")} GROUP BY ALL)"""
