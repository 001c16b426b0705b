"""Individual steps of the streaming post analytics, as batch queries over the archive.

Windows use arrival time, as in the streaming job, so these queries can be used to trace any
metric it publishes.
"""

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions.periods import EVERY_SECOND, LAST_FIVE_MINUTES, SlidingWindows
from feedlens.operators.posts import hashtags, lengths, trends, vocabulary
from feedlens.plans import sql
from feedlens.sources.tables import read_table

_SECONDS = sql.by_second("texts", "received_at")
_SECOND_WORDS = sql.by_second("post_words", "received_at")
_SECOND_USES = sql.by_second("uses", "received_at")
_SECOND_AVERAGES = f"({sql.averages(_SECONDS)})"
_SLIDING_AVERAGES = f"({sql.averages(sql.by_sliding_window('texts', 'received_at'))})"


def _read_windowed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read posts with non-null text, adding the `window_end_ms` of their arrival second."""
    texts = lengths.filter_has_text(read_table(spark, data_dir, "posts"))
    return texts.withColumn("window_end_ms", EVERY_SECOND.pane_end("received_at"))


def _compute_window_metric(
    spark: SparkSession, data_dir: str, windows: SlidingWindows, name: str
) -> DataFrame:
    averages = lengths.window_averages(
        _read_windowed_texts(spark, data_dir), windows, "received_at"
    )
    return averages.select("window_end_ms", name)


def post_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and text of each post with non-null text."""
    return _read_windowed_texts(spark, data_dir).select("post_id", "text")


POST_TEXT_SQL = "SELECT post_id, text FROM posts WHERE text IS NOT NULL"


def tumbling_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each delivery to a one-second tumbling window."""
    return _read_windowed_texts(spark, data_dir).select("window_end_ms", "post_id")


TUMBLING_BATCHES_SQL = f"WITH {sql.POSTS} SELECT window_end_ms, post_id FROM {_SECONDS}"


def char_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's text with its length in UTF-16 code units."""
    return lengths.with_lengths(_read_windowed_texts(spark, data_dir)).select(
        "post_id", "text", "n_chars"
    )


CHAR_COUNT_SQL = f"WITH {sql.POSTS} SELECT post_id, text, n_chars FROM texts"


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's text with its word count."""
    return lengths.with_lengths(_read_windowed_texts(spark, data_dir)).select(
        "post_id", "text", "n_words"
    )


WORD_COUNT_SQL = f"WITH {sql.POSTS} SELECT post_id, text, n_words FROM texts"


def explode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode posts into one row per word, with its one-second window."""
    return vocabulary.explode_post_words(
        _read_windowed_texts(spark, data_dir), "window_end_ms"
    ).drop("word_no")


EXPLODE_WORDS_SQL = f"WITH {sql.POSTS} SELECT window_end_ms, word FROM {_SECOND_WORDS}"


def hashtag_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hashtags in each one-second window, including the `#` prefix."""
    occurrences = hashtags.hashtag_index(
        _read_windowed_texts(spark, data_dir), "window_end_ms"
    )
    return occurrences.select("window_end_ms", "hashtag")


HASHTAG_FILTER_SQL = f"""WITH {sql.POSTS}
    SELECT window_end_ms, word AS hashtag FROM {_SECOND_WORDS} WHERE starts_with(word, '#')"""


def hashtag_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grouping key (`tag`) and one-second window of each hashtag occurrence."""
    return hashtags.explode_tags(_read_windowed_texts(spark, data_dir), "window_end_ms")


HASHTAG_KEY_SQL = f"WITH {sql.POSTS} SELECT window_end_ms, tag FROM {_SECOND_USES}"


def post_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts in each non-empty one-second window."""
    return _compute_window_metric(spark, data_dir, EVERY_SECOND, "n_posts")


POST_COUNT_SQL = (
    f"WITH {sql.POSTS} SELECT window_end_ms, n_posts FROM {_SECOND_AVERAGES}"
)


def avg_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average characters per post in each one-second window."""
    return _compute_window_metric(spark, data_dir, EVERY_SECOND, "avg_chars")


AVG_CHARS_SQL = (
    f"WITH {sql.POSTS} SELECT window_end_ms, avg_chars FROM {_SECOND_AVERAGES}"
)


def avg_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average words per post in each one-second window."""
    return _compute_window_metric(spark, data_dir, EVERY_SECOND, "avg_words")


AVG_WORDS_SQL = (
    f"WITH {sql.POSTS} SELECT window_end_ms, avg_words FROM {_SECOND_AVERAGES}"
)


def sliding_avg_chars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average characters per post over five-minute windows sliding every 30 seconds."""
    return _compute_window_metric(spark, data_dir, LAST_FIVE_MINUTES, "avg_chars")


SLIDING_AVG_CHARS_SQL = (
    f"WITH {sql.POSTS} SELECT window_end_ms, avg_chars FROM {_SLIDING_AVERAGES}"
)


def sliding_avg_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average words per post over five-minute windows sliding every 30 seconds."""
    return _compute_window_metric(spark, data_dir, LAST_FIVE_MINUTES, "avg_words")


SLIDING_AVG_WORDS_SQL = (
    f"WITH {sql.POSTS} SELECT window_end_ms, avg_words FROM {_SLIDING_AVERAGES}"
)


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each tag per one-second window."""
    return trends.tag_counts(
        _read_windowed_texts(spark, data_dir), EVERY_SECOND, "received_at"
    )


HASHTAG_COUNTS_SQL = f"WITH {sql.POSTS} {sql.tag_counts(_SECOND_USES)}"


def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent tags in each one-second window."""
    return trends.top_tags(
        _read_windowed_texts(spark, data_dir), EVERY_SECOND, "received_at"
    )


TOP_HASHTAGS_SQL = f"WITH {sql.POSTS} {sql.top_ten(sql.tag_counts(_SECOND_USES))}"
