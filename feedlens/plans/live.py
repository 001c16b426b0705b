"""Streaming jobs replayed over the archived feed. Each query returns its job's output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_millis

from feedlens.functions.periods import HOUR_MS
from feedlens.operators.classification.svm import fit_svm
from feedlens.plans import sql
from feedlens.plans.inputs import read_lexicon, read_points, read_reviews
from feedlens.sinks.versions import ModelVersions
from feedlens.sources.geo import filter_located_posts
from feedlens.sources.tables import read_centers, read_table
from feedlens.streaming import (
    analytics,
    archive,
    averages,
    centers,
    deliveries,
    hashtags,
    ingest,
    previews,
    regional_mood,
    sentiment,
    trends,
)
from feedlens.streaming.replay import replay, create_scratch_job

TRAINING_FILES = 3


def _arrivals(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read only `received_at` and the given post columns, to limit the data a replay copies."""
    return read_table(spark, data_dir, "posts").select("received_at", *columns)


def _window_scopes_sql(relation: str) -> str:
    return f"""(SELECT 'second' AS scope, * FROM {sql.by_second(relation, "received_at")}
        UNION ALL SELECT 'sliding', * FROM {sql.by_sliding_window(relation, "received_at")})"""


_AVERAGES = sql.averages(_window_scopes_sql("texts"), "scope, window_end_ms")


def post_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full post analytics: averages and top ten tags per second and five-minute window."""
    job = replay(
        _arrivals(spark, data_dir, "post_id", "text"), analytics.publish_post_analytics
    )
    return analytics.read_window_overview(job)


POST_STREAM_JOB_SQL = f"""WITH {sql.POSTS},
    rankings AS (
        SELECT scope, window_end_ms, list(tag ORDER BY n DESC, tag)[:10] AS top_tags,
            list(n ORDER BY n DESC)[:10] AS top_counts
        FROM (SELECT scope, window_end_ms, tag, count(*) AS n
              FROM {_window_scopes_sql("uses")} GROUP BY ALL)
        GROUP BY ALL)
    SELECT a.*, coalesce(top_tags, []) AS top_tags, coalesce(top_counts, []) AS top_counts
    FROM ({_AVERAGES}) a LEFT JOIN rankings USING (scope, window_end_ms)"""


def post_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream posts from landed files into a table, writing each delivery exactly once."""
    posts = _arrivals(spark, data_dir, "post_id", "text")
    return replay(posts, lambda stream, job: job.append("posts", stream)).read("posts")


POST_STREAM_SOURCE_SQL = (
    f"SELECT {sql.utc('received_at')} AS received_at, post_id, text FROM posts"
)


def post_preview_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten posts of each second, with their lengths."""
    posts = _arrivals(spark, data_dir, "post_id", "text")
    return replay(posts, previews.publish_post_previews).read("post_previews")


POST_PREVIEW_STREAM_SQL = f"""WITH {sql.POSTS}
    SELECT window_end_ms, row_number() OVER arrival::INT AS list_position, post_id, text, n_chars,
        n_words
    FROM {sql.by_second("texts", "received_at")}
    WINDOW arrival AS (PARTITION BY window_end_ms ORDER BY received_at, post_id, text)
    QUALIFY list_position <= 10"""


def stream_preview_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten hashtags of each second."""
    posts = _arrivals(spark, data_dir, "post_id", "text")
    return replay(posts, previews.publish_hashtag_previews).read("hashtag_previews")


STREAM_PREVIEW_SINK_SQL = f"""WITH {sql.POSTS}
    SELECT window_end_ms, row_number() OVER arrival::INT AS list_position, post_id, word AS hashtag
    FROM {sql.by_second("post_words", "received_at")} WHERE starts_with(word, '#')
    WINDOW arrival AS (PARTITION BY window_end_ms ORDER BY received_at, post_id, word_no, word)
    QUALIFY list_position <= 10"""


def stream_metrics_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post counts and average lengths for closed one-second and five-minute windows."""
    job = replay(_arrivals(spark, data_dir, "text"), averages.publish_averages)
    return averages.read_published_averages(job)


STREAM_METRICS_SINK_SQL = f"WITH {sql.POSTS} {_AVERAGES}"


def post_metrics_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average post lengths as labeled log lines, each written exactly once."""
    job = replay(_arrivals(spark, data_dir, "text"), averages.publish_metrics_log)
    return job.read("metrics_log")


POST_METRICS_LOG_STREAM_SQL = f"""WITH {sql.POSTS}
    SELECT *, 'Average number of ' || metric || ' in a tweet'
        || if(scope = 'second', '', ' in 30 seconds window') || ': ' || average AS log_line
    FROM (SELECT scope, window_end_ms, unnest(['characters', 'words']) AS metric,
            unnest([avg_chars, avg_words]) AS average
          FROM ({_AVERAGES}))"""


def revised_length_averages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute averages by event time, updating them when late posts arrive."""
    job = replay(
        _arrivals(spark, data_dir, "ts", "text"), averages.keep_revised_averages
    )
    return job.read("revised_averages")


REVISED_LENGTH_AVERAGES_STREAM_SQL = f"""WITH {sql.POSTS}
    SELECT window_end_ms, count(*) AS n_posts, {sql.MEANS},
        count(*) FILTER (epoch_us(received_at) >= window_end_ms * 1000) AS n_after_end
    FROM {sql.by_sliding_window("texts", "ts")} GROUP BY ALL"""


def region_window_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute post counts and average lengths per stored region and five-minute window."""
    define_job = partial(
        averages.publish_region_averages, centers=read_centers(spark, data_dir)
    )
    return replay(_arrivals(spark, data_dir, "text", "geo"), define_job).read(
        "region_averages"
    )


REGION_WINDOW_STATS_STREAM_SQL = f"""WITH {sql.POSTS},
    placed AS (SELECT * FROM {sql.with_nearest_center("located")} WHERE text IS NOT NULL)
    {sql.averages(sql.by_sliding_window("placed", "received_at"), "window_end_ms, center_id")}"""


def on_time_top_hashtags_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final top ten tags per five-minute event-time window.

    Posts that arrive too early or too late relative to their event time are excluded.
    """
    posts = _arrivals(spark, data_dir, "post_id", "ts", "text")
    return replay(posts, trends.publish_on_time_top_tags).read("on_time_top_tags")


ON_TIME_TOP_HASHTAGS_STREAM_SQL = f"""WITH {sql.POSTS},
    on_time AS (SELECT * FROM uses WHERE abs(epoch_us(received_at) - epoch_us(ts)) <= 120000000)
    {sql.top_ten(sql.tag_counts(sql.by_sliding_window("on_time", "ts")))}"""


def approx_top_hashtags_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the top ten tags per five-minute window using fixed-size state."""
    job = replay(
        _arrivals(spark, data_dir, "text"), trends.publish_approximate_top_tags
    )
    return job.read("approximate_top_tags")


def hashtag_spike_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on tags whose 30-second rate is at least triple that of the previous five minutes."""
    job = replay(_arrivals(spark, data_dir, "text"), trends.publish_spike_alerts)
    return job.read("spike_alerts")


HASHTAG_SPIKE_ALERTS_STREAM_SQL = f"""WITH {sql.POSTS},
    slots AS (
        SELECT {sql.period_start("received_at", 30)} AS window_end_ms, tag, count(*) AS n_now
        FROM uses GROUP BY ALL)
    SELECT window_end_ms + 30000 AS slot_end_ms, tag, n_now, coalesce(n_occurrences, 0) AS n_before
    FROM slots LEFT JOIN ({sql.tag_counts(sql.by_sliding_window("uses", "received_at"))})
        USING (window_end_ms, tag)
    WHERE n_now >= 5 AND 10 * n_now >= 3 * n_before"""


def running_hashtag_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running total of occurrences for each tag."""
    return replay(_arrivals(spark, data_dir, "text"), hashtags.keep_tag_totals).read(
        "tag_totals"
    )


RUNNING_HASHTAG_TOTALS_STREAM_SQL = f"""WITH {sql.POSTS}
    SELECT tag, count(*) AS n_occurrences, {sql.utc("min(received_at)")} AS first_received_at,
        {sql.utc("max(received_at)")} AS last_received_at
    FROM uses GROUP BY tag"""


def hashtag_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session windows per tag, with a five-minute inactivity gap."""
    job = replay(_arrivals(spark, data_dir, "text"), hashtags.publish_tag_spells)
    return job.read("tag_spells")


HASHTAG_SESSIONS_STREAM_SQL = f"""WITH {sql.POSTS},
    gaps AS (
        SELECT tag, received_at, epoch_us(received_at) - lag(epoch_us(received_at))
            OVER (PARTITION BY tag ORDER BY received_at) AS gap
        FROM uses),
    spells AS (
        SELECT *, count(*) FILTER (gap > 300000000)
            OVER (PARTITION BY tag ORDER BY received_at) AS spell
        FROM gaps)
    SELECT tag, {sql.utc("min(received_at)")} AS started_at,
        {sql.utc("max(received_at)")} AS ended_at, count(*) AS n_occurrences
    FROM spells GROUP BY tag, spell"""


def post_first_delivery_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate posts by `post_id`, keeping the earliest delivery."""
    posts = _arrivals(spark, data_dir, "post_id", "ts", "user_id", "text")
    return replay(posts, deliveries.publish_first_deliveries).read("first_deliveries")


POST_FIRST_DELIVERY_STREAM_SQL = f"""
    SELECT post_id, {sql.utc("received_at")} AS received_at, {sql.utc("ts")} AS ts, user_id, text
    FROM posts
    QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY received_at, ts, user_id, text) = 1"""


def feed_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw feed into posts, notices and quarantined lines."""
    job = replay(read_table(spark, data_dir, "feed_lines"), ingest.ingest_feed)
    return ingest.read_ingested_lines(job)


FEED_INGEST_STREAM_SQL = f"""WITH {sql.FEED_LINES}
    SELECT line_id, kind, id AS post_id, created_ms, user_id, lang, text, x, y
    FROM members WHERE kind = 'post'
    UNION ALL BY NAME
    SELECT line_id, kind, if(kind = 'delete', deleted_id, NULL) AS post_id
    FROM members WHERE kind <> 'post'"""


def feed_post_merge_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw feed into a table of current posts, applying upserts and deletes."""
    job = replay(read_table(spark, data_dir, "feed_lines"), ingest.keep_current_posts)
    return job.read("current_posts")


FEED_POST_MERGE_STREAM_SQL = f"""WITH {sql.FEED_LINES}
    SELECT id AS post_id, arg_max(text, line_id) AS text, min(line_id) AS first_line_id,
        max(line_id) AS last_line_id, count(*) AS n_deliveries
    FROM members
    WHERE kind = 'post' AND id NOT IN (SELECT deleted_id FROM members WHERE kind = 'delete')
    GROUP BY id"""


def kmeans_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored k-means centers every five minutes and return their history."""
    define_job = partial(
        centers.keep_centers_current, centers=read_centers(spark, data_dir)
    )
    return replay(_arrivals(spark, data_dir, "geo"), define_job).read("center_history")


def post_sentiment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate post sentiment over five-minute sliding windows using the stored lexicon."""
    define_job = partial(sentiment.publish_mood, lexicon=read_lexicon(spark, data_dir))
    return replay(_arrivals(spark, data_dir, "post_id", "text"), define_job).read(
        "mood"
    )


POST_SENTIMENT_STREAM_SQL = f"""WITH {sql.POSTS}, scored AS {sql.with_sentiment_scores("texts", "text")}
    SELECT window_end_ms, count(*) AS n_posts, count(*) FILTER (margin > 0) AS n_positive,
        count(*) FILTER (n_matched = 0) AS n_unmatched, sum(margin)::DECIMAL(28, 3) AS total_margin
    FROM {sql.by_sliding_window("scored", "received_at")} GROUP BY ALL"""


def svm_score_posts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed post with an SVM sentiment model trained on the reviews."""
    model = fit_svm(read_reviews(spark, data_dir), "sentence")
    define_job = partial(sentiment.publish_scored_posts, model=model)
    job = replay(_arrivals(spark, data_dir, "post_id", "text"), define_job)
    return job.read("scored_posts").drop("received_at")


def svm_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment model incrementally as review files arrive and return the training log.

    The reviews are split into three batches covering equal-width `line_id` ranges.
    """
    lines = read_table(spark, data_dir, "review_lines")
    min_id, max_id = (
        bound or 0 for bound in lines.agg(F.min("line_id"), F.max("line_id")).first()
    )
    boundaries = [
        min_id + (max_id + 1 - min_id) * i // TRAINING_FILES
        for i in range(TRAINING_FILES)
    ]
    return replay(
        lines, sentiment.keep_training, order="line_id", cuts=boundaries
    ).read("training_log")


def regional_mood_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sentiment and top tags per fitted region, switching model versions mid-stream.

    The initial models are trained on the geo and review lines. One hour after the first arrival,
    the job switches to a region model whose training data also includes that hour's posts.
    """
    posts = _arrivals(spark, data_dir, "text", "geo")
    arrival_ms = unix_millis("received_at")
    points = read_points(spark, data_dir).select("x", "y")
    job = create_scratch_job(posts)
    versions = ModelVersions(spark, f"{job.output_dir}/models")
    regional_mood.refit_models(versions, points, read_reviews(spark, data_dir))
    switch_ms = (posts.agg(F.min(arrival_ms)).first()[0] or 0) + HOUR_MS
    first_hour_points = filter_located_posts(
        posts.where(arrival_ms < switch_ms)
    ).select("x", "y")
    regional_mood.refit_models(
        versions, points.union(first_hour_points), None, switch_ms
    )
    define_job = partial(regional_mood.publish_regional_mood, versions=versions)
    return replay(posts, define_job, job).read("regional_mood")


def feed_analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute averages and top tags from the raw feed by arrival time, region and event time."""
    define_job = partial(
        analytics.publish_feed_analytics, centers=read_centers(spark, data_dir)
    )
    return replay(read_table(spark, data_dir, "feed_lines"), define_job).read("windows")


def _feed_scopes_sql(relation: str) -> str:
    with_region = f"(SELECT * FROM {relation} JOIN regions USING (post_id))"
    on_time = f"(FROM {relation} WHERE abs(epoch_us(received_at) - epoch_us(ts)) <= 120000000)"
    return f"""(SELECT -1 AS center_id, * FROM {_window_scopes_sql(relation)}
        UNION ALL BY NAME
        SELECT 'region' AS scope, * FROM {sql.by_sliding_window(with_region, "received_at")}
        UNION ALL BY NAME
        SELECT 'on_time' AS scope, -1 AS center_id, *
        FROM {sql.by_sliding_window(on_time, "ts")})"""


# Use `line_id` as `post_id` (the region join key) so each redelivery keeps its own coordinates.
FEED_ANALYTICS_JOB_SQL = f"""WITH {sql.FEED_LINES},
    posts AS (
        SELECT line_id AS post_id, received_at, user_id, lang, text, {{'x': x, 'y': y}} AS geo,
            epoch_ms(if(abs(created_ms::HUGEINT) < 1e14, created_ms, NULL)) AS ts
        FROM members WHERE kind = 'post'),
    {sql.POSTS},
    regions AS (SELECT post_id, center_id FROM {sql.with_nearest_center("located")}),
    rankings AS (
        SELECT scope, window_end_ms, center_id, list(tag ORDER BY n DESC, tag)[:10] AS top_tags,
            list(n ORDER BY n DESC)[:10] AS top_counts
        FROM (SELECT scope, window_end_ms, center_id, tag, count(*) AS n
              FROM {_feed_scopes_sql("uses")} GROUP BY ALL)
        GROUP BY ALL)
    SELECT a.*, coalesce(top_tags, []) AS top_tags, coalesce(top_counts, []) AS top_counts
    FROM ({sql.averages(_feed_scopes_sql("texts"), "scope, window_end_ms, center_id")}) a
    LEFT JOIN rankings USING (scope, window_end_ms, center_id)"""


def post_archive_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the feed archive by hour after compacting its small files."""
    job = replay(read_table(spark, data_dir, "posts"), archive.keep_archive)
    return archive.summarize_archive_by_hour(job.read("archive"))


# All hourly summary columns except the file count, which depends on the physical layout.
HOURLY_LEDGER_SQL = f"""
    SELECT {sql.period_start("received_at", 3600)} AS hour_start_ms, count(*) AS n_rows,
        count(DISTINCT post_id) AS n_posts, count(*) FILTER (text IS NULL) AS n_no_text,
        count(*) FILTER (isfinite(geo.x) AND isfinite(geo.y)) AS n_located,
        coalesce(sum(strlen(text)), 0)::BIGINT AS n_text_bytes,
        {sql.utc("min(received_at)")} AS first_received_at,
        {sql.utc("max(received_at)")} AS last_received_at
    FROM posts GROUP BY ALL"""
