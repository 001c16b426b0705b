"""Tests that compare sketch estimates and random samples with exact results."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, lit, timestamp_millis, unix_millis

from feedlens.operators.posts import deliveries, reach
from feedlens.plans import archive, sql, trends
from feedlens.sources.tables import read_table
from tests.support import (
    START_MS,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    get_sample_dir,
)


def test_window_distinct_counts_are_exact_at_low_cardinality(spark, data_dir):
    exact_sql = f"""WITH {sql.POSTS}
        SELECT window_end_ms, count(*) AS n_posts, count(DISTINCT user_id) AS est_users,
            len(list_distinct(flatten(list(tags)))) AS est_tags
        FROM {sql.by_sliding_window("texts", "ts")} GROUP BY ALL"""
    assert_matches_sql(
        trends.approx_window_distinct_counts(spark, data_dir), exact_sql, data_dir
    )


def test_hashtag_reach_is_exact_at_low_cardinality(spark, data_dir):
    exact_sql = f"""WITH {sql.POSTS}
        SELECT tag, scope, period_start_ms, count(*) AS n_occurrences,
            count(DISTINCT user_id) AS est_users
        FROM (SELECT *, unnest(['hour', 'day', 'all']) AS scope,
                unnest([{sql.period_start("ts", 3600)}, {sql.period_start("ts", 86400)}, 0])
                    AS period_start_ms
              FROM uses WHERE ts IS NOT NULL)
        GROUP BY ALL"""
    assert_matches_sql(
        archive.approx_hashtag_reach(spark, data_dir), exact_sql, data_dir
    )


@pytest.fixture
def crowd(spark):
    """Return posts from 60,000 users who each post #all once per hour for two hours."""
    hour = floor(col("id") / 60_000)
    return spark.range(120_000).select(
        timestamp_millis(START_MS + hour * 3_600_000).alias("ts"),
        (col("id") % 60_000).alias("user_id"),
        lit("#all").alias("text"),
    )


@pytest.mark.parametrize(
    "estimate",
    [
        reach.window_distinct_counts,
        lambda posts: reach.tag_reach(reach.hourly_tag_sketches(posts)),
    ],
    ids=["windows", "tags"],
)
def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates_and_order(
    crowd, estimate
):
    estimates = collect_rows(estimate(crowd).select("est_users"))
    assert all(value == pytest.approx(60_000, rel=0.05) for (value,) in estimates)
    posts_with_duplicates = crowd.union(crowd.where("user_id % 3 = 0")).repartition(5)
    assert_same_rows(estimate(posts_with_duplicates).select("est_users"), estimates)


def test_sketch_size_is_bounded(crowd):
    max_sketch_bytes = (
        reach.hourly_tag_sketches(crowd).agg(F.max(length("users"))).first()[0]
    )
    assert max_sketch_bytes <= 8 * 2**reach.LOG2_SKETCH_SIZE + 32


def test_random_sample_is_uniform_complete_and_deterministic(spark):
    posts = read_table(spark, get_sample_dir("sf0.01"), "posts")
    texts_by_window = defaultdict(lambda: defaultdict(list))
    arrivals = posts.dropna(subset="text").select(
        unix_millis("received_at"), "post_id", "text"
    )
    for arrival_ms, post_id, text in collect_rows(arrivals):
        texts_by_window[arrival_ms // 30_000 * 30_000 + 30_000][post_id].append(text)

    sample = sorted(collect_rows(deliveries.random_sample(posts)))
    sampled_ids = defaultdict(list)
    relative_ranks = []
    for window_end, sample_no, post_id, text, n_candidates in sample:
        sampled_ids[window_end].append(post_id)
        assert (sample_no, n_candidates) == (
            len(sampled_ids[window_end]),
            len(texts_by_window[window_end]),
        )
        assert text == min(texts_by_window[window_end][post_id])
        relative_ranks.append(
            (sorted(texts_by_window[window_end]).index(post_id) + 0.5) / n_candidates
        )
    for window_end, candidates in texts_by_window.items():
        assert sampled_ids[window_end] == sorted(set(sampled_ids[window_end]))
        assert len(sampled_ids[window_end]) == min(10, len(candidates))
    assert sum(relative_ranks) / len(relative_ranks) == pytest.approx(
        0.5, abs=1.2 / math.sqrt(len(relative_ranks))
    )
    assert_same_rows(
        deliveries.random_sample(posts.union(posts).repartition(7)), sample
    )
