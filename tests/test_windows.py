from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from feedlens.functions.periods import EVERY_SECOND, LAST_FIVE_MINUTES, SlidingWindows
from feedlens.operators import windows
from feedlens.operators.posts import trends
from feedlens.operators.posts.lengths import window_averages
from tests.support import (
    START_MS,
    assert_same_rows,
    make_post,
    make_posts_df,
    collect_rows,
)


def test_averages_are_truncated_and_skip_empty_windows(spark):
    posts_df = make_posts_df(
        spark, [make_post(1, "a", 0), make_post(2, "bb", 0.999), make_post(3, "c d", 5)]
    )
    expected = [(START_MS + 1_000, 2, 1, 1), (START_MS + 6_000, 1, 3, 2)]
    assert_same_rows(window_averages(posts_df, EVERY_SECOND), expected)


def test_post_on_boundary_is_counted_in_next_ten_windows(spark):
    counts_df = trends.tag_counts(
        make_posts_df(spark, [make_post(1, "#a", 30)]), LAST_FIVE_MINUTES
    )
    assert_same_rows(counts_df, [(START_MS + 30_000 * n, "a", 1) for n in range(2, 12)])


def test_sliding_averages_weight_panes_by_post_count(spark):
    posts_df = make_posts_df(
        spark, [make_post(1, "x" * 10, 0), *[make_post(2, "xx", 10)] * 3]
    )
    expected = [(10_000, 1, 10, 1), (20_000, 4, 4, 1), (30_000, 3, 2, 1)]
    averages_df = window_averages(posts_df, SlidingWindows(20_000, 10_000))
    assert_same_rows(
        averages_df, [(START_MS + end, *metrics) for end, *metrics in expected]
    )


def test_offset_shifts_window_ends(spark):
    posts_df = make_posts_df(spark, [make_post(1, "#a", 2.999), make_post(2, "#a", 3)])
    counts_df = trends.tag_counts(
        posts_df, SlidingWindows(10_000, 10_000, offset_ms=3_000)
    )
    assert_same_rows(
        counts_df, [(START_MS + 3_000, "a", 1), (START_MS + 13_000, "a", 1)]
    )


def test_skewed_tag_is_split_across_partitions_without_losing_windows(spark):
    seconds = range(0, 9_000, 2)
    posts_df = make_posts_df(spark, [make_post(1, "#a", second) for second in seconds])
    counts_df = trends.tag_counts(posts_df, SlidingWindows(3_000, 1_000, offset_ms=400))
    expected_counts = Counter(
        START_MS + 1_000 * (second + n) + 400 for second in seconds for n in range(3)
    )
    assert_same_rows(
        counts_df, [(end, "a", count) for end, count in expected_counts.items()]
    )
    partition_sizes = dict(counts_df.groupBy(spark_partition_id()).count().collect())
    assert max(partition_sizes.values()) < len(expected_counts) / 2


@pytest.mark.parametrize("rank", [trends.top_tags_by_authors, trends.rising_tags])
def test_ranking_is_independent_of_time_bucket_size(spark, monkeypatch, rank):
    posts_df = make_posts_df(
        spark, [make_post(n, f"#t{n % 3}", 17 * n, user=n % 5) for n in range(200)]
    )
    expected = collect_rows(rank(posts_df))
    monkeypatch.setattr(windows, "WINDOWS_PER_STRETCH", 1)
    assert_same_rows(rank(posts_df), expected)


@pytest.mark.parametrize("sizes", [(10, 3), (0, 0), (5, 10), (10, 5, 5)])
def test_invalid_window_parameters_are_rejected(sizes):
    with pytest.raises(ValueError):
        SlidingWindows(*sizes)


def test_ties_are_ranked_in_code_point_order(spark):
    # In UTF-16 order the emoji would come before the full-width letter.
    posts_df = make_posts_df(spark, [make_post(1, "#😀 #ｚ #b #B #z #z")])
    ranked_df = trends.top_tags(posts_df, EVERY_SECOND, limit=4).select(
        "tag_rank", "tag"
    )
    assert_same_rows(ranked_df, [(1, "z"), (2, "B"), (3, "b"), (4, "ｚ")])


def test_top_tags_by_authors_counts_distinct_authors(spark):
    bot_posts = [
        make_post(number, "#bot #bot", number, user=1) for number in range(100)
    ]
    organic_posts = [make_post(100 + user, "#real", 0, user=user) for user in (2, 3)]
    ranked_df = trends.top_tags_by_authors(
        make_posts_df(spark, bot_posts + organic_posts)
    )
    window_df = ranked_df.where(ranked_df.window_end_ms == START_MS + 120_000).drop(
        "window_end_ms"
    )
    assert_same_rows(window_df, [(1, "real", 2), (2, "bot", 1)])
