"""Test how streaming jobs handle rows that are out of arrival order."""

import pytest
from pyspark.sql.functions import expr

from feedlens.streaming import analytics, averages, hashtags
from tests.deployment import (
    Deployment,
    publish_mood_by_one_term,
    publish_two_regions,
    read_job_tables,
)
from tests.support import START_MS, assert_same_rows, make_post, collect_rows

GEO_POINT = (1.0, 0.0)


@pytest.mark.parametrize(
    "define",
    [
        analytics.publish_post_analytics,
        hashtags.publish_tag_spells,
        publish_mood_by_one_term,
    ],
)
def test_interleaved_files_read_one_per_trigger_match_single_batch_output(
    spark, tmp_path, define
):
    rows = [make_post(n, f"#a #t{n % 3} x", n * 170, geo=GEO_POINT) for n in range(12)]
    single_batch = Deployment(spark, tmp_path / "whole", define)
    rate_limited = Deployment(spark, tmp_path / "limited", define, max_files=1)
    for writer_id in range(4):
        rate_limited.land(*rows[writer_id::4])
    expected = read_job_tables(single_batch.run(*rows))
    assert any(expected.values())
    for name, actual in read_job_tables(rate_limited.run()).items():
        assert_same_rows(actual, expected[name])
    expected = read_job_tables(single_batch.run(finish=True))
    for name, actual in read_job_tables(rate_limited.run(finish=True)).items():
        assert_same_rows(actual, expected[name])


def test_averages_and_rankings_count_late_rows_in_same_open_windows(spark, tmp_path):
    deployment = Deployment(spark, tmp_path, analytics.publish_post_analytics)
    deployment.run(make_post(1, "#t", 10), make_post(2, "#t", 32))
    job = deployment.run(
        *(make_post(post_id, "#t", 29) for post_id in (3, 4, 5)), finish=True
    )
    sliding_df = (
        analytics.read_window_overview(job)
        .where("scope = 'sliding'")
        .orderBy("window_end_ms")
    )
    assert collect_rows(sliding_df.select("n_posts", "top_counts")) == [
        (1, [1]),
        *[(5, [5])] * 9,
        (1, [1]),
    ]
    late_analytics_df = job.out_of_order("analytics").select("post_id", "closed_ms")
    assert_same_rows(
        late_analytics_df, [(post_id, START_MS + 31_000) for post_id in (3, 4, 5)]
    )
    late_previews_df = job.out_of_order("previews").select("post_id", "text")
    assert_same_rows(late_previews_df, [(post_id, "#t") for post_id in (3, 4, 5)])


@pytest.mark.parametrize(
    ("define", "output", "table", "count"),
    [
        (averages.publish_averages, "averages", "second_averages", "sum(n_posts)"),
        (
            averages.publish_metrics_log,
            "metrics_log",
            "metrics_log",
            "count_if(scope='second')/2",
        ),
        (
            publish_two_regions,
            "region_averages",
            "region_averages",
            "sum(n_posts) / 10",
        ),
        (publish_mood_by_one_term, "mood", "mood", "sum(n_posts) / 10"),
        (hashtags.publish_tag_spells, "tag_spells", "tag_spells", "sum(n_occurrences)"),
    ],
)
def test_every_row_is_either_counted_or_quarantined(
    spark, tmp_path, define, output, table, count
):
    deployment = Deployment(spark, tmp_path, define)
    deployment.run(make_post(1, "#a", 1_000.5, geo=GEO_POINT))
    job = deployment.run(
        make_post(2, "#a", 5, geo=GEO_POINT),
        make_post(3, "#a", 999.2, geo=GEO_POINT),
        finish=True,
    )
    assert collect_rows(job.read(table).select(expr(count))) == [(2,)]
    assert collect_rows(job.out_of_order(output).select("post_id")) == [(2,)]
