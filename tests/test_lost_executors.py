"""Tests that results stay correct when executor loss is simulated between job steps."""

import pytest

from feedlens.jobs import geo_clusters
from feedlens.plans import live, regions
from feedlens.streaming import job
from tests.support import (
    assert_matches_sql,
    drop_cached_blocks,
    invalidate_shuffle_output,
)


@pytest.fixture
def lose_executors_before(spark, monkeypatch):
    """Yield a helper that drops cached blocks and shuffle output before each call to a function."""
    dropped_cache_counts = []

    def inject_executor_loss(module, name):
        original_func = getattr(module, name)

        def call_after_executor_loss(*args):
            dropped_cache_counts.append(drop_cached_blocks(spark))
            invalidate_shuffle_output(spark)
            return original_func(*args)

        monkeypatch.setattr(module, name, call_after_executor_loss)

    yield inject_executor_loss
    assert dropped_cache_counts and all(dropped_cache_counts)


def test_row_numbering_survives_executor_loss_after_sort(
    spark, data_dir, lose_executors_before
):
    lose_executors_before(geo_clusters, "number_sorted_rows")
    report_df = regions.geo_cluster_report(spark, data_dir)
    assert_matches_sql(report_df, regions.GEO_CLUSTER_REPORT_SQL, data_dir)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (live.post_first_delivery_stream, live.POST_FIRST_DELIVERY_STREAM_SQL),
        (live.hashtag_spike_alerts_stream, live.HASHTAG_SPIKE_ALERTS_STREAM_SQL),
        (live.post_preview_stream, live.POST_PREVIEW_STREAM_SQL),
    ],
    ids=["updated state", "closed windows", "carried rows"],
)
def test_lost_batch_is_recomputed_without_double_counting(
    spark, data_dir, lose_executors_before, query, statement
):
    lose_executors_before(job, "run_handlers")
    assert_matches_sql(query(spark, data_dir), statement, data_dir)
