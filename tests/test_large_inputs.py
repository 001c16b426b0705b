"""Test the code paths for large inputs by forcing them on small datasets."""

from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from feedlens.frames import create_small_dataframe
from feedlens.jobs.geo_clusters import write_cluster_listing
from feedlens.operators import skew
from feedlens.operators.classification.lexicon import Lexicon
from feedlens.operators.ordering import number_rows, with_running_totals
from feedlens.plans import archive, cluster_steps, live, regions, reviews
from feedlens.plans.inputs import read_points, read_reviews
from feedlens.session import scoped_settings
from feedlens.sources.tables import read_centers, read_table
from feedlens.streaming import batches
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    read_report,
    collect_rows,
)


@pytest.fixture(autouse=True)
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(spark, settings):
        yield


def test_rows_are_numbered_across_range_partitions(spark):
    df = spark.range(1_000, numPartitions=5).withColumn("group", col("id") % 3)
    sorted_ids = sorted(range(1_000), key=lambda row_id: (-(row_id % 3), row_id))
    numbered_df = number_rows(df, [desc("group"), "id"], "position")
    assert_same_rows(
        numbered_df.select("position", "id"), enumerate(sorted_ids, start=1)
    )


def test_running_totals_span_range_partitions(spark):
    totals = with_running_totals(spark.range(500), [desc("id")], {"so_far": "id"})
    descending_ids = range(499, -1, -1)
    assert "SinglePartition" not in get_physical_plan(totals)
    assert_same_rows(
        totals, zip(descending_ids, accumulate(descending_ids), strict=True)
    )


@pytest.mark.parametrize("are_copies", [False, True])
def test_skew_join_spreads_hot_key_across_partitions(spark, are_copies):
    join_key = when(col("id") < 8_000, 0).otherwise(1)
    df = spark.range(9_000, numPartitions=36).withColumn("key", join_key)
    lookup_df = spark.range(1).select(lit(0).alias("key"), lit("hot").alias("value"))
    joined_df = skew.skew_aware_left_join(
        df.drop("id") if are_copies else df, lookup_df, "key"
    )
    partition_counts = (
        joined_df.groupBy(spark_partition_id(), "value").count().collect()
    )
    assert sum(row["count"] for row in partition_counts if row.value == "hot") == 8_000
    assert sum(row["count"] for row in partition_counts if row.value is None) == 1_000
    assert max(row["count"] for row in partition_counts) < 4_000


def test_skew_join_preserves_rows_with_hot_rare_unmatched_and_null_keys(spark):
    keys = [None] * 50 + [0] * 50 + list(range(1, 200))
    df = create_small_dataframe(spark, zip(keys), "key bigint")
    lookup_df = spark.range(150).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    expected = [(key, -key if key is not None and key < 150 else None) for key in keys]
    assert_same_rows(skew.skew_aware_left_join(df, lookup_df, "key"), expected)
    assert skew.skew_aware_left_join(df.where("key < 0"), lookup_df, "key").isEmpty()


def test_listing_preserves_order_across_part_files(spark, data_dir, tmp_path):
    points = read_points(spark, data_dir)
    centers = read_centers(spark, data_dir)
    listing = write_cluster_listing(points, centers, str(tmp_path))
    assert len(list(tmp_path.glob("listing/part-*"))) > 1
    expected = enumerate(read_report(tmp_path / "listing"), start=1)
    assert_same_rows(listing.select("list_position", "report_line"), expected)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(
            archive.word_frequencies, archive.WORD_FREQUENCIES_SQL, id="words"
        ),
        pytest.param(archive.hashtag_pairs, archive.HASHTAG_PAIRS_SQL, id="pairs"),
        pytest.param(regions.post_regions, regions.POST_REGIONS_SQL, id="regions"),
        pytest.param(
            regions.geo_swapped_points, regions.GEO_SWAPPED_POINTS_SQL, id="cells"
        ),
        pytest.param(
            cluster_steps.report_sink, cluster_steps.REPORT_SINK_SQL, id="file splits"
        ),
    ],
)
def test_lookups_match_sql_without_broadcast(spark, data_dir, query, statement):
    result = query(spark, data_dir)
    assert "Broadcast" not in get_physical_plan(result)
    assert_matches_sql(result, statement, data_dir)


@pytest.mark.parametrize(
    "query", [reviews.review_holdout_matches, archive.post_random_sample]
)
def test_sampling_is_identical_without_broadcast(spark, data_dir, monkeypatch, query):
    shuffle_join_rows = collect_rows(query(spark, data_dir))
    monkeypatch.undo()
    assert_same_rows(query(spark, data_dir), shuffle_join_rows)


def test_large_lexicon_join_produces_same_margins(spark, data_dir):
    lexicon = Lexicon(read_table(spark, data_dir, "term_weights"), max_inline_bytes=0)
    result = lexicon.score(read_reviews(spark, data_dir), "sentence").drop("is_matched")
    assert "Broadcast" not in get_physical_plan(result)
    assert_matches_sql(result, reviews.SVM_SCORE_REVIEWS_SQL, data_dir)


def test_multi_partition_batches_publish_same_windows(spark, data_dir, monkeypatch):
    monkeypatch.setattr(batches, "ARRIVALS_PER_TASK", 1)
    monkeypatch.setattr(batches, "AGGREGATES_PER_TASK", 1)
    assert_matches_sql(
        live.post_stream_job(spark, data_dir), live.POST_STREAM_JOB_SQL, data_dir
    )


@pytest.mark.parametrize(
    ("n_arrivals", "n_aggregates", "n_tasks"),
    [(0, 0, 1), (6_000, 9_000, 1), (100_000, 250_000, 3), (10**9, 0, 40)],
)
def test_batch_partition_count_scales_with_row_count(
    spark, n_arrivals, n_aggregates, n_tasks
):
    coalesced_df = batches.coalesce_batch(
        spark.range(40, numPartitions=40), n_arrivals, n_aggregates
    )
    assert coalesced_df.select(spark_partition_id()).distinct().count() == n_tasks


def test_roc_matches_sql_across_range_partitions(spark, data_dir):
    curve = reviews.review_roc_curve(spark, data_dir)
    auc = reviews.review_roc_auc(spark, data_dir)
    assert_matches_sql(curve, reviews.REVIEW_ROC_CURVE_SQL, data_dir)
    assert_matches_sql(auc, reviews.REVIEW_ROC_AUC_SQL, data_dir)
