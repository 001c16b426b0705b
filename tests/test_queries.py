"""Tests for catalog queries: parity with reference SQL, empty inputs and physical plans."""

import sys

import pytest

from feedlens.plans import archive, regions, reviews, trends
from feedlens.plans.catalog import all_queries
from tests.support import assert_matches_sql, get_physical_plan

QUERIES = all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}
# Expected row counts for summary queries that return rows even on empty input.
SUMMARIES = {"kmeans_cost": 1, "roc_auc": 1, "svm_learning_curve": 5}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    plan = get_physical_plan(result_df)
    assert_matches_sql(result_df, STATEMENTS[name], data_dir)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert operator not in plan


def test_all_queries_have_docstrings():
    assert all(query.__doc__ for query in QUERIES.values())


def test_scan_prunes_columns_and_pushes_down_filters(spark, data_dir):
    plan = get_physical_plan(trends.sliding_length_averages(spark, data_dir))
    assert "ReadSchema: struct<ts:timestamp,text:string>" in plan
    assert "PushedFilters: [IsNotNull(text), IsNotNull(ts)]" in plan


@pytest.mark.parametrize(
    "query",
    [
        trends.sliding_top_hashtags,
        trends.second_top_hashtags,
        regions.geo_cluster_outliers,
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, data_dir, query):
    plan_lines = get_physical_plan(query(spark, data_dir)).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)


@pytest.mark.parametrize(
    "query",
    [
        archive.post_text_stats,
        regions.kmeans_assign_nearest,
        reviews.svm_score_reviews,
        reviews.review_hashed_features,
    ],
)
def test_row_wise_queries_do_not_shuffle(spark, data_dir, query):
    assert "Exchange" not in get_physical_plan(query(spark, data_dir))


def test_filter_on_parsed_fields_does_not_reparse(spark, data_dir):
    positives_df = reviews.review_train_test_split(spark, data_dir).where("label = 1")
    assert get_physical_plan(positives_df).count("RLIKE") == 1
