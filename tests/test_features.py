import math
from collections import Counter, defaultdict

from pyspark.sql.functions import lit

from feedlens.frames import create_small_dataframe
from feedlens.operators.classification.features import (
    N_BUCKETS,
    hash_bucket,
    explain_features,
    with_features,
)
from feedlens.operators.classification.splits import is_test
from feedlens.plans import reviews, sentiment_steps
from feedlens.plans.inputs import read_reviews
from tests import brute_force
from tests.support import assert_same_rows, collect_rows, get_sample_dir


def test_features_count_every_word_in_its_bucket(spark, data_dir):
    rows = collect_rows(reviews.review_hashed_features(spark, data_dir))
    bucket_by_word = {word: bucket for _, word, _, _, bucket, _ in rows}
    expected, expected_tf = [], []
    for line_id, sentence, label in collect_rows(read_reviews(spark, data_dir)):
        words = brute_force.words(sentence)
        bucket_counts = Counter(bucket_by_word[word] for word in words)
        expected_tf += [
            (line_id, bucket, count) for bucket, count in bucket_counts.items()
        ]
        expected += [
            (
                line_id,
                word,
                label,
                count,
                bucket_by_word[word],
                bucket_counts[bucket_by_word[word]],
            )
            for word, count in Counter(words).items()
        ]
    assert_same_rows(rows, expected)
    assert_same_rows(sentiment_steps.hashing_tf(spark, data_dir), expected_tf)
    expected_used_buckets = N_BUCKETS * (1 - (1 - 1 / N_BUCKETS) ** len(bucket_by_word))
    assert len(set(bucket_by_word.values())) >= 0.95 * expected_used_buckets


def test_hash_buckets_stay_compatible_with_stored_models(spark):
    assert spark.range(1).select(hash_bucket(lit("movie"))).first()[0] == 1_305


def test_colliding_words_share_bucket_count(spark):
    vocabulary = spark.range(2_000).selectExpr("concat('w', id) AS word")
    words_by_bucket = defaultdict(list)
    for word, bucket in collect_rows(vocabulary.select("word", hash_bucket("word"))):
        words_by_bucket[bucket].append(word)
    bucket, (first, second) = next(
        item for item in words_by_bucket.items() if len(item[1]) == 2
    )
    features_df = with_features(
        create_small_dataframe(spark, [(f"{first} {second} {first}",)], "t string"), "t"
    )
    expected = [(first, 2, bucket, 3), (second, 1, bucket, 3)]
    assert_same_rows(explain_features(features_df, "t"), expected)


def test_train_test_split_is_uniform_and_independent_of_partitioning(spark):
    data_dir = get_sample_dir("sf0.01")
    rows = sorted(collect_rows(reviews.review_train_test_split(spark, data_dir)))
    midpoint = len(rows) // 2
    rows_by_label = [[row for row in rows if row[1] == label] for label in (0, 1)]
    for subset in (rows, rows[:midpoint], rows[midpoint:], *rows_by_label):
        assert abs(sum(row[2] for row in subset) - 0.4 * len(subset)) <= 2 * math.sqrt(
            len(subset)
        )
    repartitioned_df = (
        read_reviews(spark, data_dir)
        .repartition(7)
        .select("line_id", "label", is_test())
    )
    assert_same_rows(repartitioned_df, rows)


def test_holdout_matches_are_found_by_label_and_words(spark, data_dir):
    groups = defaultdict(list)
    for row in sentiment_steps.train_test_split(spark, data_dir).collect():
        groups[row.label, *sorted(brute_force.words(row.sentence))].append(row)
    expected, evaluated_rows = [], []
    for group in groups.values():
        group_stats = len(group), min(row.line_id for row in group)
        has_test_row = any(row.is_test for row in group)
        evaluated_rows += group if has_test_row else []
        expected += [
            (
                row.line_id,
                row.label,
                *group_stats,
                row.is_test,
                has_test_row,
                has_test_row and not row.is_test,
            )
            for row in group
        ]
    assert any(row[-1] for row in expected)
    assert_same_rows(reviews.review_holdout_matches(spark, data_dir), expected)
    assert_same_rows(
        sentiment_steps.holdout_semi_join(spark, data_dir), map(tuple, evaluated_rows)
    )
