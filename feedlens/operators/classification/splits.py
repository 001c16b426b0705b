"""Reproducible random splits of labeled lines, and train/test leakage detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit

from feedlens.frames import materialize
from feedlens.functions.columns import seeded_fraction
from feedlens.functions.text import bag_of_words_digest
from feedlens.operators.skew import skew_aware_left_join

SPLIT_SEED = 6
TEST_FRACTION = 0.4
BAG_HASH_COL = "_bag"


def is_test(test_fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED) -> Column:
    """Return whether a line is in the test set, based on `line_id`, not text or partitioning."""
    return seeded_fraction(seed, "line_id") < test_fraction


def fold_number(n_folds: int, seed: int = SPLIT_SEED) -> Column:
    """Return a uniformly distributed, zero-based fold index for each line."""
    return floor(seeded_fraction(seed, "line_id") * n_folds).cast("int")


def with_bag_hash(reviews: DataFrame) -> DataFrame:
    """Add the duplicate detection hash if missing. Materialize the result to avoid rehashing."""
    if BAG_HASH_COL in reviews.columns:
        return reviews
    return reviews.withColumn(
        BAG_HASH_COL, bag_of_words_digest("sentence", prefix="label")
    )


def with_holdout_matches(reviews: DataFrame) -> DataFrame:
    """Flag reviews that are bag-of-words duplicates of a test review.

    `reviews` must have `is_test`. Duplicates have the same label and the same word counts. Adds
    `n_alike`, `first_alike_id`, `is_evaluated` (matches a test review) and `is_leaked` (matches a
    test review but is in the training set).

    Boilerplate sentences cause heavy key skew, so groups are aggregated and joined back instead of
    using a window function. Most reviews are unique and need no entry in the lookup table.
    """
    hashed = with_bag_hash(reviews)
    groups = hashed.groupBy(BAG_HASH_COL).agg(
        count("*").alias("n_alike"),
        F.min("line_id").alias("first_alike_id"),
        F.max("is_test").alias("is_evaluated"),
    )
    duplicate_groups = materialize(groups.where(col("n_alike") > 1), "alike")
    return (
        skew_aware_left_join(
            hashed, duplicate_groups, BAG_HASH_COL, row_counts="n_alike"
        )
        .select(
            *reviews.columns,
            coalesce("n_alike", lit(1)).alias("n_alike"),
            coalesce("first_alike_id", "line_id").alias("first_alike_id"),
            coalesce("is_evaluated", "is_test").alias("is_evaluated"),
        )
        .withColumn("is_leaked", col("is_evaluated") & ~col("is_test"))
    )
