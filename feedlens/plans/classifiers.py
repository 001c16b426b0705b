"""Queries that train sentiment and spam classifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedlens.jobs import sentiment, spam
from feedlens.operators.classification import descent, selection, svm
from feedlens.operators.classification.lexicon import audit_terms
from feedlens.plans.inputs import read_lexicon, read_points, read_reviews
from feedlens.sources.tables import read_table
from feedlens.storage import create_scratch_dir


def review_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full sentiment pipeline: split, fit, predict and evaluate ROC AUC."""
    lines = read_table(spark, data_dir, "review_lines")
    return sentiment.classify_reviews(lines, create_scratch_dir(spark, "sentiment"))


def svm_fit_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a sentiment model on all reviews, and return each word's weight."""
    reviews = read_reviews(spark, data_dir)
    model = sentiment.store_model(reviews, create_scratch_dir(spark, "sentiment"))
    return svm.word_weights(reviews, "sentence", model)


def svm_descent_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train word weights with full-batch gradient descent, which is reproducible on any cluster."""
    weights = descent.train_gradient_descent(read_reviews(spark, data_dir))
    return weights.withColumnRenamed("n_iterations", "n_rounds")


def svm_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three regularization strengths using three-fold cross-validation."""
    margins = selection.cross_validate(read_reviews(spark, data_dir), "sentence")
    return margins.withColumn("strength", col("strength").cast("decimal(4,3)"))


def svm_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout ROC AUC as the training set doubles, to show if more labels would help."""
    return selection.learning_curve(read_reviews(spark, data_dir), "sentence")


def term_weight_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the lexicon against a fitted model for sign mismatches and unused or missing terms."""
    reviews = read_reviews(spark, data_dir)
    fitted_weights = svm.word_weights(
        reviews, "sentence", svm.fit_svm(reviews, "sentence")
    )
    return audit_terms(read_lexicon(spark, data_dir), fitted_weights)


def spam_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluate a spam model on labeled geotagged posts, then predict missing labels."""
    points = read_points(spark, data_dir)
    return spam.fill_spam_flags(points, create_scratch_dir(spark, "spam")).drop(
        "message"
    )


def spam_free_hashtag_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the archive's tags, excluding posts that a fitted model classifies as spam."""
    model = spam.fit_spam_model(read_points(spark, data_dir))
    return spam.rank_tags_without_spam(read_table(spark, data_dir, "posts"), model)
