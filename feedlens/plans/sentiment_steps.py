"""Individual steps of the sentiment classification pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline

from feedlens.frames import create_small_dataframe
from feedlens.jobs.sentiment import get_first_reviews
from feedlens.operators.classification.evaluation import roc_summary
from feedlens.operators.classification.features import with_features
from feedlens.operators.classification.splits import is_test, with_holdout_matches
from feedlens.operators.classification.svm import TextModel, fit_svm
from feedlens.plans import sql
from feedlens.plans.inputs import read_reviews


def _fit_on_train_split(spark: SparkSession, data_dir: str) -> TextModel:
    return fit_svm(read_reviews(spark, data_dir).where(~is_test()), "sentence")


def labeled_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentence and label of each valid review line."""
    return read_reviews(spark, data_dir)


LABELED_TEXT_SQL = f"WITH {sql.REVIEW_LINES} SELECT * FROM reviews"


def labeled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review with its sparse feature vector as `buckets` and `counts` arrays."""
    return with_features(read_reviews(spark, data_dir), "sentence")


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature matrix with one row per review and non-empty hash bucket."""
    entries = inline(arrays_zip("buckets", "counts")).alias("bucket", "bucket_count")
    return labeled_examples(spark, data_dir).select("line_id", entries)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review with an `is_test` flag for the train/test split."""
    return read_reviews(spark, data_dir).withColumn("is_test", is_test())


def holdout_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews whose label and words match a review in the test set."""
    reviews = train_test_split(spark, data_dir)
    return with_holdout_matches(reviews).where("is_evaluated").select(reviews.columns)


def svm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the SVM on the training set and return its nonzero weights by bucket."""
    weights = enumerate(_fit_on_train_split(spark, data_dir).weights.tolist())
    nonzero_weights = [(bucket, weight) for bucket, weight in weights if weight]
    return create_small_dataframe(spark, nonzero_weights, "bucket int, weight double")


def svm_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test review with the fitted model's margin and prediction."""
    test_reviews = read_reviews(spark, data_dir).where(is_test())
    return _fit_on_train_split(spark, data_dir).score(test_reviews, "sentence")


def first_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 test reviews by input order, with their predictions."""
    first_reviews = get_first_reviews(read_reviews(spark, data_dir).where(is_test()))
    return _fit_on_train_split(spark, data_dir).score(first_reviews, "sentence")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fitted model's confusion matrix and ROC AUC scores on the test set."""
    return roc_summary(svm_predict(spark, data_dir))
