"""Queries that prepare the labeled reviews and evaluate the stored lexicon on them."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.jobs import sentiment
from feedlens.operators.classification import evaluation, features, splits
from feedlens.operators.classification.lexicon import error_stats_by_word
from feedlens.plans import sql
from feedlens.plans.inputs import read_lexicon, read_reviews
from feedlens.sources.reviews import parse_review_lines
from feedlens.sources.tables import read_table
from feedlens.storage import create_scratch_dir

_SCORED = (
    f"{sql.REVIEW_LINES}, scored AS {sql.with_sentiment_scores('reviews', 'sentence')}"
)


def review_parse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse review lines into sentence and label, recording any failure reason in `status`."""
    return parse_review_lines(read_table(spark, data_dir, "review_lines")).drop("line")


REVIEW_PARSE_LINES_SQL = f"""WITH {sql.REVIEW_LINES}
    SELECT line_id, status, sentence, label FROM review_fields"""


def review_hashed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the reviews as hashed term frequencies and return each word's hash bucket."""
    output_dir = create_scratch_dir(spark, "review-features")
    examples = sentiment.store_examples(read_reviews(spark, data_dir), output_dir)
    return features.explain_features(examples, "sentence", "line_id", "label").select(
        "line_id", "word", "label", "n_occurrences", "bucket", "bucket_count"
    )


def review_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random split of the reviews, about 60% training and 40% test."""
    reviews = read_reviews(spark, data_dir)
    return reviews.select("line_id", "label", splits.is_test().alias("is_test"))


def review_holdout_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect train/test leakage by flagging reviews whose label and words match a test review."""
    reviews = read_reviews(spark, data_dir).withColumn("is_test", splits.is_test())
    return splits.with_holdout_matches(reviews).select(
        "line_id",
        "label",
        "n_alike",
        "first_alike_id",
        "is_test",
        "is_evaluated",
        "is_leaked",
    )


def svm_score_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labeled review with the lexicon's margin and prediction."""
    scored = read_lexicon(spark, data_dir).score(
        read_reviews(spark, data_dir), "sentence"
    )
    return scored.drop("is_matched")


SVM_SCORE_REVIEWS_SQL = f"""WITH {_SCORED}
    SELECT line_id, sentence, label, margin, prediction FROM scored"""


def review_prediction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of the first 100 reviews with their lexicon predictions and labels."""
    first_reviews = sentiment.get_first_reviews(read_reviews(spark, data_dir))
    scored = read_lexicon(spark, data_dir).score(first_reviews, "sentence")
    report = sentiment.write_prediction_report(
        scored, create_scratch_dir(spark, "prediction-report")
    )
    return report.select("list_position", "line_id", "report_line")


REVIEW_PREDICTION_REPORT_SQL = f"""WITH {_SCORED}
    SELECT row_number() OVER (ORDER BY line_id)::INT AS list_position, line_id,
        sentence || ' --> ' || prediction || '.0 -->  ' || label || '.0' AS report_line
    FROM scored QUALIFY list_position <= 100"""


def review_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lexicon's confusion matrix and exact ROC AUC scores."""
    summary = evaluation.roc_summary(svm_score_reviews(spark, data_dir))
    return summary.withColumnRenamed("n_rows", "n_reviews")


# `auc_margin` uses the rank-sum (Mann-Whitney U) formula, with average ranks for tied margins.
REVIEW_ROC_AUC_SQL = f"""WITH {_SCORED},
    ranked AS (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS place
        FROM scored WINDOW rising AS (ORDER BY margin))
    SELECT count(*) AS n_reviews,
        count(*) FILTER (prediction = 1 AND label = 1) AS true_pos,
        count(*) FILTER (prediction = 1 AND label = 0) AS false_pos,
        count(*) FILTER (prediction = 0 AND label = 0) AS true_neg,
        count(*) FILTER (prediction = 0 AND label = 1) AS false_neg,
        (avg(prediction) FILTER (label = 1) + 1 - avg(prediction) FILTER (label = 0)) / 2
            AS auc_hard,
        (avg(place) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0)
            AS auc_margin
    FROM ranked"""


def review_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lexicon's full ROC and precision curve, for choosing a decision threshold."""
    return evaluation.roc_curve(svm_score_reviews(spark, data_dir))


REVIEW_ROC_CURVE_SQL = f"""WITH {_SCORED}
    SELECT DISTINCT margin AS threshold, (sum(label) OVER falling)::BIGINT AS true_pos,
        (sum(1 - label) OVER falling)::BIGINT AS false_pos,
        sum(label) OVER falling / nullif(sum(label) OVER (), 0) AS tpr,
        sum(1 - label) OVER falling / nullif(sum(1 - label) OVER (), 0) AS fpr,
        sum(label) OVER falling / count(*) OVER falling AS ppv
    FROM scored WINDOW falling AS (ORDER BY margin DESC)"""


def review_best_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lexicon's best decision thresholds for accuracy, balanced accuracy and F1."""
    return evaluation.find_best_thresholds(svm_score_reviews(spark, data_dir))


REVIEW_BEST_THRESHOLDS_SQL = f"""
    WITH curve AS (
        SELECT *, max(true_pos) OVER () AS pos, max(false_pos) OVER () AS neg
        FROM ({REVIEW_ROC_CURVE_SQL}))
    SELECT criterion, score, threshold, true_pos, false_pos
    FROM (SELECT *, unnest(['accuracy', 'balanced_accuracy', 'f1']) AS criterion,
            unnest([(true_pos + neg - false_pos) / (pos + neg),
                    (tpr + (neg - false_pos) / nullif(neg, 0)) / 2,
                    2 * true_pos / (true_pos + false_pos + pos)]) AS score
          FROM curve)
    WHERE score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY criterion ORDER BY score DESC, threshold DESC) = 1"""


def review_error_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labels and lexicon misclassifications across the reviews containing each word."""
    return error_stats_by_word(
        read_reviews(spark, data_dir), read_lexicon(spark, data_dir)
    )


REVIEW_ERROR_WORDS_SQL = f"""WITH {_SCORED}
    SELECT word, weight, count(*) AS n_reviews, count(*) FILTER (label = 1) AS n_positive,
        count(*) FILTER (prediction = 1 AND label = 0) AS n_false_pos,
        count(*) FILTER (prediction = 0 AND label = 1) AS n_false_neg
    FROM (SELECT *, unnest(list_distinct(string_split(sentence, ' '))) AS word FROM scored)
    LEFT JOIN term_weights ON term = word WHERE word <> '' GROUP BY ALL"""
