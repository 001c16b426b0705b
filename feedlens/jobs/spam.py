"""Train a spam classifier on labeled geotagged posts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, when

from feedlens.frames import store
from feedlens.functions.text import HASHTAG_MARK
from feedlens.operators.classification.evaluation import margin_auc
from feedlens.operators.classification.splits import SPLIT_SEED, TEST_FRACTION, is_test
from feedlens.operators.classification.svm import TextModel, fit_svm
from feedlens.operators.ordering import number_rows
from feedlens.operators.posts.hashtags import explode_tags
from feedlens.sinks import reports


def fit_spam_model(points: DataFrame) -> TextModel:
    """Fit an SVM that predicts `spam` from `message`, using only the labeled points."""
    labeled = points.where(col("spam").isNotNull())
    return fit_svm(labeled.withColumnRenamed("spam", "label"), "message")


def fill_spam_flags(
    points: DataFrame,
    output_dir: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Add `filled_spam` to every message: its existing flag, or the model's prediction if null.

    A fraction of the labeled messages is held out, and the test `auc` is added to every row.
    Overwrites the `model`, `messages` and `summary` subdirectories of `output_dir`.
    """
    is_test_col = when(col("spam").isNotNull(), is_test(test_fraction, seed)).alias(
        "is_test"
    )
    messages = points.where(col("message").isNotNull()).select(
        "line_id", "message", "spam", is_test_col
    )
    model = fit_spam_model(messages.where(~col("is_test")))
    model.save(points.sparkSession, output_dir)

    scored = model.score(messages, "message")
    filled = scored.withColumn("filled_spam", coalesce("spam", "prediction"))
    filled = store(filled, output_dir, "messages")
    auc = margin_auc(filled.where("is_test").withColumnRenamed("spam", "label"))
    reports.write_summary(points.sparkSession, output_dir, [reports.AUC_LINE % auc])
    return filled.withColumn("auc", lit(auc).cast("double"))


def rank_tags_without_spam(posts: DataFrame, model: TextModel) -> DataFrame:
    """Rank all tags by `n_clean`, their occurrence count in posts classified as non-spam."""
    tagged = posts.where(col("text").contains(HASHTAG_MARK)).select("text")
    counts = (
        explode_tags(model.score(tagged, "text"), "prediction")
        .groupBy("tag")
        .agg(
            count("*").alias("n_occurrences"),
            count_if(col("prediction") == 0).alias("n_clean"),
        )
    )
    return number_rows(counts, [desc("n_clean"), "tag"], "tag_rank")
