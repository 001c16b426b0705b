"""Train and evaluate the review sentiment classifier."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, when

from feedlens.concurrency import side_by_side
from feedlens.frames import materialize, store
from feedlens.operators.classification.evaluation import hard_auc
from feedlens.operators.classification.features import with_features
from feedlens.operators.classification.splits import (
    BAG_HASH_COL,
    SPLIT_SEED,
    TEST_FRACTION,
    is_test,
    with_bag_hash,
    with_holdout_matches,
)
from feedlens.operators.classification.svm import TextModel, fit_svm
from feedlens.sinks import reports
from feedlens.sources.lines import raise_if_malformed
from feedlens.sources.reviews import parse_review_lines

REPORTED_REVIEWS = 100


def get_first_reviews(reviews: DataFrame, limit: int = REPORTED_REVIEWS) -> DataFrame:
    """Return up to the first `limit` reviews in input order, with their `list_position`."""
    position = row_number().over(Window.orderBy("line_id"))
    return reviews.orderBy("line_id").limit(limit).withColumn("list_position", position)


def write_prediction_report(listed: DataFrame, output_dir: str) -> DataFrame:
    """Write each review with its predicted and actual labels to `report`, and return the rows."""
    labels = (col(name).cast("double") for name in ("prediction", "label"))
    line = reports.format_template(reports.PREDICTION_LINE, "sentence", *labels)
    report = listed.withColumn("report_line", line)
    reports.write_report(report.orderBy("list_position"), output_dir, "report")
    return report


def store_examples(reviews: DataFrame, output_dir: str) -> DataFrame:
    """Write every review with its label and hashed term frequencies to the `examples` table."""
    examples = with_features(reviews.select("line_id", "sentence", "label"), "sentence")
    return store(examples, output_dir, "examples")


def store_model(reviews: DataFrame, output_dir: str) -> TextModel:
    """Fit a model on all reviews, save it, and return the reloaded model."""
    fit_svm(reviews, "sentence").save(reviews.sparkSession, output_dir)
    return TextModel.load(reviews.sparkSession, output_dir)


def classify_reviews(
    lines: DataFrame,
    output_dir: str,
    test_share: float = TEST_FRACTION,
    seed: int = SPLIT_SEED,
    *,
    strict: bool = False,
) -> DataFrame:
    """Train and evaluate on a train/test split of the labeled lines, and return all scored reviews.

    `auc` is computed over the evaluated reviews: the test set plus any review with the same label
    and bag of words as a test review. This leaks training rows into the evaluation, so
    `auc_holdout`, computed over the test set only, is the less biased metric.

    The lines are read and parsed once. Overwrites these subdirectories of `output_dir`:

    - `quarantine`: lines missing a delimiter or label; if `strict`, they also fail the job;
    - `model`: the fitted model;
    - `predictions`: every review with its split assignment, margin and prediction;
    - `report`: text report of the first 100 evaluated reviews with predicted and actual labels;
    - `summary`: text report of both ROC AUC values.
    """
    spark = lines.sparkSession
    is_valid = col("status") == "ok"
    parsed = with_bag_hash(parse_review_lines(lines)).withColumn(
        "line", when(~is_valid, col("line"))
    )
    parsed = materialize(parsed, "parsed")
    rejected = parsed.where(~is_valid).select(*lines.columns, "status")
    reviews = parsed.where(is_valid).select(
        "line_id",
        "sentence",
        "label",
        is_test(test_share, seed).alias("is_test"),
        BAG_HASH_COL,
    )
    with side_by_side(spark) as submit:
        submit(store, rejected, output_dir, "quarantine")
        if strict:
            raise_if_malformed(rejected)
        match_future = submit(with_holdout_matches, reviews)
        model = fit_svm(reviews.where(~col("is_test")), "sentence")
        submit(model.save, spark, output_dir)
        matched = (
            match_future.result()
            .select(*reviews.columns, "is_evaluated")
            .drop(BAG_HASH_COL)
        )
        scored = store(model.score(matched, "sentence"), output_dir, "predictions")
        submit(
            write_prediction_report,
            get_first_reviews(scored.where("is_evaluated")),
            output_dir,
        )
        auc_df = scored.agg(hard_auc(col("is_evaluated")), hard_auc(col("is_test")))
        auc, holdout_auc = auc_df.first()

    summary = [reports.AUC_LINE % auc, reports.HOLDOUT_AUC_LINE % holdout_auc]
    reports.write_summary(spark, output_dir, summary)
    return scored.withColumns(
        {"auc": lit(auc).cast("double"), "auc_holdout": lit(holdout_auc).cast("double")}
    )
