"""Binary classification metrics computed from a classifier's `margin` and a 0/1 `label`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    struct,
    try_divide,
    when,
)

from feedlens.operators.ordering import with_running_totals


def prediction() -> Column:
    """Return the predicted label: 1 if the margin is positive, otherwise 0."""
    return (col("margin") > 0).cast("int").alias("prediction")


def hard_auc(condition: Column) -> Column:
    """Return an aggregate for the ROC AUC of the 0/1 `prediction` over rows matching `condition`.

    For binary predictions, this is the mean of the true-positive and true-negative rates. It is
    null unless both classes are present.
    """
    correct = (col("prediction") == col("label")).cast("int")
    recalls = [
        avg(when(condition & (col("label") == label), correct)) for label in (0, 1)
    ]
    return (recalls[0] + recalls[1]) / 2


def _count_by_threshold(scored: DataFrame) -> DataFrame:
    """Count `positives` and `negatives` per margin, with running totals by descending margin."""
    counts = scored.groupBy("margin").agg(
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    )
    running_totals = {"true_pos": "positives", "false_pos": "negatives"}
    return with_running_totals(counts, [desc("margin")], running_totals)


def _label_counts(thresholds: DataFrame) -> tuple[Column, Column]:
    """Return the total positive and negative row counts as literal columns."""
    n_positives, n_negatives = thresholds.select(
        F.sum("positives"), F.sum("negatives")
    ).first()
    return lit(n_positives or 0).cast("bigint"), lit(n_negatives or 0).cast("bigint")


def roc_curve(scored: DataFrame) -> DataFrame:
    """Compute the ROC and precision curves, with one point per distinct margin."""
    thresholds = _count_by_threshold(scored)
    n_positives, n_negatives = _label_counts(thresholds)
    return thresholds.select(
        col("margin").alias("threshold"),
        "true_pos",
        "false_pos",
        try_divide("true_pos", n_positives).alias("tpr"),
        try_divide("false_pos", n_negatives).alias("fpr"),
        (col("true_pos") / (col("true_pos") + col("false_pos"))).alias("ppv"),
    )


def find_best_thresholds(scored: DataFrame) -> DataFrame:
    """Find the decision threshold that maximizes `score` for each `criterion`.

    Margins at or above the threshold are predicted positive. The criteria are `accuracy`,
    `balanced_accuracy` and `f1`. Ties go to the highest threshold. Criteria that are undefined for
    the given labels are omitted.
    """
    thresholds = _count_by_threshold(scored)
    n_positives, n_negatives = _label_counts(thresholds)
    true_pos = col("true_pos")
    false_pos = col("false_pos")
    true_neg = n_negatives - false_pos
    recall_sum = try_divide(true_pos, n_positives) + try_divide(true_neg, n_negatives)
    scores = {
        "accuracy": (true_pos + true_neg) / (n_positives + n_negatives),
        "balanced_accuracy": recall_sum / 2,
        "f1": 2 * true_pos / (true_pos + false_pos + n_positives),
    }
    best = F.max(struct("score", col("margin").alias("threshold"), true_pos, false_pos))
    return (
        thresholds.withColumns(scores)
        .unpivot(["margin", true_pos, false_pos], list(scores), "criterion", "score")
        .where(col("score").isNotNull())
        .groupBy("criterion")
        .agg(best.alias("best"))
        .select("criterion", "best.*")
    )


def roc_summary(scored: DataFrame) -> DataFrame:
    """Return a single row with `n_rows`, the confusion matrix counts and exact ROC AUC values.

    `auc_hard` is the AUC of the 0/1 predictions. `auc_margin` is the probability that a positive
    row has a higher margin than a negative one, with ties counted as half. It is computed from
    running totals, without binning margins or comparing rows pairwise.
    """
    positives = col("positives")
    negatives = col("negatives")
    predicted_positive = col("margin") > 0

    def sum_or_zero(value: Column) -> Column:
        return coalesce(F.sum(value), lit(0))

    counts = _count_by_threshold(scored).select(
        sum_or_zero(when(predicted_positive, positives)).alias("true_pos"),
        sum_or_zero(when(predicted_positive, negatives)).alias("false_pos"),
        sum_or_zero(when(~predicted_positive, negatives)).alias("true_neg"),
        sum_or_zero(when(~predicted_positive, positives)).alias("false_neg"),
        F.sum(negatives * (col("true_pos") - positives / 2)).alias("ordered_pairs"),
    )
    n_positives = col("true_pos") + col("false_neg")
    n_negatives = col("true_neg") + col("false_pos")
    recall_sum = try_divide("true_pos", n_positives) + try_divide(
        "true_neg", n_negatives
    )
    return counts.select(
        (n_positives + n_negatives).alias("n_rows"),
        "true_pos",
        "false_pos",
        "true_neg",
        "false_neg",
        (recall_sum / 2).alias("auc_hard"),
        try_divide("ordered_pairs", n_positives.cast("double") * n_negatives).alias(
            "auc_margin"
        ),
    )


def margin_auc(scored: DataFrame) -> float | None:
    """Return the exact ROC AUC of the margins, or None if either class is missing."""
    return roc_summary(scored).first()["auc_margin"]
