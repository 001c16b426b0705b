"""SVM model selection: cross-validation of the regularization strength, and learning curves."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from feedlens.concurrency import side_by_side
from feedlens.frames import materialize, create_small_dataframe
from feedlens.operators.classification.evaluation import margin_auc
from feedlens.operators.classification.hinge import small_arrow_batches
from feedlens.operators.classification.solver import SvmProblem
from feedlens.operators.classification.splits import SPLIT_SEED, fold_number, is_test
from feedlens.operators.classification.svm import (
    REGULARIZATION,
    fit_svm_models,
    make_margin_scorer,
)


def _compute_aucs(scored: DataFrame, n_models: int) -> list[float | None]:
    """Compute the ROC AUC for each element of the `margins` array."""
    with side_by_side(scored.sparkSession) as submit:
        futures = [
            submit(margin_auc, scored.withColumn("margin", col("margins")[model_idx]))
            for model_idx in range(n_models)
        ]
    return [future.result() for future in futures]


def _materialize_margins(scored: DataFrame) -> DataFrame:
    """Materialize the scores, using small Arrow batches to limit memory use on long texts."""
    with small_arrow_batches(scored.sparkSession):
        return materialize(scored, "margins")


def _out_of_fold_margins(
    labeled: DataFrame, text: str, strengths: Sequence[float], n_folds: int
) -> DataFrame:
    """Return each line's `fold` and out-of-fold `margins`, one per regularization strength."""
    with_folds = labeled.withColumn("fold", fold_number(n_folds))
    param_grid = list(product(range(n_folds), strengths))
    problems = [
        SvmProblem(strength, skipped_folds=(fold,)) for fold, strength in param_grid
    ]
    models = dict(
        zip(param_grid, fit_svm_models(with_folds, text, problems), strict=True)
    )
    scorers = (
        make_margin_scorer([models[fold, s] for fold in range(n_folds)])
        for s in strengths
    )
    margins = array(*(scorer(text, col("fold")) for scorer in scorers)).alias("margins")
    return _materialize_margins(with_folds.select("line_id", "label", "fold", margins))


def cross_validate(
    labeled: DataFrame,
    text: str,
    strengths: Sequence[float] = (0.001, 0.01, 0.1),
    n_folds: int = 3,
) -> DataFrame:
    """Return each line's out-of-fold `margin` for each regularization `strength`.

    Every row includes its strength's `auc`. `is_best` marks the strength with the highest AUC, with
    ties broken by the strongest regularization. All models share the same passes over the data.
    """
    held_out = _out_of_fold_margins(labeled, text, strengths, n_folds)
    aucs = dict(zip(strengths, _compute_aucs(held_out, len(strengths)), strict=True))
    best_strength = max(strengths, key=lambda strength: (aucs[strength] or 0, strength))
    results = [
        struct(
            lit(strength).alias("strength"),
            col("margins")[model_idx].alias("margin"),
            lit(aucs[strength]).cast("double").alias("auc"),
            lit(strength == best_strength).alias("is_best"),
        )
        for model_idx, strength in enumerate(strengths)
    ]
    return held_out.select("*", inline(array(*results))).select(
        "strength", "line_id", "label", "fold", "margin", "auc", "is_best"
    )


def learning_curve(labeled: DataFrame, text: str, n_doublings: int = 4) -> DataFrame:
    """Compute the holdout `auc` as `train_share`, the fraction of training data used, doubles.

    The subsets are nested, and the last is the full training set. A curve that is still rising at
    the end indicates that more labeled data would help.
    """
    n_folds = 2**n_doublings
    sizes = [2**exponent for exponent in range(n_doublings + 1)]
    # Use a different seed from the train/test split, or the first folds would be empty.
    training = labeled.where(~is_test()).withColumn(
        "fold", fold_number(n_folds, SPLIT_SEED + 1)
    )
    problems = [
        SvmProblem(REGULARIZATION, skipped_folds=tuple(range(n, n_folds)))
        for n in sizes
    ]
    margins = array(
        *(model.margin(text) for model in fit_svm_models(training, text, problems))
    )
    held_out = labeled.where(is_test()).select("label", margins.alias("margins"))
    aucs = _compute_aucs(_materialize_margins(held_out), len(sizes))
    counts = training.select(*(count_if(col("fold") < n) for n in sizes)).first()
    rows = zip((n / n_folds for n in sizes), counts, aucs, strict=True)
    return create_small_dataframe(
        labeled.sparkSession, rows, "train_share double, n_train bigint, auc double"
    )
