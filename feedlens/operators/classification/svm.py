"""Training, persistence and scoring for a linear SVM on hashed word counts.

A model has one weight per bucket and no intercept. It minimizes the mean hinge loss plus
`regularization / 2` times the squared L2 norm of the weights. Its size (800 KB by default) depends
only on the number of buckets, not on the size of the data.
"""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, col, count, explode, greatest, lit

from feedlens.frames import create_small_dataframe, store
from feedlens.functions.columns import ColumnOrName
from feedlens.functions.text import words
from feedlens.operators.classification.evaluation import prediction
from feedlens.operators.classification.features import (
    FEATURE_RECIPE,
    N_BUCKETS,
    hash_bucket,
    word_buckets,
)
from feedlens.operators.classification.hinge import PackedExamples, packed_examples
from feedlens.operators.classification.solver import SvmProblem, minimize

REGULARIZATION = 0.01

# Fixed-point scale: margins are summed as integers so they do not depend on word order.
_BILLION = 10**9
_MODEL_SCHEMA = (
    "feature_recipe string, n_buckets int, regularization double, n_examples bigint, "
    "weights array<double>"
)


@dataclass(frozen=True, eq=False)
class TextModel:
    """Per-bucket weights and their training metadata."""

    weights: np.ndarray
    regularization: float = REGULARIZATION
    n_examples: int = 0

    @classmethod
    def untrained(
        cls, regularization: float = REGULARIZATION, n_buckets: int = N_BUCKETS
    ) -> Self:
        return cls(np.zeros(n_buckets), regularization)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written to `folder` by `save` or by a job."""
        row = spark.read.schema(_MODEL_SCHEMA).parquet(f"{folder}/model").first()
        if row is None or row.feature_recipe != FEATURE_RECIPE:
            raise ValueError(
                f"{folder} holds no model for these features: {FEATURE_RECIPE}"
            )
        return cls(np.array(row.weights), row.regularization, row.n_examples)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the weights and their feature settings as the table `<folder>/model`."""
        weights = self.weights.tolist()
        row = (
            FEATURE_RECIPE,
            len(weights),
            self.regularization,
            self.n_examples,
            weights,
        )
        store(create_small_dataframe(spark, [row], _MODEL_SCHEMA), folder, "model")

    @cached_property
    def _margin(self) -> Callable[[ColumnOrName, Column], Column]:
        return make_margin_scorer([self])

    def margin(self, text: ColumnOrName) -> Column:
        """Return the sum of a text's word weights, or null if the text is null."""
        return self._margin(text, lit(0))

    def score(self, df: DataFrame, text: str) -> DataFrame:
        """Add `margin` and `prediction` to a batch or streaming DataFrame, without a shuffle."""
        return df.withColumn("margin", self.margin(text)).withColumn(
            "prediction", prediction()
        )

    def loss(self) -> Column:
        """Return the training objective as an aggregate over `label` and this model's `margin`."""
        hinge = greatest(lit(0.0), 1 - (2 * col("label") - 1) * col("margin"))
        return avg(hinge) + self.regularization / 2 * float(self.weights @ self.weights)


def make_margin_scorer(
    models: Sequence[TextModel],
) -> Callable[[ColumnOrName, Column], Column]:
    """Build a function that maps a text and a model index to the text's margin under that model.

    The weights are broadcast. A literal would be slower to look up and would add a megabyte to
    every plan description that Spark retains, and a streaming query creates one per micro-batch.
    """
    scaled_weights = np.rint([model.weights * _BILLION for model in models]).astype(
        np.int64
    )
    broadcast = SparkSession.active().sparkContext.broadcast(scaled_weights)
    n_buckets = scaled_weights.shape[1]

    @arrow_udf("bigint")
    def sum_weights(buckets: pa.Array, model_idx: pa.Array) -> pa.Array:
        lengths = buckets.value_lengths().fill_null(0).to_numpy()
        idx = buckets.flatten().to_numpy() + np.repeat(
            model_idx.to_numpy() * n_buckets, lengths
        )
        prefix_sums = np.append(0, np.cumsum(broadcast.value.take(idx)))
        ends = np.cumsum(lengths)
        is_null = buckets.is_null().to_numpy(zero_copy_only=False)
        return pa.array(prefix_sums[ends] - prefix_sums[ends - lengths], mask=is_null)

    return (
        lambda text, model_idx: sum_weights(word_buckets(text, n_buckets), model_idx)
        / _BILLION
    )


def _pack_text_examples(
    df: DataFrame, text: str, n_buckets: int
) -> AbstractContextManager[PackedExamples]:
    valid = df.where(col(text).isNotNull() & col("label").isNotNull())
    return packed_examples(
        valid.withColumn("indices", word_buckets(text, n_buckets)), n_buckets
    )


def update_model(model: TextModel, labeled: DataFrame, text: str) -> TextModel:
    """Incrementally train a model on texts with a 0/1 `label`, without rereading earlier data.

    An SVM's weights are a weighted sum of its examples. The contribution of earlier examples is
    held fixed while that of the new ones is optimized. There is no learning rate to tune, and a
    batch's influence is proportional to its size.
    """
    with _pack_text_examples(labeled, text, len(model.weights)) as examples:
        n_new = examples.n_examples
        if n_new == 0:
            return model
        n_total = model.n_examples + n_new
        prior_contribution = model.weights * (model.n_examples / n_total)
        problem = SvmProblem(
            model.regularization * n_total / n_new, anchor=prior_contribution
        )
        [weights] = minimize(examples, [problem])
    return TextModel(weights, model.regularization, n_total)


def fit_svm(
    labeled: DataFrame, text: str, regularization: float = REGULARIZATION
) -> TextModel:
    """Fit a model that predicts the 0/1 `label` from the column `text`."""
    return update_model(TextModel.untrained(regularization), labeled, text)


def fit_svm_models(
    labeled: DataFrame, text: str, problems: Sequence[SvmProblem]
) -> list[TextModel]:
    """Fit one model per problem on labeled rows with a `fold`, sharing passes over the data."""
    with _pack_text_examples(labeled, text, N_BUCKETS) as examples:
        fitted = minimize(examples, problems)
    return [
        TextModel(w, problem.strength)
        for w, problem in zip(fitted, problems, strict=True)
    ]


def word_weights(labeled: DataFrame, text: str, model: TextModel) -> DataFrame:
    """Return each distinct word's occurrence count, bucket and weight, plus the model's `loss`."""
    loss = model.score(labeled, text).select(model.loss()).first()[0]
    return (
        labeled.select(explode(words(text)).alias("word"))
        .groupBy("word")
        .agg(count("*").alias("n_occurrences"))
        .withColumn("bucket", hash_bucket("word", len(model.weights)))
        .withColumn("weight", model.margin("word"))
        .withColumn("loss", lit(loss).cast("double"))
    )
