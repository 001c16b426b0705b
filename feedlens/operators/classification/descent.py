"""A linear SVM with one weight per word, trained by full-batch subgradient descent.

Training uses no feature hashing, sampling or solver heuristics, so the weights are reproducible on
any cluster. Iteration t adds (g - regularization * w) / sqrt(t) to the weights w, where g is the
sum of y * x over the reviews with y * (w . x) < 1, divided by the total number of reviews.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, pmod, sqrt, xxhash64

from feedlens.frames import cached, is_within_size_limit, store, estimate_num_partitions
from feedlens.functions.text import words
from feedlens.operators.classification.hinge import (
    WeightBounds,
    PackedExamples,
    packed_examples,
)
from feedlens.operators.classification.svm import REGULARIZATION
from feedlens.operators.skew import MAX_BROADCAST_BYTES
from feedlens.storage import create_scratch_dir

Values = TypeVar("Values", np.ndarray, Column)

# Starting a stage costs two full passes over the reviews, amortized over this many iterations.
_MIN_STAGE_LENGTH = 8
# Padding around each weight's predicted range, as a fraction of the largest predicted change.
_BOUNDS_PADDING = 0.03


@dataclass(frozen=True)
class DescentConfig:
    """The update rule and stopping criteria for subgradient descent."""

    regularization: float = REGULARIZATION
    tolerance: float = 0.001
    max_iterations: int = 100_000

    def change(
        self, iteration: int, weights: Values, mean_neg_gradient: Values
    ) -> Values:
        """Return the weight update for the given iteration."""
        return (mean_neg_gradient - self.regularization * weights) / math.sqrt(
            iteration
        )

    def is_done(self, iteration: int, update_norm: float, weights_norm: float) -> bool:
        converged = iteration >= 2 and update_norm < self.tolerance * max(
            1.0, weights_norm
        )
        return converged or iteration >= self.max_iterations


def _estimate_weight_bounds(weights: np.ndarray, delta: np.ndarray) -> WeightBounds:
    """Return padded bounds covering the range from `weights` to `weights + delta`."""
    padding = _BOUNDS_PADDING * np.abs(delta).max(initial=0)
    return WeightBounds(
        weights + np.minimum(delta, 0) - padding,
        weights + np.maximum(delta, 0) + padding,
    )


def _train_in_stages(
    packed: PackedExamples, rules: DescentConfig
) -> tuple[np.ndarray, int]:
    """Train in stages, scanning only the reviews that can cross the margin during each stage.

    Each stage extrapolates weight bounds from the previous stage's rate of change; the cumulative
    step size grows as sqrt(iteration). A bad estimate causes full scans but does not affect the
    resulting weights.
    """
    weights = velocity = np.zeros(len(packed.frequencies))
    iteration = 0
    while True:
        start_weights = weights
        start_iter = iteration
        end_iter = iteration + max(_MIN_STAGE_LENGTH, iteration // 2)
        bounds = _estimate_weight_bounds(
            weights, velocity * (math.sqrt(end_iter) - math.sqrt(start_iter))
        )
        with (
            packed.pulls_within(bounds) if start_iter else nullcontext(packed.pull)
        ) as compute_neg_gradient:
            while iteration < (
                end_iter if bounds.hold(weights) else start_iter + _MIN_STAGE_LENGTH
            ):
                iteration += 1
                update = rules.change(
                    iteration,
                    weights,
                    compute_neg_gradient(weights) / max(packed.n_examples, 1),
                )
                weights = weights + update
                if rules.is_done(
                    iteration, np.linalg.norm(update), np.linalg.norm(weights)
                ):
                    return weights, iteration
        velocity = (weights - start_weights) / (
            math.sqrt(iteration) - math.sqrt(start_iter)
        )


def _train_with_broadcast(
    examples: DataFrame, vocabulary: DataFrame, rules: DescentConfig
) -> tuple[DataFrame, int]:
    """Train with the weights in a single array. Each iteration scans the cached blocks once."""
    spark = examples.sparkSession
    sorted_vocab = vocabulary.toArrow().sort_by("word")["word"]
    broadcast_vocab = spark.sparkContext.broadcast(sorted_vocab.to_pylist())

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_to_index = {
            word: index for index, word in enumerate(broadcast_vocab.value)
        }
        for batch in batches:
            encoded = batch["words"].values.dictionary_encode()
            vocab_indices = [
                word_to_index[word] for word in encoded.dictionary.to_pylist()
            ]
            flat_indices = pa.array(vocab_indices, pa.int32()).take(encoded.indices)
            indices = pa.ListArray.from_arrays(batch["words"].offsets, flat_indices)
            yield pa.record_batch([batch["label"], indices], ["label", "indices"])

    indexed = examples.mapInArrow(encode_words, "label int, indices array<int>")
    with packed_examples(indexed, len(sorted_vocab)) as packed:
        weights, iteration = _train_in_stages(packed, rules)
    broadcast_vocab.destroy()
    result = pa.table({"word": sorted_vocab, "weight": weights})
    return spark.createDataFrame(result, "word string, weight double"), iteration


@contextmanager
def _join_based_subgradient(
    examples: DataFrame,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that maps a weights DataFrame to the negative hinge-loss subgradient.

    Its `pull` column is each word's sum of y * x over the reviews that violate the margin. Word
    counts are cached twice, partitioned by salted word and by review. Neither join reshuffles
    them, so each iteration shuffles only partial sums.
    """
    n_partitions = estimate_num_partitions(examples)
    counts = (
        examples.repartition(n_partitions, "line_id")
        .select("line_id", "label", explode("words").alias("word"))
        .groupBy("line_id", "word")
        .agg(F.sum(2 * col("label") - 1).alias("signed_count"))
    )
    salt = pmod(xxhash64("line_id"), lit(8 * n_partitions))
    with (
        cached(counts) as by_review,
        cached(
            by_review.withColumn("salt", salt).repartition(n_partitions, "word", "salt")
        ) as by_word,
        cached(by_word.select("word", "salt").distinct()) as salts,
    ):

        def compute_neg_gradient(weights: DataFrame) -> DataFrame:
            margin_violations = (
                by_word.join(salts.join(weights, "word"), ["word", "salt"])
                .groupBy("line_id")
                .agg(F.sum(col("signed_count") * col("weight")).alias("agreement"))
                .where(col("agreement") < 1)
            )
            violating_counts = by_review.join(margin_violations, "line_id", "left_semi")
            return violating_counts.groupBy("word").agg(
                F.sum("signed_count").alias("pull")
            )

        yield compute_neg_gradient


def _train_with_joins(
    examples: DataFrame, vocabulary: DataFrame, rules: DescentConfig
) -> tuple[DataFrame, int]:
    """Train with weights in a DataFrame of any size, written each iteration to truncate lineage."""
    scratch_dir = create_scratch_dir(examples.sparkSession, "weights")
    mean_neg_gradient = coalesce("pull", lit(0)) / examples.count()
    norms = [sqrt(F.sum(col(name) ** 2)) for name in ("change", "weight")]
    weights = vocabulary.withColumn("weight", lit(0.0))
    iteration = 0
    done = False
    with _join_based_subgradient(examples) as compute_neg_gradient:
        while not done:
            iteration += 1
            update = rules.change(iteration, col("weight"), mean_neg_gradient)
            new_weights = weights.join(
                compute_neg_gradient(weights), "word", "left"
            ).select(
                "word", update.alias("change"), (col("weight") + update).alias("weight")
            )
            new_weights = store(new_weights, scratch_dir, f"slot-{iteration % 2}")
            done = rules.is_done(iteration, *new_weights.select(norms).first())
            weights = new_weights.drop("change")
    return weights, iteration


def train_gradient_descent(
    reviews: DataFrame,
    rules: DescentConfig | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Train on `sentence` and `label`; return one row per `word` with `weight` and `n_iterations`.

    The weights are broadcast if the vocabulary is small enough, and joined otherwise.
    """
    examples = reviews.select("line_id", "label", words("sentence").alias("words"))
    with cached(
        examples.select(explode("words").alias("word")).distinct()
    ) as vocabulary:
        can_broadcast = is_within_size_limit(vocabulary, max_broadcast_bytes)
        train = _train_with_broadcast if can_broadcast else _train_with_joins
        weights, n_iterations = train(examples, vocabulary, rules or DescentConfig())
    return weights.withColumn("n_iterations", lit(n_iterations))
