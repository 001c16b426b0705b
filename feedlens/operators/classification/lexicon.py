"""Lexicon-based sentiment scoring: a text's margin is the exact sum of its word weights."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    transform,
    when,
)

from feedlens.frames import is_within_size_limit, materialize
from feedlens.functions.columns import nested_literal
from feedlens.functions.text import words
from feedlens.operators.classification.evaluation import prediction
from feedlens.operators.skew import skew_aware_left_join

MARGIN_TYPE = "decimal(18,3)"
TOTAL_MARGIN_TYPE = "decimal(28,3)"
# Lexicons up to this size (about 60,000 terms) are inlined in the query plan as a literal.
MAX_INLINE_BYTES = 2 * 2**20
_TERMS_PER_BUCKET = 4


class Lexicon:
    """A text scorer backed by a table of `term` and `weight`.

    A small lexicon uses an inline lookup with no join or shuffle, so it also supports streaming.
    A larger one is joined to the tokenized text, with the same result.
    """

    def __init__(
        self, weights: DataFrame, max_inline_bytes: int = MAX_INLINE_BYTES
    ) -> None:
        self.weights = weights.where(col("term") != "").select(
            col("term").alias("word"), "weight"
        )
        self._thousandths = self.weights.select(
            "word", (col("weight") * 1000).cast("bigint").alias("thousandths")
        )
        self.is_inline = is_within_size_limit(self.weights, max_inline_bytes)
        if self.is_inline:
            self._shelves, self._n_shelves = self._shelve()

    def score(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add `margin`, `prediction` and `is_matched` (whether any word is in the lexicon)."""
        summed = (
            self._look_up(df, text_col) if self.is_inline else self._join(df, text_col)
        )
        total = col("_thousandths")
        margin = (coalesce(total, lit(0)).cast("decimal(18,0)") / 1000).cast(
            MARGIN_TYPE
        )
        return summed.withColumn("margin", margin).select(
            *df.columns, "margin", prediction(), total.isNotNull().alias("is_matched")
        )

    def _shelve(self) -> tuple[Column, int]:
        """Bucket the lexicon into small maps by word hash, since Spark map lookups are linear."""
        entries = self._thousandths.withColumn("hash", F.hash("word")).collect()
        buckets: list[dict[str, int]] = [
            {} for _ in range(len(entries) // _TERMS_PER_BUCKET + 1)
        ]
        for word, scaled_weight, word_hash in entries:
            buckets[word_hash % len(buckets)][word] = scaled_weight
        return nested_literal(buckets, "array<map<string, bigint>>"), len(buckets)

    def _look_up(self, df: DataFrame, text_col: str) -> DataFrame:
        weights = transform(
            words(text_col),
            lambda word: self._shelves[pmod(F.hash(word), self._n_shelves)][word],
        )
        # Like the aggregate `sum`, this ignores nulls and returns null if no other values remain.
        total = aggregate(
            weights, lit(None).cast("bigint"), lambda acc, x: coalesce(acc + x, acc, x)
        )
        return df.withColumn("_thousandths", total)

    def _join(self, df: DataFrame, text_col: str) -> DataFrame:
        # Materialize the generated IDs so they are consistent on both sides of the join.
        with_ids = materialize(
            df.withColumn("row_id", monotonically_increasing_id()), "rows"
        )
        occurrences = with_ids.select("row_id", explode(words(text_col)).alias("word"))
        totals = (
            skew_aware_left_join(occurrences, self._thousandths, "word")
            .groupBy("row_id")
            .agg(F.sum("thousandths").alias("_thousandths"))
        )
        return with_ids.join(totals, "row_id", "left")


def error_stats_by_word(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each word's weight, with label and error counts for the reviews that contain it."""
    label = col("label")
    predicted = col("prediction")
    counts = {
        "n_reviews": F.count("*"),
        "n_positive": count_if(label == 1),
        "n_false_pos": count_if(predicted > label),
        "n_false_neg": count_if(predicted < label),
    }
    return (
        lexicon.score(reviews.select("sentence", "label"), "sentence")
        .select(
            label, predicted, explode(array_distinct(words("sentence"))).alias("word")
        )
        .where(col("word") != "")
        .groupBy("word")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .join(lexicon.weights, "word", "left")
        .select("word", "weight", *counts)
    )


def audit_terms(
    lexicon: Lexicon, model_weights: DataFrame, min_weight: float = 0.1
) -> DataFrame:
    """Compare a lexicon with a model's fitted `weight` for each `word` in a set of reviews.

    Every lexicon term gets a `verdict`: `unused` if no review contains it, `unclear` if its
    absolute fitted weight is below `min_weight`, and otherwise `confirmed` or `contradicted`,
    depending on whether the signs agree. Words outside the lexicon that meet the threshold are
    added as `missing`.
    """
    lexicon_weight = col("listed_weight")
    fitted_weight = col("fitted_weight")
    meets_threshold = F.abs(fitted_weight) >= min_weight
    verdict = (
        when(lexicon_weight.isNull(), "missing")
        .when(fitted_weight.isNull(), "unused")
        .when(~meets_threshold, "unclear")
        .when(lexicon_weight * fitted_weight > 0, "confirmed")
        .otherwise("contradicted")
    )
    n_occurrences = coalesce("n_occurrences", lit(0)).alias("n_occurrences")
    return (
        lexicon.weights.withColumnRenamed("weight", "listed_weight")
        .join(
            model_weights.withColumnRenamed("weight", "fitted_weight"), "word", "full"
        )
        .where(lexicon_weight.isNotNull() | meets_threshold)
        .select(
            "word",
            n_occurrences,
            lexicon_weight,
            fitted_weight,
            verdict.alias("verdict"),
        )
    )
