"""Document quality scoring by weak supervision, using only built-in Spark functions.

Each rule votes good or bad, or abstains. Expectation-maximization estimates each rule's accuracy on
good and on bad documents from the votes alone (Dawid and Skene, 1979). A document is then
classified by its posterior probability, so a single unreliable rule cannot reject it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat,
    concat_ws,
    exp,
    flatten,
    get,
    greatest,
    length,
    lit,
    md5,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from feedlens.frames import materialize
from feedlens.functions.columns import ColumnOrName, evaluate_once
from feedlens.llm.common.rows import sanitize_text, with_struct_fields
from feedlens.operators.skew import skew_aware_left_join

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Bounds the distinct vote patterns collected to the driver at 3**MAX_RULES.
MAX_RULES = 12

_ASCII_WHITESPACE = r"\x20\x09-\x0D"
_REPEAT_WINDOW_SIZE = 3
_POSITION_MASK = 2**32 - 1
# Priors for rule accuracy on good and on bad documents, and for the fraction of good documents.
# Their pseudo-count is a few documents plus a fraction of the corpus, so that a single-class
# corpus is not split in two.
_PRIOR_ACCURACIES = np.array([[0.98], [0.5]])
_PRIOR_GOOD = 0.8
_PRIOR_DOCUMENTS = 10
_PRIOR_SHARE = 0.02
_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class Rule:
    """A labelling function that compares a ratio of two signals to `good` and `bad` thresholds.

    It abstains strictly between the thresholds, or when the denominator is below `min_evidence`.
    """

    name: str
    numerator: str
    denominator: str
    good: float
    bad: float
    min_evidence: int = 1

    def vote(self) -> Column:
        sign = 1 if self.good < self.bad else -1
        has_evidence = col(self.denominator) >= self.min_evidence
        ratio = sign * when(has_evidence, try_divide(self.numerator, self.denominator))
        votes = when(ratio <= sign * self.good, GOOD).when(
            ratio >= sign * self.bad, BAD
        )
        return votes.otherwise(ABSTAIN)


RULES = (
    Rule("symbols", "n_symbols", "n_words", good=0.02, bad=0.1),
    Rule("punctuation", "n_punctuation", "word_chars", good=0.08, bad=0.12),
    Rule("letterless_words", "n_letterless_words", "n_words", good=0.05, bad=0.2),
    Rule("capitals", "n_capitals", "word_chars", good=0.15, bad=0.4),
    Rule("exclamations", "n_exclamations", "n_words", good=0.03, bad=0.2),
    Rule("repeated_words", "n_repeat_words", "n_words", good=0.2, bad=0.4),
    Rule("repeated_lines", "n_dup_lines", "n_lines", good=0.1, bad=0.4, min_evidence=4),
    Rule(
        "unfinished_lines",
        "n_finished_lines",
        "n_lines",
        good=0.7,
        bad=0.3,
        min_evidence=4,
    ),
    Rule("overlong_words", "word_chars", "n_words", good=8, bad=12),
)


def _find_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array that share a key with an adjacent element."""

    def has_duplicate(element: Column, index: Column) -> Column:
        prev_key, next_key = (
            key(get(sorted_array, index + offset)) for offset in (-1, 1)
        )
        return (key(element) == prev_key) | (key(element) == next_key)

    return F.filter(sorted_array, has_duplicate)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a word trigram that occurs more than once.

    Candidates are found cheaply by sorting integers that pack each trigram's hash and position.
    Only those candidates are then sorted and compared as text.
    """

    def get_window(position: Column) -> list[Column]:
        return [words[position + offset] for offset in range(_REPEAT_WINDOW_SIZE)]

    def encode_window(_: Column, position: Column) -> Column:
        return (
            xxhash64(*get_window(position))
            .bitwiseAND(~_POSITION_MASK)
            .bitwiseOR(position)
        )

    def decode_window(code: Column) -> Column:
        position = code.bitwiseAND(_POSITION_MASK).cast("int")
        return struct(
            concat_ws(" ", *get_window(position)).alias("text"), position.alias("place")
        )

    start_words = F.slice(
        words, 1, greatest(size(words) - (_REPEAT_WINDOW_SIZE - 1), lit(0))
    )
    candidates = evaluate_once(
        sort_array(transform(start_words, encode_window)),
        lambda codes: _find_adjacent_duplicates(
            codes, lambda code: shiftright(code, 32)
        ),
    )
    duplicates = evaluate_once(
        sort_array(transform(candidates, decode_window)),
        lambda windows: _find_adjacent_duplicates(
            windows, lambda window: window["text"]
        ),
    )
    covered_positions = transform(
        duplicates,
        lambda window: array(
            *(window["place"] + n for n in range(_REPEAT_WINDOW_SIZE))
        ),
    )
    return size(array_distinct(flatten(covered_positions)))


def _signals(
    text: Column, words: Column, lines: Column, stripped_text: Column
) -> Column:
    """Build the signals struct. `stripped_text` omits a-z and spaces to keep regex scans short."""

    def count_chars(char_class: str) -> Column:
        return length(stripped_text) - length(
            regexp_replace(stripped_text, f"{char_class}+", "")
        )

    sentence_end = rf"[.!?…。\"”»)][{_ASCII_WHITESPACE}]*+\z"
    letterless_word = rf"[{_ASCII_WHITESPACE}][^\p{{L}}{_ASCII_WHITESPACE}]++(?![^{_ASCII_WHITESPACE}])"
    signals = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_finished_lines": size(
            F.filter(lines, lambda line: line.substr(-8, 8).rlike(sentence_end))
        ),
        "n_punctuation": count_chars(rf"[^\p{{L}}\p{{M}}\p{{N}}{_ASCII_WHITESPACE}]"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_exclamations": count_chars("!"),
        "n_letterless_words": regexp_count(
            concat(lit(" "), text), lit(letterless_word)
        ),
    }
    return struct(
        *(value.cast("bigint").alias(name) for name, value in signals.items())
    )


def with_signals(documents: DataFrame, text: ColumnOrName = "text") -> DataFrame:
    """Add or replace the signal columns used by the rules. All are 0 for null and empty texts.

    Words are delimited by ASCII whitespace. Lines are split on line feeds and counted only if
    they contain a word; `n_dup_lines` counts lines that duplicate an earlier one.
    """

    def compute_signals(sanitized_text: Column) -> Column:
        words = regexp_extract_all(sanitized_text, lit(f"[^{_ASCII_WHITESPACE}]+"), 0)
        lines = F.filter(
            split(sanitized_text, "\n"),
            lambda line: line.rlike(f"[^{_ASCII_WHITESPACE}]"),
        )
        stripped_text = regexp_replace(sanitized_text, "[a-z ]+", "")
        parts = struct(
            words.alias("words"), lines.alias("lines"), stripped_text.alias("marks")
        )
        return evaluate_once(
            parts,
            lambda fields: _signals(
                sanitized_text, fields["words"], fields["lines"], fields["marks"]
            ),
        )

    return with_struct_fields(
        documents, evaluate_once(sanitize_text(text), compute_signals)
    )


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model. `accuracies[0]` is per-rule accuracy on good documents, `[1]` on bad."""

    good_share: float
    accuracies: np.ndarray

    @property
    def _weights(self) -> dict[int, np.ndarray]:
        """The contribution of each rule's vote to the log-odds that a document is good."""
        good_accuracy, bad_accuracy = self.accuracies
        return {
            GOOD: np.log(good_accuracy / (1 - bad_accuracy)),
            BAD: np.log((1 - good_accuracy) / bad_accuracy),
        }

    @property
    def _prior_log_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        evidence = sum(
            (votes == vote) @ weights for vote, weights in self._weights.items()
        )
        return 1 / (1 + np.exp(-self._prior_log_odds - evidence))

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its array of votes."""
        evidence = (
            when(votes[rule_index] == vote, weight).otherwise(0.0)
            for vote, weights in self._weights.items()
            for rule_index, weight in enumerate(weights.tolist())
        )
        return 1 / (1 + exp(-sum(evidence, lit(self._prior_log_odds))))


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the label model from the distinct vote patterns (one per row) and their counts.

    Rules are constrained to be no worse than chance, which prevents label switching.
    """
    pseudo_count = _PRIOR_DOCUMENTS + _PRIOR_SHARE * counts.sum()
    model = LabelModel(_PRIOR_GOOD, np.tile(_PRIOR_ACCURACIES, votes.shape[1]))
    for _ in range(_MAX_ITERATIONS):
        good_counts = counts * model.posteriors(votes)
        bad_counts = counts - good_counts
        correct_votes = np.array(
            [good_counts @ (votes == GOOD), bad_counts @ (votes == BAD)]
        )
        total_votes = np.array([good_counts, bad_counts]) @ (votes != ABSTAIN)
        accuracies = (correct_votes + pseudo_count * _PRIOR_ACCURACIES) / (
            total_votes + pseudo_count
        )
        accuracies[1] = np.maximum(accuracies[1], 1 - accuracies[0])
        max_change = np.abs(accuracies - model.accuracies).max()
        model = LabelModel(
            (good_counts.sum() + pseudo_count * _PRIOR_GOOD)
            / (counts.sum() + pseudo_count),
            accuracies,
        )
        if max_change < 1e-9:
            break
    return model


def assess_quality(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return `key`, the signals, `votes`, `quality`, `base_failed` and `kept` for each document.

    `quality` is the posterior probability. A document is kept if that is at least
    `min_probability`, unless it fails a base filter: under 50 words, or over half of them repeated.

    Texts are read once, without truncation, and only counts are materialized or shuffled. Null and
    empty texts fail the base filters. Every row is scored and counted, even with a null or
    duplicate key. Other columns are dropped, and empty input produces empty output.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be between 1 and {MAX_RULES} rules")
    signals = with_signals(documents.select(key, text).toDF("id", "text")).drop("text")
    votes = array(*(rule.vote() for rule in rules))
    with_votes = materialize(signals.withColumn("votes", votes), "votes")
    pattern_counts = sorted(with_votes.groupBy("votes").count().collect())
    model = fit_label_model(
        np.reshape([pattern for pattern, _ in pattern_counts], (-1, len(rules))),
        np.array([count for _, count in pattern_counts]),
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return (
        with_votes.withColumn("quality", model.posterior(col("votes")))
        .withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)
        .withColumn("kept", ~col("base_failed") & (col("quality") >= min_probability))
        .withColumnRenamed("id", key)
    )


def filter_high_quality_documents(
    documents: DataFrame,
    text: str = "text",
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Keep rows whose text passes `assess_quality`, with all columns. No ID column is required."""
    digest = unhex(md5(sanitize_text(text))).alias("digest")
    texts = documents.select(digest, col(text).alias("text"))
    assessed = assess_quality(texts, "digest", "text", rules, min_probability)
    rejected = assessed.where(~col("kept")).select("digest", "kept").distinct()
    rejected = materialize(rejected, "rejected")
    joined = skew_aware_left_join(
        documents.select(digest, struct("*").alias("row")), rejected, "digest"
    )
    return joined.where(col("kept").isNull()).select("row.*")
