"""Score deobfuscated texts with a lexicon learned from labelled documents.

The lexicon is a noisy-OR model: each word or stem has an independent probability of making a text
toxic. A toxic term therefore contributes the same regardless of document length.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, exp

from feedlens.frames import materialize
from feedlens.functions.columns import ColumnOrName
from feedlens.llm.common.ragged import Ragged
from feedlens.llm.common.rows import balanced_sample, sanitize_text
from feedlens.llm.common.tasks import (
    Columns,
    map_batches,
    split_text_batches,
    with_text_columns,
)
from feedlens.llm.jaccard.shingles import build_shingle_sets
from feedlens.llm.toxicity.language_model import (
    CharacterModel,
    fit_character_model,
    dictionary_encode_letter_runs,
)
from feedlens.llm.toxicity.lattice import restore, restore_tokens
from feedlens.session import task_count
from feedlens.storage import brief_scratch

MAX_EXAMPLES = 20_000
MAX_TERMS = 5_000
STEM_LENGTHS = (4, 5, 6, 7, 8)
# Priors: the fraction of terms that are toxic, and how many times as likely such a term is in a
# toxic text as in a clean one. The resulting estimate gets a pseudo-count of half a text.
_TOXIC_TERM_SHARE = 1e-5
_TOXIC_TERM_LIFT = 100
_PRIOR_TEXTS = 0.5
_MIN_POSTERIOR = 0.05
_EM_STEPS = 100
_DEFAULT_LEAK = 0.01


def _extract_terms(words: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the distinct terms and each word's term ids: the word and stems such as "insul*"."""
    lengths = pc.utf8_length(words).to_numpy()
    length_masks = lengths >= np.array([1, *STEM_LENGTHS])[:, None]
    stems = (
        pc.utf8_replace_slice(words.filter(mask), length, 2**31, "*")
        for length, mask in zip(STEM_LENGTHS, length_masks[1:], strict=True)
    )
    terms = pa.concat_arrays(
        [words.filter(length_masks[0]), *stems]
    ).dictionary_encode()
    term_ids = np.zeros(length_masks.shape, np.int32)
    term_ids[length_masks] = terms.indices
    word_terms = Ragged(
        term_ids.T.ravel(), np.arange(len(words) + 1) * len(length_masks)
    )
    return terms.dictionary, word_terms.where(length_masks.T.ravel())


def _deduplicate_within_rows(rows: Ragged) -> Ragged:
    return Ragged.of_pairs(rows.row_numbers, rows.values, len(rows))


def _lookup_terms(texts: pa.Array, lexicon: pa.Array) -> Ragged:
    """Return the `lexicon` indices of the terms found in each text."""
    words, word_ids = dictionary_encode_letter_runs(texts)
    prefixes, lexicon_prefixes = (
        pc.utf8_slice_codeunits(arr, 0, STEM_LENGTHS[0]) for arr in (words, lexicon)
    )
    terms, word_terms = _extract_terms(
        pc.if_else(pc.is_in(prefixes, lexicon_prefixes), words, "")
    )
    indices = pc.index_in(terms, lexicon).fill_null(-1).to_numpy()[word_terms.values]
    return _deduplicate_within_rows(
        word_ids.expand(word_terms.with_values(indices).where(indices >= 0))
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR classifier. `leak` is the probability that a text matching no terms is toxic."""

    characters: CharacterModel
    terms: pa.Array
    chances: np.ndarray
    leak: float

    def score(self, documents: DataFrame, text: ColumnOrName = "text") -> DataFrame:
        """Add `score`, the toxicity probability, and `terms`, the sorted matching lexicon terms.

        Texts are deobfuscated and scored without truncation. Null and empty texts score `leak`.
        All rows (including duplicates) and other columns are preserved; existing `score` and
        `terms` columns are overwritten. Empty input yields empty output.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        def score_batch(texts: pa.Array) -> Columns:
            model = broadcast_model.value
            tokens, token_ids = restore_tokens(texts, model.characters)
            matches = _deduplicate_within_rows(
                token_ids.expand(_lookup_terms(tokens.to_strings(), model.terms))
            )
            terms = pa.ListArray.from_arrays(
                matches.offsets, model.terms.take(matches.values)
            )
            return _noisy_or(matches, model.chances, model.leak), terms

        return with_text_columns(
            documents, text, score_batch, "score double, terms array<string>"
        )


def deobfuscate(
    documents: DataFrame, char_model: CharacterModel, text: ColumnOrName = "text"
) -> DataFrame:
    """Add or replace `restored`: the full text, lowercased and deobfuscated, or empty if null."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(char_model)
    return with_text_columns(
        documents,
        text,
        lambda texts: [restore(texts, broadcast_model.value)],
        "restored string",
    )


def _noisy_or(matches: Ragged, probs: np.ndarray, leak: float) -> np.ndarray:
    log_prob_clean = np.bincount(
        matches.row_numbers, np.log1p(-probs)[matches.values], len(matches)
    )
    return 1 - (1 - leak) * np.exp(log_prob_clean)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in split_text_batches(batches):
        words, word_ids = dictionary_encode_letter_runs(batch["text"])
        terms, word_terms = _extract_terms(words)
        doc_terms = _deduplicate_within_rows(
            _deduplicate_within_rows(word_ids).expand(word_terms)
        )
        is_toxic = batch["toxic"].to_numpy()[doc_terms.row_numbers]
        yield terms, np.bincount(doc_terms.values), np.bincount(
            doc_terms.values, is_toxic
        )


def _log_odds_of_toxic_term(toxic_fraction: float) -> Column:
    """Return the posterior log-odds that a term is toxic rather than neutral, given its counts."""
    log_normalizer = math.log(1 + toxic_fraction * (_TOXIC_TERM_LIFT - 1))
    log_likelihood_ratio = (
        col("n_toxic") * math.log(_TOXIC_TERM_LIFT) - col("n_texts") * log_normalizer
    )
    return log_likelihood_ratio + math.log(_TOXIC_TERM_SHARE)


def _fit_term_probabilities(
    toxic_matches: Ragged, doc_freqs: np.ndarray, priors: np.ndarray, n_texts: int
) -> tuple[np.ndarray, float]:
    """Fit the noisy-OR by expectation-maximization, attributing each toxic label to its terms."""
    probs, leak = priors, _DEFAULT_LEAK
    for _ in range(_EM_STEPS):
        inv_likelihood = 1 / _noisy_or(toxic_matches, probs, leak)
        expected_counts = probs * np.bincount(
            toxic_matches.values,
            inv_likelihood[toxic_matches.row_numbers],
            len(doc_freqs),
        )
        probs = (expected_counts + _PRIOR_TEXTS * priors) / (doc_freqs + _PRIOR_TEXTS)
        leak = (leak * inv_likelihood.sum() + _DEFAULT_LEAK) / (n_texts + 1)
    return probs, float(leak)


def _fit_lexicon(
    examples: DataFrame, max_terms: int
) -> tuple[pa.Array, np.ndarray, float]:
    """Learn the terms, their probabilities and the leak from deobfuscated texts and `toxic` labels."""
    n_texts, n_toxic = examples.agg(count("*"), F.sum("toxic")).first()
    if not n_toxic:
        return pa.array([], pa.string()), np.zeros(0), _DEFAULT_LEAK
    counts = map_batches(
        examples, _count_terms, "term string, n_texts bigint, n_toxic bigint"
    )
    candidates = (
        counts.groupBy("term")
        .agg(F.sum("n_texts").alias("n_texts"), F.sum("n_toxic").alias("n_toxic"))
        .withColumn("log_odds", _log_odds_of_toxic_term(n_toxic / n_texts))
        .withColumn("precision", col("n_toxic") / (col("n_texts") + 1))
        .withColumn("belief", col("precision") / (1 + exp(-col("log_odds"))))
        .where(col("belief") >= _MIN_POSTERIOR)
        .orderBy(desc("log_odds"), "term")
        .limit(max_terms)
        .toArrow()
        .sort_by("term")
    )
    terms = candidates["term"].combine_chunks()
    toxic_examples = with_text_columns(
        examples.where(col("toxic") == 1),
        "text",
        lambda texts: [_lookup_terms(texts, terms).to_lists()],
        "held array<int>",
    )
    toxic_matches = Ragged.of_lists(
        toxic_examples.select("held").toArrow()["held"].combine_chunks()
    )
    doc_freqs = candidates["n_texts"].to_numpy()
    priors = candidates["belief"].to_numpy()
    return terms, *_fit_term_probabilities(toxic_matches, doc_freqs, priors, n_texts)


def _compute_minhashes(texts: pa.Array) -> Columns:
    """Compute one MinHash per text. Near-duplicates usually get the same value."""
    return [
        [
            row.view(np.int64).min(initial=2**63 - 1)
            for row in build_shingle_sets(texts, 5)
        ]
    ]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit the character model on all documents and the lexicon on the labelled ones.

    `labels` has the columns `key` and `label` (1 for toxic, 0 for clean). At most `max_examples`
    are sampled, half per class, and the lexicon has at most `max_terms` terms. Rows with a null key
    or any other label are ignored. A duplicate id is toxic if any of its rows is. Texts are
    deduplicated so that rare words in a repeated text are not learned as toxic terms. Without toxic
    examples, every text scores 0.01.
    """
    spark = documents.sparkSession
    char_model = fit_character_model(documents, text)
    doc_labels = labels.select(
        col(key).alias("id"), col(label).cast("int").alias("toxic")
    )
    doc_labels = doc_labels.dropna().where(col("toxic").isin(0, 1)).groupBy("id")
    doc_labels = doc_labels.agg(F.max("toxic").cast("string").alias("label"))
    sampled, _ = balanced_sample(doc_labels, max_examples)
    texts = documents.select(col(key).alias("id"), sanitize_text(text).alias("text"))
    labelled = texts.join(broadcast(sampled), "id").withColumn(
        "toxic", col("label").cast("int")
    )
    examples = (
        with_text_columns(labelled, "text", _compute_minhashes, "minhash bigint")
        .groupBy("minhash", "toxic")
        .agg(F.min("text").alias("text"))
        .repartition(task_count(spark))
    )
    restored = deobfuscate(examples, char_model).select(
        col("restored").alias("text"), "toxic"
    )
    with brief_scratch(spark):
        lexicon = _fit_lexicon(materialize(restored, "restored"), max_terms)
        return ToxicityModel(char_model, *lexicon)
