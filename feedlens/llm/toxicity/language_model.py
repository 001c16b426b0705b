"""A character 4-gram language model trained on the words in the corpus."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import ColumnOrName
from feedlens.llm.common.hashing import hash_buckets
from feedlens.llm.common.ragged import Ragged
from feedlens.llm.common.rows import sanitize_text
from feedlens.llm.common.tasks import Columns, map_batches, split_text_batches
from feedlens.llm.common.texts import (
    CharacterTable,
    code_points,
    dictionary_encode_words,
    encode_utf8,
)

NGRAM_ORDER = 4
# A symbol is a letter's code point truncated to 16 bits. A state packs the last three symbols,
# with the most recent in the lowest bits.
BOUNDARY_SYMBOL = 0
START_STATE = 0
_SYMBOL_BITS = 16
_STATE_MASK = 2 ** (_SYMBOL_BITS * (NGRAM_ORDER - 1)) - 1
_TABLE_BITS = 18
_TABLES_SHAPE = NGRAM_ORDER, 2, 2**_TABLE_BITS
# Pseudo-count given to the next lower-order estimate, and the probability of an unseen letter.
_SMOOTHING = 20.0
_UNSEEN_PROBABILITY = 1e-3

IS_LETTER = CharacterTable(str.isalpha)


def to_symbols(codepoints: np.ndarray) -> np.ndarray:
    return (codepoints & (2**_SYMBOL_BITS - 1)).astype(
        np.int64
    ) * IS_LETTER.of_points(codepoints)


def advance(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return np.where(
        symbols == BOUNDARY_SYMBOL,
        START_STATE,
        (states << _SYMBOL_BITS | symbols) & _STATE_MASK,
    )


def _iter_count_indices(
    states: np.ndarray, symbols: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the context and n-gram hash buckets for each context length, starting from 0."""
    for length in range(NGRAM_ORDER):
        contexts = states & (2 ** (_SYMBOL_BITS * length) - 1)
        yield hash_buckets(contexts, _TABLE_BITS), hash_buckets(
            contexts << _SYMBOL_BITS | symbols, _TABLE_BITS
        )


@dataclass(frozen=True)
class CharacterModel:
    """Hashed n-gram counts, which take 8 MB regardless of corpus size."""

    tables: np.ndarray

    def cost(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the negative log-probability of each symbol. Repeated boundaries have zero cost."""
        probs = np.full(len(states), _UNSEEN_PROBABILITY, np.float32)
        for (context_counts, ngram_counts), (context, ngram) in zip(
            self.tables, _iter_count_indices(states, symbols)
        ):
            probs = (ngram_counts.take(ngram) + _SMOOTHING * probs) / (
                context_counts.take(context) + _SMOOTHING
            )
        is_repeated_boundary = (states == START_STATE) & (symbols == BOUNDARY_SYMBOL)
        return np.where(is_repeated_boundary, 0, -np.log(np.clip(probs, 1e-30, 1)))


def dictionary_encode_letter_runs(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Return the distinct letter runs and each text's indices into them. One run may be empty."""
    data = Ragged.of_binary(texts)
    is_letter = IS_LETTER.of_utf8(data.values).view(bool)
    is_word_start = is_letter.copy()
    is_word_start[1:] &= ~is_letter[:-1]
    tokens, token_ids = dictionary_encode_words(data, is_word_start)
    codepoints = code_points(tokens)
    letters = encode_utf8(codepoints.where(IS_LETTER.of_points(codepoints.values)))
    words = letters.to_strings().dictionary_encode()
    return words.dictionary, token_ids.with_values(
        words.indices.to_numpy()[token_ids.values]
    )


def _add_counts(texts: pa.Array, tables: np.ndarray) -> None:
    words, word_ids = dictionary_encode_letter_runs(pc.utf8_lower(texts))
    codepoints = code_points(words)
    symbols = np.insert(
        to_symbols(codepoints.values), codepoints.offsets[1:], BOUNDARY_SYMBOL
    )
    counts = np.repeat(
        np.bincount(word_ids.values, minlength=len(words)), codepoints.lengths + 1
    )
    states = np.full(len(symbols), START_STATE)
    for _ in range(NGRAM_ORDER - 1):
        states[1:] = advance(states, symbols)[:-1]
    counts[(states == START_STATE) & (symbols == BOUNDARY_SYMBOL)] = 0
    for table_pair, bucket_pair in zip(
        tables, _iter_count_indices(states, symbols), strict=True
    ):
        for table, buckets in zip(table_pair, bucket_pair, strict=True):
            table += np.bincount(buckets, counts, len(table))


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    tables = np.zeros(_TABLES_SHAPE)
    for batch in split_text_batches(batches):
        _add_counts(batch["text"], tables)
    nonzero_indices = np.flatnonzero(tables)
    yield nonzero_indices, tables.take(nonzero_indices)


def fit_character_model(
    documents: DataFrame, text: ColumnOrName = "text"
) -> CharacterModel:
    """Fit the model on the lowercased words of all documents. Each task emits one bounded table."""
    texts = documents.select(sanitize_text(text).alias("text"))
    counts = map_batches(texts, _count_partition, "place int, uses double")
    totals = (
        counts.groupBy("place").agg(F.sum("uses").cast("float").alias("uses")).toArrow()
    )
    tables = np.zeros(_TABLES_SHAPE, np.float32)
    tables.put(totals["place"].to_numpy(), totals["uses"].to_numpy())
    return CharacterModel(tables)
