"""Batch-encode texts to token ids using a `tokenizers` file.

For plain byte-level BPE, each distinct word in a batch is merged once with vectorized operations,
which is many times faster than the library. All other cases fall back to the library.
"""

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from feedlens.llm.common.ragged import Ragged
from feedlens.llm.common.texts import (
    CharacterTable,
    dictionary_encode_words,
    iter_slices,
)
from feedlens.llm.tokens.agenda import MergeRules

_LETTER, _NUMBER, _OTHER, _BLANK = range(4)
_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_LIBRARY_SLICE_BYTES = 2**18


def _byte_characters() -> list[str]:
    """Return the 256-character byte alphabet: visible bytes as is, the rest mapped from U+0100."""
    substitutes = map(chr, range(256, 512))
    latin1 = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in latin1
    ]


def _is_plain(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        model["type"] == "BPE"
        and not any(model.get(option) for option in _MODEL_OPTIONS)
        and all(character in model["vocab"] for character in _byte_characters())
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )


class BatchTokenizer:
    """Batched `Tokenizer.encode(text, add_special_tokens=False)` without truncation or padding."""

    def __init__(self, content: bytes) -> None:
        self._library = Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        config = json.loads(self._library.to_str())
        self._is_plain = _is_plain(config)
        if self._is_plain:
            vocab = config["model"]["vocab"]
            merges = config["model"]["merges"]
            self._rules = MergeRules(
                {
                    (vocab[a], vocab[b]): (rank, vocab[a + b])
                    for rank, (a, b) in enumerate(merges)
                }
            )
            self._byte_ids = np.array(
                [vocab[char] for char in _byte_characters()], np.int32
            )
            self._kinds = CharacterTable(self._kind_of)
            self._added = [
                re.escape(token["content"]) for token in config["added_tokens"]
            ]

    def encode(self, texts: pa.Array) -> Ragged:
        if not self._is_plain:
            return self._encode_by_library(texts)
        data = Ragged.of_binary(texts)
        is_word_start = self._word_starts(data)
        for row in _find_matching_rows(texts, self._added):
            data.with_values(is_word_start)[row][:] = False
        words, word_ids = dictionary_encode_words(data, is_word_start)
        word_bytes = Ragged.of_binary(words)
        fallback_rows = _find_matching_rows(words, ["'", *self._added])
        word_bytes = word_bytes.replace_rows(
            fallback_rows, Ragged.of_rows([()] * len(fallback_rows), np.uint8)
        )
        ids = self._rules.merge(
            word_bytes.with_values(self._byte_ids.take(word_bytes.values))
        )
        ids = ids.replace_rows(
            fallback_rows, self._encode_by_library(words.take(fallback_rows))
        )
        return word_ids.expand(ids)

    def _encode_by_library(self, texts: pa.Array) -> Ragged:
        rows = []
        for batch_slice in iter_slices(texts, _LIBRARY_SLICE_BYTES):
            batch = texts[batch_slice].to_pylist()
            encoded = self._library.encode_batch_fast(batch, add_special_tokens=False)
            rows += [np.array(encoding.ids, np.int32) for encoding in encoded]
        return Ragged.of_rows(rows, np.int32)

    def _kind_of(self, character: str) -> int:
        """Classify a character using the library, whose Unicode version may differ from Python's."""
        split = self._library.pre_tokenizer.pre_tokenize_str
        matches = (
            kind
            for kind, example in _EXAMPLES.items()
            if len(split(example + character)) == 1
        )
        return next(matches, _BLANK)

    def _word_starts(self, texts: Ragged) -> np.ndarray:
        """Return a mask of the pre-tokenizer's word starts, except those caused by apostrophes."""
        data = texts.values
        kinds = self._kinds.of_utf8(texts.values)
        is_start = np.zeros(len(data), bool)
        is_start[1:] = (kinds[1:] != kinds[:-1]) & (data[:-1] != ord("'"))
        is_start[texts.firsts] = False
        # Split off the last whitespace before a word: a space prefixes it, others form their own word.
        last_whitespace = np.flatnonzero(is_start[1:] & (kinds[:-1] == _BLANK))
        is_start[last_whitespace + 1] = data[last_whitespace] != ord(" ")
        while (is_continuation_byte := data[last_whitespace] >> 6 == 0b10).any():
            last_whitespace -= is_continuation_byte
        is_start[last_whitespace] = True
        return is_start


def _find_matching_rows(texts: pa.Array, patterns: list[str]) -> np.ndarray:
    return np.flatnonzero(
        pc.match_substring_regex(texts, "|".join(patterns)) if patterns else []
    )


@lru_cache(maxsize=1)
def load_tokenizer(content: bytes) -> BatchTokenizer:
    """Load a tokenizer from the contents of its JSON file, cached per process."""
    return BatchTokenizer(content)
