"""Encode and decode text with a SentencePiece BPE model.

The model must use byte fallback and apply no normalization other than adding a leading space, as
is the case for most language models. Other models are rejected.

Each function preserves all rows (including duplicates) and all other columns (including nulls).
Existing columns with the same name as an output are overwritten. Empty input yields empty output.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact
from sentencepiece import SentencePieceProcessor

from feedlens.functions.columns import ColumnOrName
from feedlens.llm.common.ragged import Ragged, lengths_to_offsets
from feedlens.llm.common.tasks import Columns, with_computed_columns, with_text_columns
from feedlens.llm.common.texts import (
    CharacterTable,
    code_points,
    dictionary_encode_words,
    encode_utf8,
)
from feedlens.llm.tokens.agenda import MergeRules

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_SPACE = ord(" ")
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
_NORMALIZATION_PROBE = "A  \N{LATIN SMALL LIGATURE FI}\t\n "
# Larger slices contain more duplicate words, which lowers the encoding cost per word.
_SLICE_BYTES = 6 * 2**20
_WORDS_PER_CHECK = 32


class SentencePieceCodec:
    """Batch encoder and decoder for a SentencePiece model."""

    def __init__(self, content: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=content)
        self._size = processor.get_piece_size()
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        normalized = processor.normalize(_NORMALIZATION_PROBE).replace(_SPACE_MARK, " ")
        if (
            normalized != f" {_NORMALIZATION_PROBE}"
            or processor.unk_id() in self._byte_ids
        ):
            raise ValueError(
                "the model must fall back to bytes and must not normalize text"
            )

        surfaces = {
            int(token_id): bytes([byte]) for byte, token_id in enumerate(self._byte_ids)
        }
        self._ids: dict[str, int] = {}
        for token_id in range(self._size):
            if processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces[token_id] = processor.decode([token_id]).encode()
            elif token_id not in surfaces:
                piece = processor.id_to_piece(token_id).replace(_SPACE_MARK, " ")
                self._ids[piece], surfaces[token_id] = token_id, piece.encode()
        self._surfaces = Ragged.of_binary(
            pa.array(map(surfaces.get, range(self._size)))
        )
        self._opens_word = np.zeros(self._size, bool)
        self._opens_word[
            [token_id for piece, token_id in self._ids.items() if piece[0] == " "]
        ] = True
        self._symbols = CharacterTable(self._symbol)
        self._rules = self._merge_rules()

    def _symbol(self, piece: str) -> int | None:
        """Return a piece's id. Out-of-vocabulary characters map to vocabulary size + code point."""
        return self._ids.get(
            piece, self._size + ord(piece) if len(piece) == 1 else None
        )

    def _merge_rules(self) -> MergeRules:
        """Build a merge rule for each symbol pair that forms a piece, ranked by the piece's score."""
        if any(" " in piece.lstrip(" ") for piece in self._ids):
            raise ValueError("the model's pieces must not reach across words")
        scores = np.array(
            [self._library.get_score(token_id) for token_id in self._ids.values()]
        )
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        rules = {}
        for (piece, token_id), rank in zip(self._ids.items(), ranks, strict=True):
            for split_pos in range(1, len(piece)):
                pair = self._symbol(piece[:split_pos]), self._symbol(piece[split_pos:])
                if None not in pair:
                    rules[pair] = rank, token_id
        return MergeRules(rules)

    def encode(self, texts: pa.Array, verify: bool = True) -> Ragged:
        prefixed = pc.utf8_replace_slice(
            pc.replace_substring(texts, _SPACE_MARK, " "), 0, 0, " "
        )
        data = Ragged.of_binary(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        is_word_start = data.values == _SPACE
        is_word_start[1:] &= data.values[:-1] != _SPACE
        words, word_ids = dictionary_encode_words(data, is_word_start)
        codepoints = code_points(words)
        symbols = self._rules.merge(
            codepoints.with_values(self._symbols.of_points(codepoints.values))
        )
        ids = self._fall_back_to_bytes(symbols)
        if verify:
            self._verify(Ragged.of_binary(words), ids)
        return word_ids.expand(ids)

    def _fall_back_to_bytes(self, symbols: Ragged) -> Ragged:
        is_unknown = symbols.values >= self._size
        if not is_unknown.any():
            return symbols
        codepoints = symbols.values[is_unknown] - self._size
        utf8_bytes = encode_utf8(Ragged(codepoints, np.arange(len(codepoints) + 1)))
        widths = np.ones(len(is_unknown), np.int64)
        widths[is_unknown] = utf8_bytes.lengths
        ids = np.repeat(symbols.values, widths)
        ids[ids >= self._size] = self._byte_ids[utf8_bytes.values]
        return Ragged(ids, lengths_to_offsets(widths)[symbols.offsets])

    def _verify(self, words: Ragged, ids: Ragged) -> None:
        """Check encoding and decoding against the library in small batches, skipping lone spaces."""
        rows_to_check = np.flatnonzero(words.lengths > 1)
        words = words.take(rows_to_check)
        ids = ids.take(rows_to_check)
        after_spaces = np.flatnonzero(words.values[words.offsets[1:] - 1] == _SPACE) + 1
        bounds = np.union1d(
            [*range(0, len(words), _WORDS_PER_CHECK), len(words)], after_spaces
        )
        phrases = Ragged(words.values, words.offsets[bounds]).to_strings().to_pylist()
        actual = Ragged(ids.values, ids.offsets[bounds])
        for phrase, row, decoded in zip(
            phrases, actual, self.decode(actual).to_pylist(), strict=True
        ):
            expected = self._library.encode(phrase[1:])
            if expected != row.tolist() or self._library.decode(expected) != decoded:
                raise ValueError(
                    "the sentencepiece library disagrees; is this a BPE model?"
                )

    def decode(self, ids: Ragged) -> pa.Array:
        if ids.values.min(initial=0) < 0 or ids.values.max(initial=0) >= self._size:
            raise ValueError(f"token ids must lie between 0 and {self._size - 1}")
        token_bytes = self._surfaces.take(ids.values)
        is_control = token_bytes.lengths == 0
        text_ids = ids.where(~is_control) if is_control.any() else ids
        starts = token_bytes.offsets[ids.offsets[:-1]]
        ends = token_bytes.offsets[ids.offsets[1:]]
        starts[text_ids.lengths > 0] += self._opens_word[
            text_ids.values[text_ids.firsts]
        ]
        # A multi-byte character cannot span a control token.
        control_offsets = ids.with_values(token_bytes.offsets[:-1]).where(is_control)
        texts = []
        for start, splits, end in zip(
            starts.tolist(), control_offsets, ends.tolist(), strict=True
        ):
            spans = pairwise([start, *splits[splits > start], end])
            texts.append(
                "".join(
                    _decode_utf8(token_bytes.values[a:b].tobytes()) for a, b in spans
                )
            )
        return pa.array(texts, pa.string())


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", data.decode(errors="surrogateescape")
        )


@lru_cache(maxsize=1)
def load_codec(content: bytes) -> SentencePieceCodec:
    """Load a codec from the contents of a model file, cached per process."""
    return SentencePieceCodec(content)


def encode(
    df: DataFrame, model_path: str, text: ColumnOrName = "text", verify: bool = True
) -> DataFrame:
    """Add an `ids` column with the text's token ids, without truncation or BOS/EOS tokens.

    Null and empty texts produce no ids. With `verify`, every distinct word in each batch is also
    encoded and decoded by the sentencepiece library, and any mismatch fails the job.
    """
    content = Path(model_path).read_bytes()

    def encode_batch(texts: pa.Array) -> Columns:
        return [load_codec(content).encode(texts, verify).to_lists()]

    return with_text_columns(df, text, encode_batch, "ids array<int>", _SLICE_BYTES)


def decode(df: DataFrame, model_path: str, ids: ColumnOrName = "ids") -> DataFrame:
    """Add a `decoded` column with the text decoded from the token ids.

    Null arrays, null ids and control ids produce no text, and each invalid UTF-8 byte becomes
    U+FFFD. An id outside the vocabulary fails the job.
    """
    content = Path(model_path).read_bytes()

    def decode_batch(id_lists: pa.Array) -> Iterator[Columns]:
        yield [load_codec(content).decode(Ragged.of_lists(id_lists))]

    return with_computed_columns(df, array_compact(ids), decode_batch, "decoded string")


def encode_and_decode(
    df: DataFrame, model_path: str, text: ColumnOrName = "text", verify: bool = True
) -> DataFrame:
    """Add `ids` and `decoded`, like `encode` followed by `decode`, in one Python worker pass."""
    content = Path(model_path).read_bytes()

    def round_trip_batch(texts: pa.Array) -> Columns:
        codec = load_codec(content)
        ids = codec.encode(texts, verify)
        return ids.to_lists(), codec.decode(ids)

    return with_text_columns(
        df, text, round_trip_batch, "ids array<int>, decoded string", _SLICE_BYTES
    )
