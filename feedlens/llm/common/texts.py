"""Vectorized operations on batches of text as byte, code point and word arrays."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedlens.llm.common.ragged import Ragged, lengths_to_offsets

_UNKNOWN = -1


def iter_slices(
    texts: pa.Array, max_bytes: int, max_rows: int = sys.maxsize
) -> Iterator[slice]:
    """Yield consecutive row slices within both limits. An oversized text gets its own slice."""
    offsets = Ragged.of_binary(texts).offsets
    start = 0
    while start < len(texts):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def _decode(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.int32)


def _utf8_widths(codepoints: np.ndarray) -> np.ndarray:
    return (
        np.int8(1)
        + (codepoints >= 0x80)
        + (codepoints >= 0x800)
        + (codepoints >= 0x10000)
    )


def code_points(texts: pa.Array) -> Ragged:
    lengths = pc.utf8_length(texts).to_numpy()
    return Ragged(_decode(Ragged.of_binary(texts).values), lengths_to_offsets(lengths))


def encode_utf8(codepoints: Ragged) -> Ragged:
    """Encode each row of code points as UTF-8 bytes."""
    data = codepoints.values.astype("<i4").tobytes().decode("utf-32-le").encode()
    offsets = lengths_to_offsets(_utf8_widths(codepoints.values))[codepoints.offsets]
    return Ragged(np.frombuffer(data, np.uint8), offsets)


class CharacterTable:
    """Vectorized lookup table that memoizes a function from characters to non-negative integers."""

    def __init__(self, func: Callable[[str], int]) -> None:
        self._value_of = func
        self._values = np.full(sys.maxunicode + 1, _UNKNOWN, np.int32)

    def of_points(self, codepoints: np.ndarray) -> np.ndarray:
        values = self._values.take(codepoints)
        if values.min(initial=0) == _UNKNOWN:
            for codepoint in np.unique(codepoints[values == _UNKNOWN]):
                self._values[codepoint] = self._value_of(chr(codepoint))
            values = self._values.take(codepoints)
        return values

    def of_utf8(self, data: np.ndarray) -> np.ndarray:
        """Map each UTF-8 byte to the value of its character. Values must fit in one byte."""
        byte_table = self.of_points(np.arange(256)).astype(np.uint8).tobytes()
        values = np.frombuffer(bytearray(data).translate(byte_table), np.uint8)
        non_ascii_indices = np.flatnonzero(data >= 0x80)
        codepoints = _decode(data[non_ascii_indices])
        values[non_ascii_indices] = np.repeat(
            self.of_points(codepoints), _utf8_widths(codepoints)
        )
        return values


def dictionary_encode_words(
    texts: Ragged, is_word_start: np.ndarray
) -> tuple[pa.Array, Ragged]:
    """Split UTF-8 texts at word starts and dictionary-encode them, to process each word only once.

    Return the distinct words, and each text as indices into them. `is_word_start` is modified in
    place to also mark the first byte of each text.
    """
    is_word_start[texts.firsts] = True
    starts = np.flatnonzero(is_word_start)
    words = Ragged(texts.values, np.append(starts, len(texts.values)))
    encoded = words.to_binary().dictionary_encode()
    word_ids = Ragged(
        encoded.indices.to_numpy(), np.searchsorted(starts, texts.offsets)
    )
    return encoded.dictionary.cast(pa.string()), word_ids
