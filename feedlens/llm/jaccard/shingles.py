"""Convert texts to sets of 64-bit word shingle hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedlens.llm.common.hashing import GOLDEN_RATIO_64, mix64
from feedlens.llm.common.ragged import Ragged, ragged_arange, lengths_to_offsets

_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges of `data` in 8-byte blocks."""
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        blocks = uint64_view[positions] & _LOW_BYTES.take(remaining, mode="clip")
        return mix64(blocks + remaining.view(np.uint64) * GOLDEN_RATIO_64)

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    spans = np.repeat(long_spans, n_extra_blocks)
    offsets = 8 + 8 * ragged_arange(n_extra_blocks)
    np.add.at(
        hashes, spans, hash_blocks(starts[spans] + offsets, lengths[spans] - offsets)
    )
    return hashes


def _hash_words(texts: pa.Array) -> Ragged:
    data = Ragged.of_binary(
        pc.ascii_lower(pc.binary_join_element_wise("", texts, "", " "))
    )
    is_whitespace = (data.values == 0x20) | (
        (data.values >= 0x09) & (data.values <= 0x0D)
    )
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    hashes = _hash_spans(data.values, starts, ends - starts)
    return Ragged(hashes, np.searchsorted(starts, data.offsets))


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's `width`-word shingles.

    Texts are tokenized on ASCII whitespace, and only A-Z is lowercased. A text shorter than `width`
    words produces a single shingle of all its words, and a text with no words produces none.
    """
    words = _hash_words(texts)
    pad_offsets = (width - 1) * np.arange(len(words) + 1)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width - 1), 0)
    n_windows = max(len(padded) - width + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += padded[offset : offset + n_windows]
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    positions = np.repeat((words.offsets + pad_offsets)[:-1], counts) + ragged_arange(
        counts
    )
    shingles = Ragged(mix64(window_hashes[positions]), lengths_to_offsets(counts))
    for row in shingles:
        row.sort()
    is_first_occurrence = np.ones(len(positions), bool)
    is_first_occurrence[1:] = shingles.values[1:] != shingles.values[:-1]
    is_first_occurrence[shingles.firsts] = True
    return shingles.where(is_first_occurrence)
