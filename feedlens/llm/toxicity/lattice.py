"""Noisy-channel deobfuscation of leetspeak, inserted separators and repeated characters.

Each character has up to four lattice arcs: keep it, delete it, or substitute a lookalike letter.
The channel model scores the edits, the character model scores the resulting text, and the Viterbi
algorithm finds the lowest-cost path. Costs are negative natural log-probabilities.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedlens.llm.common.ragged import Ragged, ragged_arange, run_offsets
from feedlens.llm.common.texts import (
    CharacterTable,
    code_points,
    dictionary_encode_words,
    encode_utf8,
)
from feedlens.llm.toxicity.language_model import (
    BOUNDARY_SYMBOL,
    START_STATE,
    CharacterModel,
    advance,
    to_symbols,
)

# Maps digits and symbols to the letters they represent in leetspeak.
LEET = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
}
SEPARATORS = ".-_*~,"

_SUBSTITUTION_COST = 1.5
_LITERAL_LEET_COST = 4.0
_ELONGATION_COST = 0.5
_DOUBLING_COST = 7.0
_SPACING_COST = 1.0
_SPLIT_COST = 5.0

_EPSILON_SYMBOL = -1
_OTHER, _BLANK, _SEPARATOR, _LEET, _LETTER = range(5)
# Longer tokens are decoded in segments of this length to bound the number of Viterbi steps.
_MAX_STEPS = 128
# The lattice id must fit in the 15 bits above the 48-bit state.
_LATTICES_PER_BATCH = 2**12


def _kind_of(character: str) -> int:
    if character.isalpha():
        return _LETTER
    if character.isspace():
        return _BLANK
    return (
        _LEET
        if character in LEET
        else _SEPARATOR if character in SEPARATORS else _OTHER
    )


_CHARACTER_KINDS = CharacterTable(_kind_of)
_LEET_LETTERS = np.array(
    [
        [ord(letter) for letter in LEET.get(chr(codepoint), "").ljust(2, "\0")]
        for codepoint in range(128)
    ]
)


def _token_starts(texts: Ragged) -> np.ndarray:
    """Mark token starts after whitespace. Three or more single-spaced letters form one token."""
    kinds = np.pad(_CHARACTER_KINDS.of_utf8(texts.values), (0, 1))
    is_start = np.zeros(len(kinds), bool)
    is_start[1:] = (kinds[:-1] == _BLANK) & (kinds[1:] != _BLANK)
    is_start[texts.offsets] = True
    starts = np.flatnonzero(is_start[:-1])
    lead_bytes = texts.values[starts]
    next_char_pos = (
        starts + 1 + (lead_bytes >= 0xC0) + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    )
    is_single_char = (kinds[starts] >= _LEET) & (
        (kinds[next_char_pos] < _LEET) | is_start[next_char_pos]
    )
    can_merge = (
        is_single_char[:-1]
        & is_single_char[1:]
        & (starts[1:] == next_char_pos[:-1] + 1)
    )
    can_merge[can_merge] = ~np.isin(starts[1:][can_merge], texts.offsets)
    padded = np.pad(can_merge, 1)
    is_start[starts[1:][can_merge & (padded[:-2] | padded[2:])]] = False
    return is_start[:-1]


def _compute_edit_costs(tokens: Ragged) -> np.ndarray:
    """Compute the keep, delete and leetspeak substitution costs for each character."""
    codepoints = tokens.values
    rows = tokens.row_numbers
    kinds = _CHARACTER_KINDS.of_points(codepoints)
    padded_pos = np.arange(len(codepoints)) + 2 * rows + 2
    is_word_char = np.zeros(len(codepoints) + 2 * len(tokens) + 2, bool)
    is_word_char[padded_pos] = kinds >= _LEET
    has_prev2, has_prev, has_next, has_next2 = (
        is_word_char[padded_pos + offset] for offset in (-2, -1, 1, 2)
    )
    runs = run_offsets(rows, codepoints)
    run_lengths = np.repeat(np.diff(runs), np.diff(runs))
    ends_word = np.repeat(~has_next[runs[1:] - 1], np.diff(runs))

    has_letter = np.bincount(rows[kinds == _LETTER], minlength=len(tokens))[rows] > 0
    is_punctuation = ends_word & ((codepoints == ord("!")) | (run_lengths >= 3))
    is_leet = (kinds == _LEET) & has_letter & ~is_punctuation
    is_repeat = (kinds == _LETTER) | is_leet
    is_repeat[runs[:-1]] = False
    is_gap = (
        ((kinds == _BLANK) | (kinds == _SEPARATOR)) & has_prev & has_next & has_letter
    )

    costs = np.full((3, len(codepoints)), np.inf, np.float32)
    costs[0] = is_leet * np.float32(_LITERAL_LEET_COST)
    costs[1, is_repeat] = np.where(
        run_lengths[is_repeat] >= 3, _ELONGATION_COST, _DOUBLING_COST
    )
    costs[1, is_gap] = np.where(
        (has_prev2 & has_next2)[is_gap], _SPLIT_COST, _SPACING_COST
    )
    costs[2, is_leet] = _SUBSTITUTION_COST
    return costs


def _build_arcs(
    codepoints: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the outputs and costs of each character's four arcs. Missing arcs cost infinity."""
    letters = _LEET_LETTERS.take(codepoints, axis=0, mode="clip")
    outputs = np.column_stack(
        [codepoints, np.full(len(codepoints), _EPSILON_SYMBOL), letters]
    )
    return outputs, np.column_stack(
        [*costs[:2], np.where(letters > 0, costs[2][:, None], np.inf)]
    )


def _argmin_per_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    order = np.lexsort((values, keys))
    return order[run_offsets(keys[order])[:-1]]


def _viterbi(
    model: CharacterModel,
    codepoints: np.ndarray,
    costs: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> None:
    """Decode all segments of `codepoints` as a batch, overwriting each with its lowest-cost path.

    Paths that reach the same state of the same lattice are merged. No other pruning is applied.
    """
    lattice_ids = np.arange(len(starts))
    states = np.full(len(starts), START_STATE)
    path_costs = np.zeros(len(starts))
    active = np.arange(len(starts))
    backpointers = []
    while len(active):
        positions = starts[lattice_ids[active]] + len(backpointers)
        outputs, arc_costs = _build_arcs(codepoints[positions], costs[:, positions])
        path, arc = np.nonzero(np.isfinite(arc_costs))
        parents = active[path]
        positions = positions[path]
        outputs = outputs[path, arc]
        lattice_ids = lattice_ids[parents]
        states = states[parents]
        path_costs = path_costs[parents] + arc_costs[path, arc]

        emitting = np.flatnonzero(outputs != _EPSILON_SYMBOL)
        symbols = to_symbols(outputs[emitting])
        path_costs[emitting] += model.cost(states[emitting], symbols)
        states[emitting] = advance(states[emitting], symbols)
        is_last = positions + 1 == ends[lattice_ids]
        path_costs[is_last] += model.cost(
            states[is_last], np.full(is_last.sum(), BOUNDARY_SYMBOL)
        )
        states[is_last] = START_STATE

        best = _argmin_per_key(lattice_ids << 48 | states, path_costs)
        lattice_ids = lattice_ids[best]
        states = states[best]
        path_costs = path_costs[best]
        backpointers.append(
            (
                parents[best],
                positions[best],
                outputs[best],
                np.flatnonzero(is_last[best]),
            )
        )
        active = np.flatnonzero(~is_last[best])

    for parents, positions, outputs, finished in reversed(backpointers):
        active = np.concatenate([active, finished])
        codepoints[positions[active]] = outputs[active]
        active = parents[active]


def restore_tokens(texts: pa.Array, model: CharacterModel) -> tuple[Ragged, Ragged]:
    """Return the most likely decoding of each distinct token, and each text's token indices.

    Most tokens have a single path, which is just the lowercased token.
    """
    data = Ragged.of_binary(pc.utf8_lower(texts))
    distinct_tokens, token_ids = dictionary_encode_words(data, _token_starts(data))
    tokens = code_points(distinct_tokens)
    codepoints = tokens.values.copy()
    costs = _compute_edit_costs(tokens)

    n_segments = -(-tokens.lengths // _MAX_STEPS)
    starts = np.repeat(tokens.offsets[:-1], n_segments) + _MAX_STEPS * ragged_arange(
        n_segments
    )
    ends = np.append(starts[1:], len(codepoints))
    branch_positions = np.flatnonzero(np.isfinite(np.minimum(costs[1], costs[2])))
    ambiguous = np.flatnonzero(
        np.bincount(np.searchsorted(ends, branch_positions, "right"))
    )
    for batch_start in range(0, len(ambiguous), _LATTICES_PER_BATCH):
        batch = ambiguous[batch_start : batch_start + _LATTICES_PER_BATCH]
        _viterbi(model, codepoints, costs, starts[batch], ends[batch])
    return (
        encode_utf8(
            tokens.with_values(codepoints).where(codepoints != _EPSILON_SYMBOL)
        ),
        token_ids,
    )


def restore(texts: pa.Array, model: CharacterModel) -> pa.Array:
    """Lowercase the texts and replace each token with its most likely decoding."""
    tokens, token_ids = restore_tokens(texts, model)
    return token_ids.expand(tokens).to_strings()
