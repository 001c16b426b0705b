"""Apply BPE merges to adjacent symbols in rank order.

Each word has a priority queue of mergeable adjacent pairs. The best-ranked pair (leftmost on ties)
is popped and merged, and the pairs that the new symbol forms with its two neighbours are pushed.
This repeats until the queue is empty.
"""

import heapq
from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from feedlens.llm.common.hashing import hash_buckets
from feedlens.llm.common.ragged import Ragged, iter_chunks

# Length buckets for vectorized merging. Words longer than the last width each use a heap instead.
_WIDTHS = (1, 6, 9, 12, 16, 24, 62)
_POSITION_BITS = 6
_WORDS_PER_BATCH = 8_192
_NO_SYMBOL = -1
_NO_MERGE_RANK = 2**24
_EMPTY_SLOT = 0


class MergeRules:
    """Maps pairs of symbols to (rank, merged symbol). Lower ranks merge first."""

    def __init__(self, rules: Mapping[tuple[int, int], tuple[int, int]]) -> None:
        self._rules = rules
        table = np.array(
            [
                (0, 0, _NO_MERGE_RANK, 0),
                *((*pair, *rule) for pair, rule in rules.items()),
            ]
        )
        self._keys = _pair_keys(table[:, 0], table[:, 1])
        self._ranks = table[:, 2].astype(np.int32)
        self._merged = table[:, 3].astype(np.int32)
        # Open-addressing hash table of rule ids. The low load factor keeps most lookups to one probe.
        self._bits = (8 * len(table)).bit_length()
        self._numbers = np.full(2**self._bits + len(table), _EMPTY_SLOT, np.int32)
        for rule_id, slot in enumerate(
            hash_buckets(self._keys[1:], self._bits).tolist(), start=1
        ):
            while self._numbers[slot] != _EMPTY_SLOT:
                slot += 1
            self._numbers[slot] = rule_id

    def merge(self, words: Ragged) -> Ragged:
        """Merge each word until no rule applies and return the resulting symbols."""
        words = words.with_values(words.values.astype(np.int32))
        lengths = words.lengths
        for prev_width, width in pairwise(_WIDTHS):
            bucket = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            for batch in iter_chunks(bucket, _WORDS_PER_BATCH):
                positions = np.arange(-1, width + 1)[:, None]
                in_bounds = (positions >= 0) & (positions < lengths[batch])
                value_indices = (words.offsets[batch] + positions)[in_bounds]
                grid = np.full(in_bounds.shape, _NO_SYMBOL, np.int32)
                grid[in_bounds] = words.values[value_indices]
                self._merge_together(grid)
                words.values[value_indices] = grid[in_bounds]
        for row in np.flatnonzero(lengths > _WIDTHS[-1]):
            words[row][:] = self._merge_alone(words[row].tolist())
        return words.where(words.values != _NO_SYMBOL)

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the rule id for each pair. Rule 0 is the no-match sentinel and never merges."""
        keys = _pair_keys(left, right)
        slots = hash_buckets(keys, self._bits)
        rule_ids = self._numbers.take(slots)
        collisions = np.flatnonzero(
            (rule_ids != _EMPTY_SLOT) & (self._keys.take(rule_ids) != keys)
        )
        while len(collisions):
            slots[collisions] += 1
            rule_ids[collisions] = probed = self._numbers[slots[collisions]]
            collisions = collisions[
                (probed != _EMPTY_SLOT) & (self._keys[probed] != keys[collisions])
            ]
        return rule_ids

    def _merge_together(self, grid: np.ndarray) -> None:
        """Merge words in place. `grid` has one word per column, between two padding rows.

        The priority array uses the same layout. Each entry packs a rank followed by a row index,
        so the minimum of a column identifies that word's next merge.
        """
        n_words, symbols = grid.shape[1], grid.reshape(-1)
        cells = np.arange(grid.size)
        prev_pos = cells - n_words
        next_pos = cells + n_words
        rows = np.repeat(np.arange(len(grid) - 1, dtype=np.int32), n_words)
        rule_ids = self._find(symbols[:-n_words], symbols[n_words:])
        priorities = self._ranks.take(rule_ids) << _POSITION_BITS | rows
        while True:
            best = priorities.reshape(-1, n_words).min(axis=0)
            active = np.flatnonzero(best < _NO_MERGE_RANK << _POSITION_BITS)
            if not len(active):
                return
            left = active + n_words * (best[active] & (2**_POSITION_BITS - 1))
            right = next_pos[left]
            pred, succ = prev_pos[left], next_pos[right]
            symbols[left] = merged = self._merged.take(rule_ids[left])
            symbols[right], priorities[right] = (
                _NO_SYMBOL,
                _NO_MERGE_RANK << _POSITION_BITS,
            )
            next_pos[left], prev_pos[succ] = succ, left
            for pos, *pair in (pred, symbols[pred], merged), (
                left,
                merged,
                symbols[succ],
            ):
                rule_ids[pos] = new_rule_ids = self._find(*pair)
                priorities[pos] = (
                    self._ranks.take(new_rule_ids) << _POSITION_BITS | rows[pos]
                )

    def _merge_alone(self, word: list[int]) -> list[int]:
        """Merge a single word of any length using a heap, skipping stale entries."""
        symbols = [_NO_SYMBOL, *word, _NO_SYMBOL]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap: list[tuple[int, int, int]] = []

        def get_rule(pos: int) -> tuple[int, int] | None:
            return self._rules.get((symbols[pos], symbols[next_pos[pos]]))

        def push_candidate(pos: int) -> None:
            if rule := get_rule(pos):
                heapq.heappush(heap, (rule[0], pos, rule[1]))

        for pos in range(1, len(word)):
            push_candidate(pos)
        while heap:
            rank, left, merged = heapq.heappop(heap)
            if get_rule(left) == (rank, merged):
                right = next_pos[left]
                symbols[left], symbols[right] = merged, _NO_SYMBOL
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return symbols[1:-1]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right
