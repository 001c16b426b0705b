"""In-memory set similarity join using dual-tree traversal of signature trees.

Each leaf stores one set as a bitmap. Each internal node stores the bitwise OR of its children's
bitmaps and their size range, which together bound the overlap of any two sets under a pair of
nodes. Pairs of subtrees that cannot reach the threshold are pruned.

Every token that occurs in at least two sets has a dedicated bit, so for two leaves the bound equals
the exact overlap.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from feedlens.llm.common.ragged import Ragged


@dataclass(slots=True, eq=False)
class Node:
    """A subtree. `member` indexes any of its sets; `is_linked` means all are known to be connected."""

    bitmap: int
    min_size: int
    max_size: int
    max_bits: int
    member: int
    children: tuple["Node", ...] = ()
    is_linked: bool = True


class UnionFind:
    """Disjoint-set forest that tracks the connected components found so far."""

    def __init__(self, labels: Sequence[int]) -> None:
        """Start with one component per distinct label."""
        root_by_label: dict[int, int] = {}
        self._parents = [
            root_by_label.setdefault(label, row) for row, label in enumerate(labels)
        ]

    def _root(self, member: int) -> int:
        parents = self._parents
        while parents[member] != member:
            parents[member] = member = parents[parents[member]]
        return member

    def connect(self, left: int, right: int) -> None:
        self._parents[self._root(left)] = self._root(right)

    def connects(self, left: Node, right: Node) -> bool:
        """Return whether all sets in both subtrees belong to the same component."""
        if self._root(left.member) != self._root(right.member):
            return False
        for node in left, right:
            node.is_linked = node.is_linked or self.connects(*node.children)
        return left.is_linked and right.is_linked


def make_leaves(sets: Ragged) -> list[Node]:
    """Build a leaf for each set that shares a token with another, sorting similar sets together.

    Leaves are sorted by the order of magnitude of the set size, then by bitmap, whose leading bit
    acts as a MinHash of the set.
    """
    _, tokens, counts = np.unique(sets.values, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    bits = sets.with_values(np.cumsum(is_shared)[tokens]).where(is_shared[tokens])
    leaves = []
    for member, (member_bits, size) in enumerate(
        zip(bits, sets.lengths.tolist(), strict=True)
    ):
        if len(member_bits):
            mask = np.zeros(member_bits.max() + 1, bool)
            mask[member_bits] = True
            bitmap = int.from_bytes(
                np.packbits(mask, bitorder="little").tobytes(), "little"
            )
            leaves.append(Node(bitmap, size, size, len(member_bits), member))
    return sorted(leaves, key=lambda leaf: (leaf.min_size.bit_length(), leaf.bitmap))


def build_tree(leaves: Sequence[Node]) -> Node | None:
    if len(leaves) <= 1:
        return leaves[0] if leaves else None
    left = build_tree(leaves[: len(leaves) // 2])
    right = build_tree(leaves[len(leaves) // 2 :])
    return Node(
        left.bitmap | right.bitmap,
        min(left.min_size, right.min_size),
        max(left.max_size, right.max_size),
        max(left.max_bits, right.max_bits),
        left.member,
        (left, right),
        is_linked=False,
    )


def _may_link(left: Node, right: Node, percent: int) -> bool:
    min_union = max(left.min_size, right.min_size)
    if 100 * min(left.max_size, right.max_size) < percent * min_union:
        return False
    overlap = min(
        (left.bitmap & right.bitmap).bit_count(), left.max_bits, right.max_bits
    )
    return 100 * overlap >= percent * max(
        min_union, left.min_size + right.min_size - overlap
    )


def join_trees(
    first: Node | None,
    second: Node | None,
    percent: int,
    union_find: UnionFind | None = None,
) -> Iterator[tuple[int, int]]:
    """Yield each similar pair across two trees once. Pass the same tree twice for a self-join.

    With `union_find`, yield only pairs that merge two components. Already connected subtrees are
    also pruned, so a group of near-duplicates is processed in linear time.
    """
    stack = [(first, second)] if first and second else []
    while stack:
        left, right = stack.pop()
        if (union_find and union_find.connects(left, right)) or not _may_link(
            left, right, percent
        ):
            continue
        if left is right:
            if left.children:
                low, high = left.children
                stack += (low, high), (high, high), (low, low)
        elif left.children or right.children:
            stack += (
                (a, b)
                for a in left.children or [left]
                for b in right.children or [right]
            )
        else:
            if union_find:
                union_find.connect(left.member, right.member)
            yield left.member, right.member
