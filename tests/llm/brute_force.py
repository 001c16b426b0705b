"""Naive reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from itertools import combinations

import numpy as np

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _is_valid_pii(pii_type: str, candidate: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in candidate.split("."))
    if pii_type == "card":
        luhn_terms = [digit * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
        return (
            14 <= len(digits) <= 19
            and sum(n - 9 * (n > 9) for n in luhn_terms) % 10 == 0
        )
    return pii_type == "email" or 10 <= len(digits) <= 15


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (pii_type, *match.span())
        for pii_type, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if _is_valid_pii(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def quality_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(" ".join(words[start : start + width]) for start in starts)


def find_jaccard_pairs(
    sets: Mapping[int, frozenset], threshold_pct: int = 75
) -> set[tuple[int, int]]:
    return {
        (left, right)
        for left, right in combinations(sorted(sets), 2)
        if (overlap := len(sets[left] & sets[right]))
        and 100 * overlap
        >= threshold_pct * (len(sets[left]) + len(sets[right]) - overlap)
    }


def find_cosine_pairs(
    rows: Iterable[tuple], threshold: float = 0.98
) -> set[tuple[int, int]]:
    """Return the id pairs whose cosine similarity is at least `threshold`.

    Rows are (id, vector, label). Only vectors with the same label and dimension are compared.
    """
    groups = defaultdict(dict)
    for vec_id, embedding, label in rows:
        vector = np.array(embedding or [], np.float32).astype(float)
        if label is not None and np.isfinite(vector).all() and vector.any():
            groups[label, len(vector)][vec_id] = vector
    id_pairs = set()
    for group in groups.values():
        ids, vectors = list(group), np.array(list(group.values()))
        norms = np.linalg.norm(vectors, axis=1)
        index_pairs = np.argwhere(
            vectors @ vectors.T / np.outer(norms, norms) >= threshold
        )
        id_pairs |= {
            (ids[left], ids[right])
            for left, right in index_pairs
            if ids[left] < ids[right]
        }
    return id_pairs


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(list)
    for left, right in edges:
        neighbours[left].append(right)
        neighbours[right].append(left)
    roots: dict[int, int] = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    return roots


def best_fit(lengths: list[int], capacity) -> list[tuple[int, int]]:
    """Return each piece's (sequence, offset), packing one at a time with best-fit decreasing."""
    residuals, placements = [], {}
    for piece in sorted(range(len(lengths)), key=lambda piece: -lengths[piece]):
        demand = capacity.need(lengths[piece])
        candidates = [
            i for i, residual in enumerate(residuals) if (residual >= demand).all()
        ]
        if not candidates:
            candidates = [len(residuals)]
            residuals.append(capacity.limits)
        best = min(
            candidates, key=lambda i: capacity.slack(residuals[i][None], demand)[0]
        )
        placements[piece] = best, capacity.tokens - residuals[best][0]
        residuals[best] = residuals[best] - demand
    return [placements[piece] for piece in range(len(lengths))]
