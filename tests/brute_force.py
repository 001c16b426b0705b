"""Naive Python reference implementations for results that cannot be expressed in SQL."""

import math
from collections import Counter
from collections.abc import Sequence

import numpy as np

Examples = Sequence[tuple[str, int]]


def words(text: str) -> list[str]:
    tokens = text.split(" ")
    while text and tokens and tokens[-1] == "":
        tokens.pop()
    return tokens


def tags(text: str) -> list[str]:
    return [word[1:] for word in words(text) if word.startswith("#")]


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)


def auc(labels: Sequence[int], margins: Sequence[float]) -> float:
    labels = np.array(labels)
    margins = np.array(margins)
    differences = margins[labels == 1][:, None] - margins[labels == 0][None, :]
    return float((np.sign(differences).mean() + 1) / 2)


def margin(weights: dict[str, float], text: str) -> float:
    return sum(weights.get(word, 0.0) for word in words(text))


def svm_loss(
    weights: dict[str, float], examples: Examples, strength: float = 0.01
) -> float:
    hinge_losses = [
        max(0, 1 - (2 * label - 1) * margin(weights, text)) for text, label in examples
    ]
    return float(np.mean(hinge_losses)) + strength / 2 * sum(
        w * w for w in weights.values()
    )


def fit_optimal_svm(examples: Examples, strength: float = 0.01) -> dict[str, float]:
    """Fit the word weights that minimize the SVM loss using dual coordinate ascent."""
    vocabulary: dict[str, int] = {}
    sparse_rows = []
    for text, label in examples:
        counts = Counter(
            vocabulary.setdefault(word, len(vocabulary)) for word in words(text)
        )
        if counts:
            sparse_rows.append(
                (
                    np.array(list(counts)),
                    np.array([*counts.values()]) * (2.0 * label - 1),
                )
            )
    weights = np.zeros(len(vocabulary))
    duals = np.zeros(len(sparse_rows))
    upper_bound = 1 / (strength * len(examples))
    for i in np.random.default_rng(0).integers(len(sparse_rows), size=40_000):
        indices, values = sparse_rows[i]
        step = (1 - weights[indices] @ values) / (values @ values)
        new_dual = min(upper_bound, max(0, duals[i] + step))
        weights[indices] += (new_dual - duals[i]) * values
        duals[i] = new_dual
    return dict(zip(vocabulary, weights.tolist(), strict=True))


def run_gradient_descent(
    examples: Examples, max_iterations: int
) -> tuple[dict[str, float], int]:
    weights = {word: 0.0 for text, _ in examples for word in words(text)}
    for step in range(1, max_iterations + 1):
        neg_gradient: Counter = Counter()
        for text, label in examples:
            if (2 * label - 1) * margin(weights, text) < 1:
                for word in words(text):
                    neg_gradient[word] += 2 * label - 1
        update = {
            w: (neg_gradient[w] / len(examples) - 0.01 * weights[w]) / step**0.5
            for w in weights
        }
        weights = {word: weights[word] + update[word] for word in weights}
        scale = max(1, math.hypot(*weights.values()))
        if step >= 2 and math.hypot(*update.values()) < 0.001 * scale:
            break
    return weights, step
