"""Hierarchical navigable small-world (HNSW) index over the unit vectors of one shard.

Based on Malkov and Yashunin (2018), with two changes. Inserts and searches are batched, so numpy
advances hundreds of beam searches at once. A near-duplicate of an existing node is assigned to that
node (its leader) instead of being inserted, because dense clusters would trap the beam search.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from feedlens.llm.common.ragged import ragged_arange, iter_chunks, run_offsets

NO_NODE = -1
_INSERT_BATCH_SIZE = 256
_UPPER_LAYER_BEAM_WIDTH = 4
# A beam entry is packed into an int64 that sorts by distance: the bits of a positive float, then
# the node id, then a flag bit that is set until the node has been expanded.
_EMPTY_ENTRY = np.iinfo(np.int64).max - 1


def _pack_entries(nodes: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    return (
        (np.float32(2) - cosines).view(np.int32).astype(np.int64) << 32 | nodes << 1 | 1
    )


def _unpack_nodes(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1


@dataclass(frozen=True)
class Graph:
    """`layers[l][i]` is the adjacency list of vector i in layer l, padded with `NO_NODE`.

    The vectors must be in random order, because each layer covers only a prefix of them.
    `leaders[i]` is i if vector i is a graph node, and otherwise the node that represents it.
    """

    vectors: np.ndarray
    leaders: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, beam: int, follow_from: float
    ) -> Self:
        layers = [np.full((len(vectors), 2 * degree), NO_NODE, np.int32)]
        while (size := len(layers[-1]) // degree) > 1:
            layers.append(np.full((size, degree), NO_NODE, np.int32))
        graph = cls(vectors, np.arange(len(vectors)), layers)
        for batch in iter_chunks(np.arange(len(vectors)), _INSERT_BATCH_SIZE):
            graph._insert(batch, degree, beam, follow_from)
        return graph

    @property
    def nodes(self) -> np.ndarray:
        return np.flatnonzero(self.leaders == np.arange(len(self.leaders)))

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's approximate nearest nodes and cosine similarities (-2 for padding).

        Uses brute force when the beam can hold all nodes, so widening always reaches full recall.
        """
        nodes = self.nodes
        if beam >= len(nodes):
            return np.tile(nodes, (len(queries), 1)), queries @ self.vectors[nodes].T
        nearest = self._descend(
            queries, [beam] + [_UPPER_LAYER_BEAM_WIDTH] * (len(self.layers) - 1)
        )[0]
        return nearest, self._cosines(queries, nearest)

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        dot_products = np.einsum(
            "qkd,qd->qk", self.vectors.take(nodes, axis=0), queries
        )
        return np.where(nodes == NO_NODE, np.float32(-2), dot_products)

    def _descend(self, queries: np.ndarray, beam_widths: list[int]) -> list[np.ndarray]:
        """Search top-down from entry point 0 and return each layer's results, nearest first."""
        results = [np.zeros((len(queries), 1), np.int32)]
        for layer, width in zip(
            reversed(self.layers), reversed(beam_widths), strict=True
        ):
            results.append(
                self._search_layer(layer, queries, results[-1][:, :width], width)
            )
        return results[:0:-1]

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        width: int,
    ) -> np.ndarray:
        active = np.arange(len(queries))
        beams = np.full((len(queries), width), _EMPTY_ENTRY)
        initial_entries = _pack_entries(
            entry_points, self._cosines(queries, entry_points)
        )
        beams[:, : entry_points.shape[1]] = np.where(
            entry_points == NO_NODE, _EMPTY_ENTRY, initial_entries
        )
        # The extra last column is a sentinel slot indexed by `NO_NODE` (-1).
        is_unvisited = np.ones((len(queries), len(layer) + 1), bool)
        is_unvisited[:, NO_NODE] = is_unvisited[active[:, None], entry_points] = False
        while len(active):
            merged = np.full((len(active), width + layer.shape[1]), _EMPTY_ENTRY)
            merged[:, :width] = beams[active]
            nearest_unexpanded = np.arange(len(active)), (merged[:, :width] & 1).argmax(
                axis=1
            )
            neighbours = layer[_unpack_nodes(merged[nearest_unexpanded])]
            merged[nearest_unexpanded] -= 1
            rows, columns = np.nonzero(is_unvisited[active[:, None], neighbours])
            query_ids = active[rows]
            node_ids = neighbours[rows, columns]
            is_unvisited[query_ids, node_ids] = False
            pairs = queries.take(query_ids, axis=0), self.vectors.take(node_ids, axis=0)
            merged[rows, width + columns] = _pack_entries(
                node_ids, np.einsum("nd,nd->n", *pairs)
            )
            merged.sort(axis=1)
            beams[active] = merged[:, :width]
            active = active[(merged[:, :width] & 1).any(axis=1)]
        return _unpack_nodes(beams)

    def _insert(
        self, batch: np.ndarray, degree: int, beam: int, follow_from: float
    ) -> None:
        vectors = self.vectors[batch]
        beam_widths = [
            beam if batch[0] < len(layer) else _UPPER_LAYER_BEAM_WIDTH
            for layer in self.layers
        ]
        empty_results = [np.full((len(batch), 1), NO_NODE)] * len(beam_widths)
        results = self._descend(vectors, beam_widths) if batch[0] else empty_results
        is_duplicate = self._cosines(vectors, results[0][:, :1])[:, 0] >= follow_from
        self.leaders[batch[is_duplicate]] = results[0][is_duplicate, 0]
        batch_cosines = vectors @ vectors.T
        is_similar = np.tril(batch_cosines >= follow_from, -1)
        for row in np.flatnonzero(is_similar.any(axis=1) & ~is_duplicate):
            if len(leader_rows := np.flatnonzero(is_similar[row] & ~is_duplicate)):
                is_duplicate[row], self.leaders[batch[row]] = (
                    True,
                    batch[leader_rows[0]],
                )

        np.fill_diagonal(batch_cosines, -2)
        for layer, existing_nodes in zip(self.layers, results, strict=True):
            rows = np.flatnonzero(~is_duplicate & (batch < len(layer)))
            if len(rows):
                n_nearest = min(degree, len(rows) - 1)
                nearest = np.argsort(-batch_cosines[np.ix_(rows, rows)], axis=1)[
                    :, :n_nearest
                ]
                candidates = np.hstack([existing_nodes[rows], batch[rows][nearest]])
                self._connect(
                    layer, batch[rows], self._choose(batch[rows], candidates, degree)
                )

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, max_degree: int
    ) -> np.ndarray:
        """Select up to `max_degree` neighbours per node using the HNSW selection heuristic.

        Candidates closer to the node than to any already selected neighbour come first.
        """
        cosines = self._cosines(self.vectors[nodes], candidates)
        order = np.argsort(-cosines, axis=1, kind="stable")[:, : 3 * max_degree]
        candidates, cosines = (
            np.take_along_axis(arr, order, 1) for arr in (candidates, cosines)
        )
        vectors = self.vectors.take(candidates, axis=0)
        occludes = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        is_pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            is_selected = ~is_pruned[:, rank, None]
            is_pruned[:, rank + 1 :] |= is_selected & occludes[:, rank, rank + 1 :]
        order = np.argsort(is_pruned, axis=1, kind="stable")[:, :max_degree]
        return np.take_along_axis(candidates, order, 1)

    def _connect(
        self, layer: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add bidirectional edges to the neighbours, pruning adjacency lists that overflow."""
        max_degree = layer.shape[1]
        layer[nodes, : neighbours.shape[1]] = neighbours
        sources = np.repeat(nodes, neighbours.shape[1])
        targets = neighbours.ravel()
        is_missing = (targets != NO_NODE) & (layer[targets] != sources[:, None]).all(
            axis=1
        )
        order = np.flatnonzero(is_missing)[
            np.argsort(targets[is_missing], kind="stable")
        ]
        offsets = run_offsets(targets[order])
        targets = targets[order][offsets[:-1]]
        counts = np.diff(offsets)
        old_degrees = (layer[targets] != NO_NODE).sum(axis=1)
        padding = np.full((len(targets), counts.max(initial=0)), NO_NODE)
        adjacency = np.hstack([layer[targets], padding])
        rows = np.repeat(np.arange(len(targets)), counts)
        adjacency[rows, old_degrees[rows] + ragged_arange(counts)] = sources[order]
        layer[targets] = adjacency[:, :max_degree]
        new_degrees = old_degrees + counts
        overflow_rows = np.argsort(new_degrees, kind="stable")[
            np.count_nonzero(new_degrees <= max_degree) :
        ]
        for rows in iter_chunks(overflow_rows, _INSERT_BATCH_SIZE):
            candidates = adjacency[rows, : new_degrees[rows].max()]
            layer[targets[rows]] = self._choose(targets[rows], candidates, max_degree)
