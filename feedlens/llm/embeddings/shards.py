"""Similarity join between two indexed shards, with recall checks and exact cosine verification."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from feedlens.llm.common.components import local_connected_components
from feedlens.llm.common.ragged import Ragged, iter_chunks, lengths_to_offsets
from feedlens.llm.embeddings.hnsw import NO_NODE, Graph

# Tolerance for float32 rounding error in cosine similarity during candidate selection.
_COSINE_MARGIN = 1e-4
_CELLS_PER_BATCH = 2**21
_BEAM_ENTRIES_PER_BATCH = 2**14
# Above this many candidate clusters per query, a brute-force scan of the shard is cheaper.
_MAX_LISTED_CLUSTERS = 32


@dataclass(frozen=True)
class SearchSettings:
    """HNSW index and search settings. Vectors match at cosine similarity >= `threshold`.

    Each shard holds about `shard_size` vectors. Its graph has `degree` neighbours per node (twice
    that in the base layer) and is built with beam width `build_beam`. The search width starts at
    `beam` and doubles until `audit_queries` queries reach `min_recall` against brute force.
    """

    threshold: float = 0.98
    shard_size: int = 20_000
    degree: int = 16
    build_beam: int = 48
    beam: int = 16
    audit_queries: int = 256
    min_recall: float = 0.99

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and self.min_recall <= 1 and self.degree >= 2):
            raise ValueError(
                "threshold and min_recall must be shares, and degree at least 2"
            )


class SearchResult(NamedTuple):
    """Candidate (query, node) pairs as columns, and a mask of queries with too many to list."""

    pairs: np.ndarray
    is_crowded: np.ndarray


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


@dataclass(frozen=True)
class Shard:
    """An HNSW graph and its float64 vectors. `pockets` clusters the vectors by leader node."""

    graph: Graph
    exact: np.ndarray

    @cached_property
    def norms(self) -> np.ndarray:
        return np.linalg.norm(self.exact, axis=1)

    @cached_property
    def pockets(self) -> Ragged:
        leaders = self.graph.leaders
        sizes = np.bincount(leaders, minlength=len(leaders))
        return Ragged(np.argsort(leaders, kind="stable"), lengths_to_offsets(sizes))

    @cached_property
    def radii(self) -> np.ndarray:
        """The maximum angle between each node and any vector in its cluster."""
        leaders = self.graph.leaders
        radii = np.zeros(len(self.exact))
        dot_products = np.einsum("nd,nd->n", self.exact, self.exact[leaders])
        cosines = dot_products / (self.norms * self.norms[leaders])
        np.maximum.at(radii, leaders, np.arccos(cosines.clip(-1, 1)))
        return radii

    def pockets_near(
        self, queries: np.ndarray, max_angles: np.ndarray, beam: int
    ) -> SearchResult:
        """Find the nodes whose clusters come within `max_angles` of each query.

        A query is retried with double the beam width if candidates fill over half of its beam.
        """
        pending = np.arange(len(queries))
        n_nodes = len(self.graph.nodes)
        pairs = [np.empty((2, 0), np.int64)]
        needs_scan = np.zeros(len(queries), bool)
        while len(pending):
            retries = []
            for rows in iter_chunks(pending, _BEAM_ENTRIES_PER_BATCH // beam):
                nodes, cosines = self.graph.search(queries[rows], beam)
                angles = np.minimum(max_angles[rows, None] + self.radii[nodes], np.pi)
                is_candidate = (nodes != NO_NODE) & (
                    cosines >= np.cos(angles) - _COSINE_MARGIN
                )
                n_candidates = is_candidate.sum(axis=1)
                needs_scan[rows] = n_candidates > _MAX_LISTED_CLUSTERS
                needs_retry = (
                    (2 * n_candidates > beam) & (beam < n_nodes) & ~needs_scan[rows]
                )
                retries.append(rows[needs_retry])
                is_candidate[needs_retry | needs_scan[rows]] = False
                pairs.append([rows[np.nonzero(is_candidate)[0]], nodes[is_candidate]])
            pending, beam = np.concatenate(retries), 2 * beam
        return SearchResult(np.hstack(pairs), needs_scan)

    def audit(
        self, queries: np.ndarray, beam: int, search: SearchSettings
    ) -> tuple[int, float]:
        """Double `beam` until recall against brute force meets the target. Return (beam, recall)."""
        vectors = self.graph.vectors
        leaders = self.graph.leaders
        matches = queries @ vectors.T >= search.threshold
        queries = queries[matches.any(axis=1)]
        matches = matches[matches.any(axis=1)]
        max_angles = np.full(len(queries), np.arccos(search.threshold))
        while len(queries):
            pairs, needs_scan = self.pockets_near(queries, max_angles, beam)
            is_found = np.zeros(matches.shape, bool)
            is_found[*pairs] = is_found[needs_scan] = True
            recall = np.mean(
                (matches & is_found[:, leaders]).sum(axis=1) / matches.sum(axis=1)
            )
            if recall >= search.min_recall or beam >= len(vectors):
                return beam, float(recall)
            beam *= 2
        return beam, 1.0

    def probes(self, search: SearchSettings) -> np.ndarray:
        """Generate worst-case synthetic queries that match a vector just above the threshold.

        Real matches can be too rare to estimate recall from a sample of real queries.
        """
        rng = np.random.default_rng(len(self.exact))
        targets = self.graph.vectors[
            rng.integers(len(self.exact), size=search.audit_queries)
        ]
        orthogonal = rng.standard_normal(targets.shape)
        orthogonal -= targets * np.einsum("nd,nd->n", orthogonal, targets)[:, None]
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(1e-12)
        return l2_normalize(
            targets + 0.99 * np.tan(np.arccos(search.threshold)) * orthogonal
        )


def _query_shard(
    source: Shard, target: Shard, beam: int, search: SearchSettings
) -> tuple[SearchResult, float]:
    """Query `target` with every cluster in `source`. Return the candidates and measured recall."""
    vectors = source.graph.vectors
    nodes = source.graph.nodes
    beam, recall = target.audit(vectors[-search.audit_queries :], beam, search)
    max_angles = np.arccos(search.threshold) + source.radii[nodes]
    (rows, target_nodes), needs_scan = target.pockets_near(
        vectors[nodes], max_angles, beam
    )
    vector_needs_scan = np.isin(source.graph.leaders, nodes[needs_scan])
    return (
        SearchResult(np.array([nodes[rows], target_nodes]), vector_needs_scan),
        recall,
    )


def _blocks(
    left: Shard, right: Shard, forward: SearchResult, reverse: SearchResult
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of (left, right) vector indices that cover each candidate pair once.

    In a self-join, a block may have the same vectors on both sides.
    """
    scan_rows = np.flatnonzero(forward.is_crowded)
    if left is right:
        pairs = np.sort(np.hstack([forward.pairs, [left.graph.nodes] * 2]), axis=0)
        yield scan_rows, scan_rows
    else:
        pairs = np.hstack([forward.pairs, reverse.pairs[::-1]])
        yield np.arange(len(left.exact)), np.flatnonzero(reverse.is_crowded)
    yield scan_rows, np.flatnonzero(~reverse.is_crowded)

    remaining_pairs = pairs[
        :, ~forward.is_crowded[pairs[0]] & ~reverse.is_crowded[pairs[1]]
    ]
    for node, neighbours in enumerate(
        Ragged.of_pairs(*remaining_pairs, len(left.exact))
    ):
        cluster = left.pockets[node]
        if left is right and len(neighbours):
            neighbours = neighbours[neighbours != node]
            if len(cluster) > 1:
                yield cluster, cluster
        if len(neighbours):
            yield cluster, np.concatenate(
                [right.pockets[neighbour] for neighbour in neighbours]
            )


def _spanning_links(is_edge: np.ndarray) -> np.ndarray:
    """Return a small subset of a matrix's (row, column) edges that preserves connectivity."""
    n_rows = len(is_edge)
    edges = np.empty((2, 0), np.int64)
    while np.count_nonzero(is_edge) > sum(is_edge.shape):
        rows = np.flatnonzero(is_edge.any(axis=1))
        columns = np.flatnonzero(is_edge.any(axis=0))
        first_edges = [rows, is_edge.argmax(axis=1)[rows]], [
            is_edge.argmax(axis=0)[columns],
            columns,
        ]
        edges = np.hstack([edges, *first_edges])
        roots = local_connected_components(
            sum(is_edge.shape), edges[0], n_rows + edges[1]
        )
        is_edge = is_edge & (roots[:n_rows, None] != roots[n_rows:])
    return np.hstack([edges, np.nonzero(is_edge)])


def link_shards(
    shards: list[Shard], row_counts: list[np.ndarray], beam: int, search: SearchSettings
) -> tuple[np.ndarray, np.ndarray, float]:
    """Self-join one shard or join two. `row_counts` is the number of rows each vector represents.

    Return each vector's number of matching rows, the smallest vector index in its connected
    component (both concatenated in shard order), and the lowest measured recall. The search runs
    in both directions, and every candidate pair is verified in double precision.
    """
    left, right = shards[0], shards[-1]
    forward, recall = _query_shard(left, right, beam, search)
    reverse, reverse_recall = (
        (forward, recall) if left is right else _query_shard(right, left, beam, search)
    )
    n_vectors = sum(len(shard.exact) for shard in shards)
    offset = n_vectors - len(right.exact)
    n_matches = np.zeros(n_vectors, np.int64)
    edges = [np.empty((2, 0), np.int64)]
    n_buffered = 0
    for block_rows, columns in _blocks(left, right, forward, reverse):
        for rows in iter_chunks(block_rows, _CELLS_PER_BATCH // max(len(columns), 1)):
            dot_products = left.exact[rows] @ right.exact[columns].T
            cosines = dot_products / np.outer(left.norms[rows], right.norms[columns])
            is_match = cosines >= search.threshold
            if block_rows is columns:
                is_match &= rows[:, None] < columns
            n_matches[rows] += is_match @ row_counts[-1][columns]
            n_matches[offset + columns] += row_counts[0][rows] @ is_match
            edge_rows, edge_columns = _spanning_links(is_match)
            edges.append(np.array([rows[edge_rows], offset + columns[edge_columns]]))
            n_buffered += len(edge_rows)
            if n_buffered > _CELLS_PER_BATCH:
                roots = local_connected_components(n_vectors, *np.hstack(edges))
                edges = [np.array([np.arange(n_vectors), roots])]
                n_buffered = 0
    return (
        n_matches,
        local_connected_components(n_vectors, *np.hstack(edges)),
        min(recall, reverse_recall),
    )
