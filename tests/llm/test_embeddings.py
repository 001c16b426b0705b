from collections import Counter

import numpy as np
import pytest

from feedlens.frames import create_small_dataframe
from feedlens.llm.embeddings.dedup import near_duplicate_vectors
from feedlens.llm.embeddings.hnsw import NO_NODE, Graph
from feedlens.llm.embeddings.shards import SearchSettings, Shard, l2_normalize
from tests.llm import brute_force
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def make_clustered_vectors():
    """Generate scattered vectors, near-duplicate pairs, a chain and two clusters.

    Similarities are around the threshold in the dense cluster and just below it in the diffuse one.
    """
    rng = np.random.default_rng(1)
    base = rng.standard_normal((900, 24))
    near_duplicates = base[:150] + rng.normal(0, 0.17, (150, 24))
    dense = base[-1] + rng.normal(0, 0.13, (500, 24))
    chain = [
        np.cos(angle) * base[-2] + np.sin(angle) * base[-3]
        for angle in np.arange(0, 3, 0.1)
    ]
    diffuse = base[-4] + rng.normal(0, 0.2, (300, 24))
    return rng.permutation(
        np.vstack([base, near_duplicates, dense, diffuse, chain, base[:20], dense[:5]])
    )


def compute_expected_groups(rows):
    edges = brute_force.find_cosine_pairs(rows)
    roots = brute_force.components([row[0] for row in rows], edges)
    degrees = Counter(vec_id for edge in edges for vec_id in edge)
    return [
        (vec_id, degrees[vec_id], root, vec_id == root)
        for vec_id, root in roots.items()
    ]


@pytest.fixture(scope="module")
def shard():
    vectors = np.random.default_rng(0).standard_normal((2_000, 32))
    return Shard(
        Graph.build(l2_normalize(vectors), degree=6, beam=24, follow_from=0.98), vectors
    )


def test_hnsw_layers_shrink_and_have_distinct_in_layer_neighbours(shard):
    assert [len(layer) for layer in shard.graph.layers] == [2_000, 333, 55, 9]
    for layer in shard.graph.layers:
        for node, adjacency_row in enumerate(layer.tolist()):
            neighbours = [other for other in adjacency_row if other != NO_NODE]
            assert neighbours and max(neighbours) < len(layer)
            assert len({node, *neighbours}) == len(neighbours) + 1


def test_wide_beam_search_has_high_recall(shard):
    queries = l2_normalize(np.random.default_rng(2).standard_normal((100, 32)))
    nearest = np.argsort(-queries @ shard.graph.vectors.T, axis=1)[:, :10]
    results, _ = shard.graph.search(queries, beam=200)
    hits = [
        np.isin(expected, row[:10])
        for expected, row in zip(nearest, results, strict=True)
    ]
    assert np.mean(hits) >= 0.9


def test_audit_widens_beam_when_recall_is_too_low(shard):
    probes = shard.probes(SearchSettings())
    assert shard.audit(probes, 1, SearchSettings(min_recall=0))[1] < 0.9
    beam, recall = shard.audit(probes, 1, SearchSettings())
    assert 1 < beam < 2_000 and recall >= 0.99


def test_queries_in_dense_regions_are_flagged_without_enumerating_pairs():
    vectors = 1 + np.random.default_rng(3).normal(0, 0.2, (600, 32))
    dense_shard = Shard(
        Graph.build(l2_normalize(vectors), degree=8, beam=24, follow_from=0.98), vectors
    )
    result = dense_shard.pockets_near(l2_normalize(vectors), np.full(600, 0.4), beam=16)
    assert result.is_crowded.all() and result.pairs.size == 0


@pytest.mark.parametrize("shard_size", [20_000, 400])
def test_near_duplicate_vectors_match_brute_force(spark, shard_size):
    rows = [
        (n, vector.tolist(), int(n % 9 == 0))
        for n, vector in enumerate(make_clustered_vectors())
    ]
    settings = SearchSettings(shard_size=shard_size)
    groups_df = near_duplicate_vectors(
        create_small_dataframe(spark, rows, SCHEMA), search=settings
    )
    assert_same_rows(groups_df.drop("audited_recall"), compute_expected_groups(rows))
    assert groups_df.first().audited_recall >= 0.99


def test_invalid_vectors_never_match_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20 + n, [1.0, 2.0], label) for n, label in enumerate([None, None, 1, 2])]
    # Vectors 30 and 31 have a cosine similarity of exactly 49 / 50; 30 and 32 fall just below it.
    rows += [
        (30, [1.0, 0, 0, 0], 3),
        (31, [49.0, 9, 3, 3], 3),
        (32, [49.0, -9, -3, -3.001], 3),
    ]
    rows += [(40, [3e38], 3), (41, [1e-38], 3), (42, [-1.0], 3)]
    df = create_small_dataframe(spark, [*rows, rows[-2], (None, [1.0], 3)], SCHEMA)
    groups_df = near_duplicate_vectors(
        with_conflicting_columns(df, "n_links", "vector", "shard")
    )
    expected = [*compute_expected_groups(rows), (None, 0, None, True)]
    assert_same_rows(groups_df.drop("audited_recall"), expected)
    assert sorted(collect_rows(groups_df.where("NOT kept").select("vec_id"))) == [
        (31,),
        (41,),
    ]
