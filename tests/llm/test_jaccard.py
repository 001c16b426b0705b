import random
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlens.llm.common.ragged import Ragged
from feedlens.llm.jaccard import signature_tree
from feedlens.llm.jaccard.join import (
    drop_near_duplicates,
    find_duplicate_groups,
    find_similar_pairs,
)
from feedlens.llm.jaccard.postings import PACKED_SCHEMA, Postings, bundle_width
from feedlens.llm.jaccard.settings import SimilaritySettings
from feedlens.llm.jaccard.shingles import build_shingle_sets
from feedlens.llm.jaccard.signature_tree import (
    UnionFind,
    build_tree,
    join_trees,
    make_leaves,
)
from feedlens.operators import skew
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_texts_df,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_same_rows

# Limits low enough that blocks are split into chunks and shared passages count as frequent.
SMALL_SHARD_CONFIG = SimilaritySettings(
    postings_per_shard=500, chunk_documents=7, probe_every=4
)
TEXT_FRAGMENTS = [*"aAé É\t\n\x0b\xa0\x00", "b ", "abcdefgh", "abcdefghijklmnopq "]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=2,
    max_size=4,
)
SETS = st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=25)
IDS = st.integers(-300, 300) | st.sampled_from([-(2**63), 2**63 - 1, 0, 254, 255, 256])
POSTINGS = st.lists(st.tuples(st.integers(0, 6), st.integers(0, 2**32 - 1), IDS))


def make_near_duplicate_corpus():
    """Generate edited copies above and below the threshold, a chain, and texts sharing a passage."""
    rng, texts = random.Random(5), []
    for seed in range(3):
        for _ in range(30):
            words = generate_words(seed, 50)[: rng.choice([38, 45, 50, 50])]
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = rng.choice(["x", "y"])
            texts.append(" ".join(words))
    texts += [
        " ".join(generate_words(7, 120)[start : start + 40])
        for start in range(0, 80, 4)
    ]
    texts += [
        " ".join(generate_words(8, 30) + generate_words(100 + n, n % 14))
        for n in range(40)
    ]
    # The last two have 3 of 4 shingles in common, which is exactly the threshold.
    texts += ["a B", "A  b", "a b c", "a b c d e f g", "a b c d e f g h"]
    return list(zip(rng.sample(range(-100, 10**6), len(texts)), texts, strict=True))


@settings(deadline=None)
@given(TEXTS, st.sampled_from([1, 2, 5]))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = [set(row.tolist()) for row in build_shingle_sets(pa.array(texts), width)]
    unhashed = [brute_force.shingles(text, width) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed, unhashed)
    )
    assert actual == expected


@given(POSTINGS, st.integers(1, 4))
def test_postings_pack_unpack_round_trip(postings, width):
    shards, keys, doc_ids = np.array(postings, np.int64).reshape(-1, 3).T
    columns = Postings(shards, keys.astype(np.uint32), doc_ids).pack(width)
    batch = pa.record_batch(
        list(columns), names=[field.split()[0] for field in PACKED_SCHEMA.split(",")]
    )
    assert sorted(zip(*Postings.unpack(batch), strict=True)) == sorted(postings)


def test_packed_postings_stay_compact_with_millions_of_shards():
    n_shards, n_postings = 9_000_000, 300_000
    shards = np.random.default_rng(0).integers(n_shards, size=n_postings)
    postings = Postings(shards, shards.astype(np.uint32), np.arange(n_postings) // 200)
    columns = postings.pack(bundle_width(n_shards, SimilaritySettings().max_fan_out))
    assert len(columns[0]) <= n_postings / 100
    assert sum(column.nbytes for column in columns) < 8 * n_postings


@settings(deadline=None)
@given(SETS, st.sampled_from([30, 75, 100]))
def test_tree_join_does_not_prune_similar_pairs(sets, threshold_pct):
    expected = brute_force.find_jaccard_pairs(dict(enumerate(sets)), threshold_pct)
    tree = build_tree(
        make_leaves(Ragged.of_rows([list(shingles) for shingles in sets], np.int64))
    )
    pairs = [tuple(sorted(pair)) for pair in join_trees(tree, tree, threshold_pct)]
    assert sorted(pairs) == sorted(expected)
    nodes = range(len(sets))
    spanning_edges = list(join_trees(tree, tree, threshold_pct, UnionFind(nodes)))
    assert brute_force.components(nodes, spanning_edges) == brute_force.components(
        nodes, expected
    )


@pytest.mark.parametrize("group_size", [2, 512])
def test_tree_join_comparisons_are_linear_for_small_and_large_groups(
    monkeypatch, group_size
):
    may_link_spy = Mock(wraps=signature_tree._may_link)
    monkeypatch.setattr(signature_tree, "_may_link", may_link_spy)
    sets = [
        [-1 - n, *range(n // group_size * 20, n // group_size * 20 + 20)]
        for n in range(512)
    ]
    tree = build_tree(make_leaves(Ragged.of_rows(sets, np.int64)))
    assert (
        len(list(join_trees(tree, tree, 75, UnionFind(range(512)))))
        == 512 - 512 // group_size
    )
    assert may_link_spy.call_count < 6 * 512


@pytest.mark.parametrize(
    "similarity", [SimilaritySettings(), SMALL_SHARD_CONFIG], ids=["roomy", "cramped"]
)
def test_duplicate_groups_match_brute_force(spark, monkeypatch, similarity):
    if similarity is SMALL_SHARD_CONFIG:
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    rows = [
        *make_near_duplicate_corpus(),
        *EDGE_CASE_TEXTS[1:],
        (-7, EDGE_CASE_TEXTS[-1][1] + " more"),
        (-8, ""),
    ]
    sets = {doc_id: brute_force.shingles(text) for doc_id, text in rows}
    roots = brute_force.components(sets, brute_force.find_jaccard_pairs(sets))
    documents_df = make_texts_df(spark, [*rows, (None, "a b"), (-4, "a lesser text")])
    documents_df = with_conflicting_columns(documents_df, "component_id")
    groups_df = find_duplicate_groups(documents_df, similarity=similarity)
    assert_same_rows(
        groups_df, [(None, 1, None), *((n, len(sets[n]), roots[n]) for n in sets)]
    )


def test_bundling_postings_preserves_duplicate_groups(spark):
    rows = make_near_duplicate_corpus()
    sets = {doc_id: brute_force.shingles(text) for doc_id, text in rows}
    roots = brute_force.components(sets, brute_force.find_jaccard_pairs(sets))
    bundled_config = replace(
        SMALL_SHARD_CONFIG, max_fan_out=2, chunk_documents=len(rows)
    )
    groups_df = find_duplicate_groups(
        make_texts_df(spark, rows).repartition(5), similarity=bundled_config
    )
    assert_same_rows(groups_df.drop("n_shingles"), roots.items())


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = make_near_duplicate_corpus()
    min_ids = {
        brute_force.shingles(text): doc_id
        for doc_id, text in sorted(rows, reverse=True)
    }
    pairs_df, membership_df = find_similar_pairs(
        make_texts_df(spark, rows), similarity=SMALL_SHARD_CONFIG
    )
    assert_same_rows(
        pairs_df,
        brute_force.find_jaccard_pairs(
            {doc_id: shingles for shingles, doc_id in min_ids.items()}
        ),
    )
    expected = [(doc_id, min_ids[brute_force.shingles(text)]) for doc_id, text in rows]
    assert_same_rows(membership_df.drop("n_shingles"), expected)


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    rows = [(3, "a b"), (2, "A b"), (2, "A b"), (5, None), (6, None), (None, "a b")]
    documents_df = with_conflicting_columns(make_texts_df(spark, rows), "component_id")
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "component_id"),
        [(n, "mine") for n in (2, 5, 6, None)],
    )
