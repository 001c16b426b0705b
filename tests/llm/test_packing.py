from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedlens.frames import create_small_dataframe
from feedlens.llm.packing import (
    Capacity,
    assemble_sequences,
    pack_best_fit,
    pack,
    tokenize_into_pieces,
)
from feedlens.llm.tables import get_tokenizer_path
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, make_texts_df, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

CAPACITIES = st.builds(
    Capacity,
    tokens=st.just(32),
    documents=st.integers(1, 8),
    attention=st.integers(100, 1_024),
    weights=st.sampled_from([(1, 0, 0), (1, 0.1, 0.1), (1, 1, 1), (0, 0, 1)]),
    fit=st.sampled_from(["dot", "norm"]),
)


def validate_and_collect_sequences(placements):
    """Assert that each sequence's pieces are contiguous and return their lengths per sequence."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sum(sequences[sequence_id])
        sequences[sequence_id].append(length)
    return list(sequences.values())


@settings(deadline=None)
@given(st.lists(st.integers(1, 32), max_size=40), CAPACITIES)
def test_pack_best_fit_matches_brute_force_and_respects_capacity(lengths, capacity):
    placements = list(
        zip(*pack_best_fit(np.array(lengths, int), capacity), strict=True)
    )
    assert placements == brute_force.best_fit(lengths, capacity)
    for pieces in validate_and_collect_sequences(
        (*placement, n) for placement, n in zip(placements, lengths, strict=True)
    ):
        assert sum(pieces) <= capacity.tokens and len(pieces) <= capacity.documents
        assert sum(n * n for n in pieces) <= capacity.attention or len(pieces) == 1


@pytest.mark.parametrize(("weights", "partner"), [((1, 0, 0), 1), ((0, 0, 1), 0)])
def test_weights_determine_which_residual_is_minimized(weights, partner):
    sequence_ids, _ = pack_best_fit(
        np.array([7, 4, 4, 2]), Capacity(10, weights=weights)
    )
    assert sequence_ids[3] == sequence_ids[partner]


def test_edge_case_documents_are_split_only_when_over_max_tokens(spark):
    path = get_tokenizer_path("byte_bpe_50k.json")
    rows = [*EDGE_CASE_TEXTS, *((n, " a" * n) for n in (63, 64, 127))]
    expected = []
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        pieces = np.split(
            token_ids, range((len(token_ids) - 1) % 64 + 1, len(token_ids), 64)
        )
        starts = accumulate(map(len, pieces), initial=0)
        for piece_index, (piece, start) in enumerate(zip(pieces, starts)):
            expected.append((doc_id, piece_index, start, len(piece), piece.tobytes()))
    documents_df = with_conflicting_columns(
        make_texts_df(spark, rows), "pieces", "length", "ids"
    )
    packed_df = pack(
        tokenize_into_pieces(documents_df, path, 2, max_tokens=64), Capacity(64)
    )
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    sequences = validate_and_collect_sequences(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    )
    assert max(map(sum, sequences)) == 64
    assert pack(tokenize_into_pieces(documents_df.limit(0), path, 2)).collect() == []


def test_assemble_sequences_concatenates_pieces_in_order(spark):
    documents_df = make_texts_df(spark, [(1, " a"), (2, " a a a"), (3, " a" * 5)])
    pieces_df = tokenize_into_pieces(
        documents_df, get_tokenizer_path("byte_bpe_50k.json"), 2, max_tokens=6
    )
    sequences = sorted(collect_rows(assemble_sequences(pack(pieces_df, Capacity(6)))))
    assert [row[2:] for row in sequences] == [([3], [6]), ([2, 1], [4, 2])]
    assert np.frombuffer(sequences[1][1], "<u4").tolist() == [257, 257, 257, 2, 257, 2]


def test_duplicate_rows_are_sharded_evenly_regardless_of_partitioning(spark):
    rows = [(0, 5)] * 300 + [(n, 1 + n % 16) for n in range(1, 500)]
    pieces_df = create_small_dataframe(spark, rows, "doc_id int, length int")
    pieces_df = with_conflicting_columns(pieces_df, "offset", "shard")
    packed_df = pack(pieces_df, Capacity(16), pieces_per_shard=200)
    assert_same_rows(packed_df.select("doc_id", "length"), rows)
    sequences = validate_and_collect_sequences(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    )
    assert len(sequences) < 1.03 * sum(length for _, length in rows) / 16
    shard_counts_df = (
        packed_df.where("doc_id = 0").groupBy(packed_df.sequence_id % 4).count()
    )
    assert collect_rows(shard_counts_df.select("count")) == [(75,)] * 4
    assert_same_rows(
        pack(pieces_df.repartition(3), Capacity(16), 200), collect_rows(packed_df)
    )


def test_pack_handles_null_and_oversized_lengths(spark):
    pieces_df = create_small_dataframe(spark, [(None,), (99,), (3,)], "length int")
    assert_same_rows(
        pack(pieces_df, Capacity(8)), [(99, 0, 0), (3, 1, 0), (None, 1, 3)]
    )
