"""Toxicity classifier tests. All texts, including the insults, are synthetic."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlens.frames import create_small_dataframe
from feedlens.llm.common.texts import code_points
from feedlens.llm.toxicity import lattice
from feedlens.llm.toxicity.classifier import deobfuscate, fit_toxicity
from feedlens.llm.toxicity.language_model import (
    START_STATE,
    advance,
    fit_character_model,
    to_symbols,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

INSULTS = ["idiot", "stupid", "loser", "moron"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def corpus(spark):
    def sample_insults(doc_id):
        return " ".join(random.Random(doc_id).sample(INSULTS, 2)) * (doc_id % 4 == 0)

    return make_texts_df(
        spark,
        [
            (doc_id, f"{generate_text(doc_id, 30)} {sample_insults(doc_id)}")
            for doc_id in range(400)
        ],
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(400)]
    labels += [(None, 1), (1, None), (0, 1), (2, 7)]
    documents = with_conflicting_columns(corpus(spark), "toxic", "label")
    return fit_toxicity(documents, create_small_dataframe(spark, labels, LABEL_SCHEMA))


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("You 1D10T!", "you idiot!"),
        ("$tup!d l0s3r", "stupid loser"),
        ("the m o r o n.", "the moron."),
        ("s.t.u.p.i.d i-d-1-o-t", "stupid idiot"),
        ("stuuuupid looooserrr", "stupid loser"),
        ("the 2024 thing$$$ worst!!", "the 2024 thing$$$ worst!!"),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_text(model, written, meant):
    restored = lattice.restore(pa.array(["a ", written, "", "b c"]), model.characters)
    assert restored.to_pylist() == ["a ", meant, "", "b c"]


@settings(deadline=None, max_examples=40)
@given(st.text("iot10$.", min_size=1, max_size=5))
def test_viterbi_finds_minimum_cost_path(model, token):
    points = code_points(pa.array([token]))
    arc_labels, arc_costs = lattice._build_arcs(
        points.values, lattice._compute_edit_costs(points)
    )
    min_costs = {}
    for arcs in product(*(np.flatnonzero(np.isfinite(row)) for row in arc_costs)):
        output_points = [
            point for point in arc_labels[range(len(token)), arcs] if point >= 0
        ]
        cost = arc_costs[range(len(token)), arcs].sum()
        state = np.array([START_STATE])
        for symbol in to_symbols(np.array([*output_points, ord(" ")]))[:, None]:
            cost = cost + model.characters.cost(state, symbol)[0]
            state = advance(state, symbol)
        text = "".join(map(chr, output_points))
        min_costs[text] = min(cost, min_costs.get(text, np.inf))
    [restored] = lattice.restore(pa.array([token]), model.characters).to_pylist()
    assert min_costs[restored] == pytest.approx(min(min_costs.values()), abs=1e-3)


def test_character_model_counts_all_documents_regardless_of_partitioning(spark, model):
    doubled_model = fit_character_model(
        corpus(spark).union(corpus(spark)).repartition(3)
    )
    assert np.array_equal(doubled_model.tables, 2 * model.characters.tables)


def test_unseen_texts_are_scored_after_deobfuscation(spark, model):
    long_text = EDGE_CASE_TEXTS[-1][1]
    toxic_texts = [
        f"{generate_text(900)} 5tup1d",
        f"i d i o t {generate_text(901)}",
        f"{long_text} m0r0n",
    ]
    rows = [
        *EDGE_CASE_TEXTS,
        (0, generate_text(902)),
        *((1, text) for text in toxic_texts),
    ]
    documents = with_conflicting_columns(make_texts_df(spark, rows), "score", "terms")
    scored = model.score(documents).collect()
    predictions = [(row.doc_id, row.score >= 0.5) for row in scored]
    assert_same_rows(predictions, [(doc_id, doc_id == 1) for doc_id, _ in rows])
    assert all(0 < row.score < 1 and row["row"] == "mine" for row in scored)
    assert "moron" in scored[-1].terms and scored[1].score == pytest.approx(model.leak)
    assert model.score(documents.limit(0)).collect() == []
    restored = deobfuscate(
        make_texts_df(spark, [(1, "L0SER"), (2, None)]), model.characters
    )
    assert collect_rows(restored.select("restored")) == [("loser",), ("",)]


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)]])
def test_insufficient_labels_produce_empty_lexicon(spark, labels):
    documents = make_texts_df(spark, [(0, "idiot"), (1, None)])
    model = fit_toxicity(documents, create_small_dataframe(spark, labels, LABEL_SCHEMA))
    assert collect_rows(model.score(documents).select("terms")) == [([],), ([],)]
