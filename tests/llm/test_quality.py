import random

import numpy as np
import pytest

from feedlens.llm.quality import (
    BAD,
    assess_quality,
    fit_label_model,
    filter_high_quality_documents,
    with_signals,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_same_rows, get_physical_plan

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_counts_match_brute_force_without_python_udfs_or_shuffle(spark):
    rng, fragments = random.Random(3), [*"ab#|é😀\r\x0b\xa0  \n\n", "a b ", "a b\n"]
    rows = [*EDGE_CASE_TEXTS, (0, "spam " * 30_000)]
    rows += [(n, "".join(rng.choices(fragments, k=n % 40))) for n in range(1, 400)]
    signals = with_signals(
        with_conflicting_columns(make_texts_df(spark, rows), *COUNT_COLUMNS)
    )
    expected = [(doc_id, *brute_force.quality_counts(text)) for doc_id, text in rows]
    assert_same_rows(signals.select("doc_id", *COUNT_COLUMNS), expected)
    assert not any(
        node in get_physical_plan(signals) for node in ("Python", "Exchange")
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([[0.99, 0.95, 0.7, 0.9, 0.97], [0.9, 0.6, 0.8, 0.7, 0.5]])
    is_good = rng.random(50_000) < 0.7
    is_correct = rng.random((50_000, 5)) < accuracies[1 - is_good]
    votes = np.where(is_correct == is_good[:, None], 1, -1) * (
        rng.random((50_000, 5)) < 0.8
    )
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.07)
    assert model.good_share == pytest.approx(0.7, abs=0.03)
    error_rate = np.mean((model.posteriors(votes) >= 0.5) != is_good)
    assert error_rate < np.mean((votes != BAD).all(axis=1) != is_good) / 3


def test_rejects_low_quality_documents_but_tolerates_one_failed_rule(spark):
    # Synthetic low-quality documents: navigation menus, symbol runs and all-caps text.
    bad_texts = [
        sep.join(generate_words(n, 70)) for sep in (" | ", "### ") for n in range(15)
    ]
    bad_texts += ["!! ".join(generate_words(n, 70)).upper() for n in range(15)]
    good_texts = [generate_text(n) for n in range(200)] + [
        generate_text(n).replace(".", "") for n in range(200, 210)
    ]
    assessed = sorted(
        assess_quality(
            make_texts_df(spark, enumerate(good_texts + bad_texts))
        ).collect()
    )
    assert [row.kept for row in assessed] == [True] * len(good_texts) + [False] * len(
        bad_texts
    )
    assert BAD in assessed[205].votes and not any(row.base_failed for row in assessed)


def test_base_thresholds_are_exact_and_clean_corpus_is_retained(spark):
    distinct_words = sorted(set(generate_words(0, 200)))
    half_repeated = [*distinct_words[:13], *distinct_words[20:46], *distinct_words[:13]]
    word_lists = [
        distinct_words[:50],
        half_repeated,
        distinct_words[:49],
        half_repeated[:20] + half_repeated[21:],
    ]
    rows = [(n, " ".join(words)) for n, words in enumerate(word_lists)]
    assessed = assess_quality(make_texts_df(spark, rows)).select(
        "doc_id", "base_failed"
    )
    assert_same_rows(assessed, enumerate([False, False, True, True]))

    clean_rows = [
        (None, generate_text(1)),
        *((n, generate_text(n)) for n in (7, 7, *range(10, 40))),
    ]
    rows = [*clean_rows, *EDGE_CASE_TEXTS[:-1], (7, "too short")]
    documents = with_conflicting_columns(make_texts_df(spark, rows), "kept", "votes")
    filtered = filter_high_quality_documents(documents)
    assert filtered.columns == documents.columns
    assert_same_rows(filtered.select("doc_id", "text"), clean_rows)
