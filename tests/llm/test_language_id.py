import numpy as np
import pyarrow as pa
import pytest

from feedlens.frames import create_small_dataframe
from feedlens.llm.language_id import (
    RIDGE,
    fit_languages,
    filter_identified_documents,
    compute_kernel,
    ngram_presence_matrix,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

SCHEMA = "doc_id bigint, text string, lang string"
LANGUAGES = sorted(SYLLABLES)


def make_labelled_rows(doc_ids, n_words=40):
    return [
        (
            doc_id,
            generate_text(doc_id, n_words, LANGUAGES[doc_id % 3]),
            LANGUAGES[doc_id % 3],
        )
        for doc_id in doc_ids
    ]


def test_kernel_is_normalized_count_of_shared_ngrams():
    def extract_ngrams(text):
        padded = (
            "   "
            + "".join(char if char.isalpha() else " " for char in text.lower())
            + "   "
        )
        ngrams = (
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        )
        return {ngram for ngram in ngrams if ngram.strip()}

    texts = ["The thing", "THE, the the", "über", "a", "42!", "κα ing"]
    sets = [extract_ngrams(text) for text in texts]
    presence = ngram_presence_matrix(pa.array(texts))
    overlaps = presence.astype(int) @ presence.T
    # Allow one hash collision, which is plausible with a hundred or so n-grams in 65,536 buckets.
    assert (
        np.triu(np.abs(overlaps - [[len(a & b) for b in sets] for a in sets])).sum()
        <= 1
    )
    sizes = np.maximum(overlaps.diagonal(), 1)
    assert compute_kernel(presence, presence) == pytest.approx(
        overlaps / np.sqrt(np.outer(sizes, sizes))
    )


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    train_rows = make_labelled_rows(range(30))
    test_rows = make_labelled_rows(range(100, 112), n_words=4)
    x_train, x_test = (
        ngram_presence_matrix(pa.array([row[1] for row in rows]))
        for rows in (train_rows, test_rows)
    )
    targets = np.eye(3)[[doc_id % 3 for doc_id, _, _ in train_rows]]
    coefficients = np.linalg.solve(
        compute_kernel(x_train, x_train) + RIDGE * np.eye(30), targets
    )
    scores = compute_kernel(x_test, x_train) @ coefficients
    expected = [
        (LANGUAGES[row.argmax()], pytest.approx(row.max(), abs=1e-6)) for row in scores
    ]
    model = fit_languages(create_small_dataframe(spark, train_rows, SCHEMA))
    predictions_df = model.predict(create_small_dataframe(spark, test_rows, SCHEMA))
    assert collect_rows(predictions_df.select("lang_pred", "score")) == expected


def test_model_with_few_landmarks_classifies_unseen_texts_and_edge_cases(spark):
    edge_cases = [
        (None, "the thing", "en"),
        (-1, None, "en"),
        (-2, "123", "de"),
        (-3, "κα", None),
    ]
    train_df = create_small_dataframe(
        spark, make_labelled_rows(range(300)) + edge_cases, SCHEMA
    )
    train_df = with_conflicting_columns(train_df, "label")
    model = fit_languages(train_df, max_examples=150, n_landmarks=12)
    holdout_df = model.predict(
        create_small_dataframe(
            spark, make_labelled_rows(range(500, 590), n_words=8), SCHEMA
        )
    )
    assert holdout_df.where("lang = lang_pred").count() == 90
    documents_df = with_conflicting_columns(
        make_texts_df(spark, EDGE_CASE_TEXTS), "score", "lang_pred"
    )
    predictions = model.predict(documents_df).collect()
    assert [(row.lang_pred, row.score) for row in predictions[1:4]] == [
        ("und", 0.0)
    ] * 3
    assert all(
        row.lang_pred in LANGUAGES and 0 <= row.score <= 1 for row in predictions[4:]
    )
    assert predictions[-1].lang_pred == "en" and len(predictions) == len(
        EDGE_CASE_TEXTS
    )
    assert model.predict(documents_df.limit(0)).collect() == []


def test_filter_drops_only_documents_with_unidentified_language(spark):
    valid_rows = [*make_labelled_rows(range(60)), (60, generate_text(60), None)]
    unknown_rows = [(61, "漢字と仮名の文", None), (62, "1 2 3", "en"), (63, None, None)]
    documents_df = with_conflicting_columns(
        create_small_dataframe(spark, valid_rows + unknown_rows, SCHEMA), "score"
    )
    filtered_df = filter_identified_documents(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text", "lang"), valid_rows)
    unlabelled_df = filter_identified_documents(documents_df.where("lang IS NULL"))
    assert_same_rows(unlabelled_df.select("doc_id"), [(60,), (61,)])
