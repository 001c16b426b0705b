import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from feedlens.frames import create_small_dataframe
from feedlens.functions import text
from tests import brute_force
from tests.support import collect_rows


def collect_text_metrics(spark, texts):
    df = create_small_dataframe(spark, [(value,) for value in texts], "t string")
    metrics = (text.words, text.word_count, text.char_count, text.tags)
    return collect_rows(
        df.select([metric("t").alias(metric.__name__) for metric in metrics])
    )


@pytest.mark.parametrize(
    ("value", "words", "n_chars", "tags"),
    [
        ("", [""], 0, []),
        ("   ", [], 3, []),
        ("a  b", ["a", "", "b"], 4, []),
        (" a", ["", "a"], 2, []),
        ("a b  ", ["a", "b"], 5, []),
        ("a\tb\n#c", ["a\tb\n#c"], 6, []),
        ("é😀", ["é😀"], 3, []),
        ("😀", ["😀"], 2, []),
        ("漢", ["漢"], 1, []),
        ("é漢", ["é漢"], 2, []),
        ("# ##x a#b", ["#", "##x", "a#b"], 9, ["", "#x"]),
        ("#A #a #a", ["#A", "#a", "#a"], 8, ["A", "a", "a"]),
    ],
)
def test_edge_cases(spark, value, words, n_chars, tags):
    assert collect_text_metrics(spark, [value]) == [(words, len(words), n_chars, tags)]


def test_null_text_returns_null(spark):
    assert collect_text_metrics(spark, [None]) == [(None, None, None, None)]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("  ##ab\t\n\x00  é😀", max_size=12), min_size=40, max_size=40))
def test_text_metrics_match_reference_implementation(spark, texts):
    expected = [
        (
            words,
            len(words),
            len(value.encode("utf-16-le")) // 2,
            brute_force.tags(value),
        )
        for value, words in zip(texts, map(brute_force.words, texts), strict=True)
    ]
    assert collect_text_metrics(spark, texts) == expected


def test_char_count_supports_code_points(spark):
    assert (
        spark.range(1).select(text.char_count(lit("é😀"), code_points=True)).first()[0]
        == 2
    )


def test_normalize_tag_lowercases_and_strips_only_trailing_punctuation(spark):
    expected = {"End!?…": "end", "a.b.": "a.b", "!!": "", "x-": "x-", "ΟΔΟΣ": "οδος"}
    df = create_small_dataframe(spark, [(tag,) for tag in expected], "tag string")
    assert dict(df.select("tag", text.normalize_tag("tag")).collect()) == expected


def test_bag_of_words_digest_ignores_order_but_not_counts_or_empty_tokens(spark):
    rows = [
        ("a b", 1),
        ("b a ", 1),
        ("a b", 0),
        ("a a b", 1),
        ("a  b", 1),
        ("", 1),
        (" ", 1),
    ]
    df = create_small_dataframe(spark, rows, "t string, label int")
    digests = collect_rows(df.select(text.bag_of_words_digest("t", "label")))
    assert digests[0] == digests[1]
    assert len(set(digests)) == len(rows) - 1
