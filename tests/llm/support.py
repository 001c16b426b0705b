"""Shared data and helpers for the corpus operator tests. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from itertools import product

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedlens.frames import create_small_dataframe
from tests.support import assert_same_rows

SYLLABLES = {
    "en": ["the", "ing", "wor", "st", "an", "ly", "id", "ot", "ut"],
    "de": ["sch", "ein", "ung", "über", "keit", "zu", "ä"],
    "el": ["κα", "λό", "μος", "ττ", "ψη", "ρι"],
}


def generate_words(seed: int, n_words: int, lang: str = "en") -> list[str]:
    vocabulary = [
        "".join(parts)
        for n in (1, 2, 3)
        for parts in product(SYLLABLES[lang], repeat=n)
    ]
    return random.Random(seed).choices(vocabulary, k=n_words)


def generate_text(seed: int, n_words: int = 80, lang: str = "en") -> str:
    """Generate random text with ten words per line and a full stop at the end of each line."""
    words = generate_words(seed, n_words, lang)
    return "\n".join(
        " ".join(words[start : start + 10]) + "." for start in range(0, n_words, 10)
    )


# A null id, null, empty and blank texts, a duplicate row, unusual characters and a very long text.
EDGE_CASE_TEXTS = [
    (None, "a text without an id"),
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\x0b\x0c "),
    (-4, "the same row twice"),
    (-4, "the same row twice"),
    (-5, "\x00 😀 漢字   İ ß \U0010ffff"),
    (-6, generate_text(1, 40_000) + " " + "x" * 20_000),
]


def make_texts_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that may collide with output or temporary columns, plus one with a dotted name."""
    extra_names = "id", "row", "count", "digest", "size", "a.b"
    return df.withColumns({name: lit("mine") for name in (*names, *extra_names)})


def assert_matches_corpus_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `df` matches a DuckDB query, comparing only the columns the query returns."""
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(query)
        columns = [column[0] for column in result.description]
        assert_same_rows(df.select(columns), result.fetchall())
