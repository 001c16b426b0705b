import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedlens.frames import create_small_dataframe
from feedlens.llm.common.components import (
    connected_components,
    local_connected_components,
)
from feedlens.llm.common.ragged import Ragged
from feedlens.llm.common.rows import balanced_sample, sanitize_text
from feedlens.llm.common.texts import (
    CharacterTable,
    code_points,
    dictionary_encode_words,
    iter_slices,
    encode_utf8,
)
from tests.llm import brute_force
from tests.support import assert_same_rows, collect_rows

TEXTS = st.lists(st.text(), min_size=1).map(pa.array)
EDGES = st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1)


@given(TEXTS)
def test_code_point_and_dictionary_encodings_round_trip(texts):
    assert encode_utf8(code_points(texts)).to_strings() == texts
    data = Ragged.of_binary(texts)
    words, word_ids = dictionary_encode_words(data, data.values == ord("0"))
    assert word_ids.expand(Ragged.of_binary(words)).to_strings() == texts


@given(st.text())
def test_character_table_maps_each_utf8_byte_to_its_character_value(text):
    expected = [char.isalpha() for char in text for _ in char.encode()]
    data = np.frombuffer(text.encode(), np.uint8)
    assert CharacterTable(str.isalpha).of_utf8(data).tolist() == expected


def test_iter_slices_does_not_split_oversized_texts():
    texts = pa.array(["ab", "cd", "e" * 50, "", "f", "g"])
    slices = iter_slices(texts, 4, max_rows=2)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_sanitize_text_replaces_nulls_and_invalid_utf8(spark):
    texts_df = spark.sql("VALUES (NULL), (string(X'61FF')) AS t(text)")
    assert collect_rows(texts_df.select(sanitize_text("text"))) == [("",), ("a�",)]


@given(EDGES)
def test_local_connected_components_match_brute_force(edges):
    roots = local_connected_components(20, *np.transpose(edges))
    assert dict(enumerate(roots)) == brute_force.components(range(20), edges)


@pytest.mark.parametrize("links_per_task", [1_000, 60])
def test_distributed_connected_components_handle_long_path_and_hub(
    spark, links_per_task
):
    path = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(450, 550)),
        (7, 7),
        (900, 901),
    ]
    edges_df = create_small_dataframe(
        spark, [*edges, *edges[:3], (None, 5)], "a bigint, b bigint"
    )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(edges_df, links_per_task)
    assert_same_rows(
        components_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(3_000).selectExpr("id", "if(id < 4, 'rare', 'common') AS label")
    sample_df, classes = balanced_sample(df, 20)
    assert classes == ["common", "rare"]
    assert dict(sample_df.groupBy("label").count().collect()) == {
        "common": 10,
        "rare": 4,
    }
    assert_same_rows(balanced_sample(df.repartition(5), 20)[0], collect_rows(sample_df))
