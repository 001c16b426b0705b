import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedlens.frames import create_small_dataframe
from feedlens.llm.common.ragged import Ragged
from feedlens.llm.tables import get_tokenizer_path
from feedlens.llm.tokens import sentence_piece
from feedlens.llm.tokens.agenda import MergeRules
from feedlens.llm.tokens.byte_level import BatchTokenizer
from feedlens.llm.tokens.sentence_piece import SentencePieceCodec
from tests.llm.support import EDGE_CASE_TEXTS, make_texts_df, with_conflicting_columns
from tests.support import assert_same_rows

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
# Unknown and control tokens, byte tokens for a space and a two-byte character, and space tokens.
EDGE_CASE_TOKEN_IDS = [0, 1, 2, 35, 155, 205, 259, 28705]
TEXT_FRAGMENTS = [
    *" \n\t\xa0　▁'aé漢😀1!\x00\x85",
    "  ",
    "the",
    "'s",
    "<|endoftext|>",
    "<s>",
    "ab" * 40,
]
TEXT = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=15
).map("".join)
BATCH = st.lists(TEXT, min_size=1, max_size=8)


def read_tokenizer_bytes(name):
    return Path(get_tokenizer_path(name)).read_bytes()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(SENTENCEPIECE_MODEL))


@pytest.fixture(scope="module")
def codec():
    return SentencePieceCodec(read_tokenizer_bytes(SENTENCEPIECE_MODEL))


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizers(request):
    content = read_tokenizer_bytes(request.param)
    return BatchTokenizer(content), Tokenizer.from_buffer(content)


@pytest.mark.parametrize("length", [5, 61, 63, 501])
def test_bpe_merges_by_rank_with_leftmost_tiebreak(length):
    rules = MergeRules({(0, 0): (1, 2), (0, 1): (0, 3)})
    words = [[0] * length, [0] * (length - 1) + [1], [], [1]]
    merged = rules.merge(Ragged.of_rows(words, np.int32))
    pairs = [2] * (length // 2)
    assert [row.tolist() for row in merged] == [
        [*pairs, 0],
        [*pairs[1:], 0, 3],
        [],
        [1],
    ]


@settings(deadline=None)
@given(BATCH)
def test_encode_matches_tokenizers_library(tokenizers, texts):
    tokenizer, reference = tokenizers
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [row.tolist() for row in tokenizer.encode(pa.array(texts))] == expected


def test_tokenizer_ignores_truncation_config():
    truncation = {
        "direction": "Right",
        "max_length": 2,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    config = json.loads(read_tokenizer_bytes("word_bpe_49k.json")) | {
        "truncation": truncation
    }
    assert (
        len(BatchTokenizer(json.dumps(config).encode()).encode(pa.array(["a b c"]))[0])
        == 3
    )


@settings(deadline=None)
@given(BATCH)
def test_encode_matches_sentencepiece_library(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert [row.tolist() for row in ids] == library.encode(texts)
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(EDGE_CASE_TOKEN_IDS) | st.integers(0, 31_999), min_size=1)
)
def test_decode_matches_sentencepiece_library(codec, library, ids):
    decoded = codec.decode(Ragged.of_rows([ids, [], ids], np.int32)).to_pylist()
    assert decoded == [library.decode(ids), "", library.decode(ids)]


def test_encode_validation_detects_incorrect_merges(codec, monkeypatch):
    monkeypatch.setattr(codec, "_rules", MergeRules({}))
    with pytest.raises(ValueError, match="disagrees"):
        codec.encode(pa.array(["hello"]))


def test_edge_case_rows_round_trip_without_truncation(spark, library):
    path = get_tokenizer_path(SENTENCEPIECE_MODEL)
    documents = with_conflicting_columns(
        make_texts_df(spark, EDGE_CASE_TEXTS), "ids", "decoded"
    )
    expected = [
        (doc_id, library.encode(text or ""), text or "", "mine")
        for doc_id, text in EDGE_CASE_TEXTS
    ]
    two_step_result = sentence_piece.decode(
        sentence_piece.encode(documents, path), path
    )
    for result in two_step_result, sentence_piece.encode_and_decode(documents, path):
        assert_same_rows(result.select("doc_id", "ids", "decoded", "row"), expected)
    assert sentence_piece.encode(documents.limit(0), path).collect() == []


def test_null_ids_decode_to_empty_string(spark, library):
    df = create_small_dataframe(
        spark, [(None,), ([None, *library.encode("a")],)], "ids array<int>"
    )
    decoded = sentence_piece.decode(df, get_tokenizer_path(SENTENCEPIECE_MODEL))
    assert_same_rows(decoded.select("decoded"), [("",), ("a",)])
