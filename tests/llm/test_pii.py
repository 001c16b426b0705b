"""PII detection and masking tests. All addresses and numbers are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedlens.llm.pii import detection
from feedlens.llm.pii.detection import (
    find_personal_data,
    find_spans,
    mask_spans,
    mask_personal_data,
)
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, make_texts_df, with_conflicting_columns
from tests.support import assert_same_rows

PLAIN_FRAGMENTS = [
    *"@.+- ()a_19é",
    "255",
    "256",
    "4111 1111 1111 1111",
    "x@y.org",
    "555 010 0199",
]
OBFUSCATED_FRAGMENTS = [
    " at ",
    " dot ",
    "[at]",
    "(.)",
    "one",
    " two",
    "un deux",
    "plus ",
    "７",
    "​",
    "о",
]
OBFUSCATED_FRAGMENTS += ["&#64;", "&#x2e;", "&#8203;", "&#1;", "%40", "%2B", " arroba "]


def text_strategy(fragments):
    return st.lists(st.sampled_from(fragments), max_size=25).map("".join)


@settings(max_examples=500, deadline=None)
@given(text_strategy(PLAIN_FRAGMENTS + OBFUSCATED_FRAGMENTS))
def test_unobfuscated_spans_match_brute_force(text):
    plain_spans = [span[:3] for span in find_spans(text) if not span.disguised]
    assert plain_spans == brute_force.find_pii_spans(text)


@settings(max_examples=40, deadline=None)
@given(
    st.lists(
        text_strategy(PLAIN_FRAGMENTS + OBFUSCATED_FRAGMENTS), min_size=20, max_size=20
    )
)
def test_batch_prefilter_does_not_drop_spans(texts):
    assert detection._find_in_batch(pa.array(texts)) == [
        find_spans(text) for text in texts
    ]


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo [at] example [dot] org"),
        ("email", "jo dot doe AT mail DOT example DOT org"),
        ("email", "jo.doe at example.org"),
        ("email", "jo_at_example_dot_org"),
        ("email", "jо＠еxample．org"),
        ("email", "j​o@exa­mple.org"),
        ("email", "oﬃce @ example . org"),
        ("email", "&#106;o&#x40;example&period;or&#103;"),
        ("email", "jo%40example%2Eorg"),
        ("email", "jo&nbsp;at&nbsp;example&nbsp;dot&nbsp;org"),
        ("email", "jo arroba example punto org"),
        ("phone", "%2B1&nbsp;555&nbsp;010&nbsp;0199"),
        ("ip", "one nine two dot zero dot two dot one"),
        ("ip", "192[.]0[.]2[.]1"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("card", "four one one one 1111–1111 eins uno un one"),
        ("phone", "plus one (555) zero one zero-0199"),
        ("phone", "+١ ٥٥٥ ٠١٠ ٠١٩٩"),
    ],
)
def test_obfuscated_pii_maps_to_source_offsets(kind, disguise):
    text = f"😀 One ﬁne​ day, write: {disguise}, or don't."
    [spans] = detection._find_in_batch(pa.array([text]))
    assert (kind, disguise) in [
        (span.kind, text[span.start : span.end]) for span in spans
    ]
    assert mask_spans(text, spans) == text.replace(disguise, f"[{kind.upper()}]")


@pytest.mark.parametrize(
    "text",
    [
        "Meet at noon. One or two dots.",
        "See it at example.org",
        "un jour, dos",
        "v1.2 at 3.50",
    ],
)
def test_no_false_positives_in_prose(text):
    assert find_spans(text) == []


@pytest.mark.parametrize("text", ["host7 at 192.0.2.1", "room4 at jo.doe@example.org"])
def test_span_excludes_preceding_word(text):
    assert [span.disguised for span in find_spans(text)] == [False]


@pytest.mark.parametrize("run", ["a", "1", "1 ", "a.", " ", "one ", "a at ", "+1"])
def test_repetitive_input_is_scanned_in_linear_time(run):
    text = run * 100_000 + "; jo@example.org"
    assert find_spans(text)[-1][:3] == ("email", len(text) - 14, len(text))


def test_masking_preserves_edge_case_rows_and_covers_full_text(spark):
    rows = [*EDGE_CASE_TEXTS, (1, EDGE_CASE_TEXTS[-1][1] + " 192.0.2.1")]
    documents = with_conflicting_columns(make_texts_df(spark, rows), "spans", "masked")
    masked = mask_personal_data(documents)
    assert masked.columns == documents.columns
    expected = [
        (doc_id, text and text.replace("192.0.2.1", "[IP]"), "mine")
        for doc_id, text in rows
    ]
    assert_same_rows(masked.select("doc_id", "masked", "row"), expected)
    assert find_personal_data(documents.limit(0)).collect() == []
