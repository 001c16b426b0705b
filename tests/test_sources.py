import json
import random

import pytest
from pyspark.errors import PySparkException

from feedlens.frames import create_small_dataframe
from feedlens.session import scoped_settings
from feedlens.sources import tables
from feedlens.sources.feed import decode_feed
from feedlens.sources.geo import GEO_FIELDS, geo_points, parse_geo_lines
from feedlens.sources.lines import read_lines, scan_numbered_text
from feedlens.sources.reviews import labeled_reviews, parse_review_lines
from tests.support import assert_same_rows, make_lines_df, collect_rows


def test_geo_parser_preserves_commas_in_messages(spark):
    expected = {
        "1,2,3,4,hi,there": (1.0, 2.0, 3, 4, None, "hi,there", "there"),
        "1,2,3,4,1,hi, there,,": (1.0, 2.0, 3, 4, 1, "hi, there,,", " there"),
        "1,2,3,4,0": (1.0, 2.0, 3, 4, None, "0", "0"),
        "1,2,3,4,": (1.0, 2.0, 3, 4, None, "", "4"),
        " -1e2 ,.5,+3, 4": (-100.0, 0.5, None, None, None, None, " 4"),
        "x,y,3,4,header": (None,) * 7,
    }
    parsed_df = parse_geo_lines(make_lines_df(spark, expected))
    assert collect_rows(parsed_df.select(*GEO_FIELDS)) == list(expected.values())


def test_review_parser_reports_parse_status(spark):
    expected = {
        "fine   \t 1.0 ": ("ok", "fine ", 1),
        "  \t0  \t1": ("ok", "", 0),
        "bare\t1": ("no_delimiter", None, None),
        "half  \t0.5": ("bad_label", None, None),
        "1  \t": ("bad_label", None, None),
        "1": ("no_delimiter", None, None),
    }
    parsed_df = parse_review_lines(make_lines_df(spark, expected))
    assert collect_rows(parsed_df.select("status", "sentence", "label")) == list(
        expected.values()
    )


@pytest.mark.parametrize("parse", [geo_points, labeled_reviews])
def test_strict_parsing_fails_on_malformed_line(spark, parse):
    lines_df = make_lines_df(spark, ["1,2,fine  \t1", "broken"])
    assert parse(lines_df).count() == 1
    with pytest.raises(PySparkException, match="malformed line: broken"):
        parse(lines_df, strict=True).collect()


def test_decode_feed_validates_field_types(spark):
    # Synthetic messages, some deliberately corrupted.
    expected = {
        '{"id":9007199254740993,"text":"\\u00e9","lang":1}': (
            "post",
            2**53 + 1,
            "é",
            None,
        ),
        '{"id":1,"text":2}': ("bad", None, None, None),
        '{"id":1,"text":"cut"': ("bad", None, None, None),
        '{"id":1,"text":"a"}]': ("bad", None, None, None),
        '{"id":1,"text":"x"},0]junk': ("bad", None, None, None),
        '{"delete":{"id":4}}': ("delete", 4, None, None),
        '{"limit":{"missed":12}}': ("limit", None, None, 12),
        " ": ("blank", None, None, None),
    }
    decoded_df = decode_feed(make_lines_df(spark, expected))
    assert collect_rows(decoded_df.select("kind", "post_id", "text", "n_missed")) == [
        *expected.values()
    ]


def classify_with_strict_json(line):
    def reject_constant(constant):
        raise ValueError(constant)

    def is_int64(value):
        return type(value) is int and -(2**63) <= value < 2**63

    try:
        message = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return "bad" if line.strip(" ") else "blank"
    if not isinstance(message, dict):
        return "bad"
    if is_int64(message.get("id")) and isinstance(message.get("text"), str):
        return "post"
    if isinstance(message.get("delete"), dict) and is_int64(
        message["delete"].get("id")
    ):
        return "delete"
    return "limit" if isinstance(message.get("limit"), dict) else "bad"


def test_fuzzed_feed_classification_matches_strict_json_parser(spark):
    # Synthetic messages, randomly corrupted below.
    messages = [
        '{"id":1,"timestamp_ms":2,"user":{"id":3},"lang":"en","text":"a","geo":{"x":1.5,"y":2}}',
        '{"geo":{"x":1},"user":{"id":3,"tags":[1]},"quoted":{"id":4,"text":"q"},"text":"a","id":1}',
        '{"delete":{"id":1,"user_id":2}}',
        '{"limit":{"missed":7}}',
    ]
    fuzz_tokens = [
        *"{}[]\",:\\\t' 0-.ex",
        "",
        "NaN",
        "null",
        '"a"',
        "{}",
        "[]",
        '"id":',
        '"text":',
    ]
    rng = random.Random(0)
    lines = {message[:length] for message in messages for length in range(len(message))}
    for _ in range(20_000):
        line = rng.choice(messages)
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(line) + 1)
            end = start + rng.choice([0, 1, 3, 8])
            line = line[:start] + rng.choice(fuzz_tokens) + line[end:]
        lines.add(line)
    decoded_rows = collect_rows(
        decode_feed(make_lines_df(spark, lines)).select("line", "kind")
    )
    assert [
        row for row in decoded_rows if row[1] != classify_with_strict_json(row[0])
    ] == []


def test_line_numbers_follow_file_order_regardless_of_partitioning(spark, tmp_path):
    a_lines = [f"line {number}  \u0085 é" for number in range(300)] + ["", "no ending"]
    b_lines = [f"later {number}" for number in range(900)]
    (tmp_path / "a.txt").write_bytes("\r\n".join(a_lines).encode())
    (tmp_path / "b.txt").write_bytes("\n".join([*b_lines, ""]).encode())
    expected = list(enumerate(a_lines + b_lines, start=1))
    assert_same_rows(read_lines(spark, str(tmp_path)), expected)
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert_same_rows(scan_numbered_text(spark, str(tmp_path)), expected)


def test_read_centers_rejects_too_many_centers(spark, tmp_path, monkeypatch):
    path = str(tmp_path / "geo_centers.parquet")
    create_small_dataframe(
        spark, [(2, 0.0, 0.0), (1, 1.0, 1.0)], tables.CENTER_SCHEMA
    ).write.parquet(path)
    assert [
        center.center_id for center in tables.read_centers(spark, str(tmp_path))
    ] == [1, 2]
    monkeypatch.setattr(tables, "MAX_CENTERS", 1)
    with pytest.raises(ValueError, match="more than 1 centers"):
        tables.read_centers(spark, str(tmp_path))
