"""URL filter tests. All URLs are synthetic."""

import pytest

from feedlens.frames import create_small_dataframe
from feedlens.llm.queries import URL_RULES
from feedlens.llm.url_filter import TreeSettings, filter_urls
from feedlens.operators import skew
from tests.llm.support import with_conflicting_columns, generate_words
from tests.support import assert_same_rows, get_physical_plan

SCHEMA = "url string, is_spam boolean"
NAMES = sorted(set(generate_words(0, 40)))[:12]


def test_applies_longest_matching_rule_and_handles_edge_case_urls(spark):
    deep_path = "/a" * 20_000
    expected = [
        (
            "http://WWW.Example.NET/en/É?x#y",
            "www.example.net",
            "/en/É",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/en", "example.net", "/en", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://a.net?to=http://b.net/", "a.net", "", None, "allow"),
        ("http://a.net:80/", "a.net:80", "/", None, "allow"),
        ("x://É.org/fr/\n1", "É.org", "/fr/\n1", "org/fr/", "allow"),
        (f"http://long.org{deep_path}", "long.org", deep_path, None, "allow"),
        ("example.net/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages = create_small_dataframe(spark, [row[:1] for row in expected], "url string")
    pages = with_conflicting_columns(
        pages, "host", "rule", "shape", "verdict", "is_bad"
    )
    result = filter_urls(pages, URL_RULES, settings=TreeSettings(max_depth=1))
    assert_same_rows(result.select("url", "host", "path", "rule", "verdict"), expected)
    assert result.first()["shape"] == result.first()["a.b"] == "mine"
    assert "Python" not in get_physical_plan(result)
    assert filter_urls(pages.limit(0), []).collect() == []


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, 0])
def test_templates_propagate_labels_to_unlabelled_urls(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    labelled = [
        *((f"http://a.org/news/{n}", n == 0) for n in range(12)),
        *((f"http://a.org/tag/{name}", True) for name in NAMES),
        *(
            (f"http://b.org/{segment}/{n}", True)
            for segment in ("ad", "go")
            for n in range(3)
        ),
        *((f"http://b.org/docs/{n}", False) for n in range(3)),
        *((f"http://c.org/ad/{n}", True) for n in range(3)),
    ]
    expected = [
        ("http://a.org/news/77", "a.org/news/#n", 2 / 14, "allow"),
        ("http://a.org/tag/unseen", "a.org/tag/#any", 13 / 14, "block"),
        ("http://a.org/about", "a.org/about", 0.5, "allow"),
        # Three labels are too few to block a branch, but merging two such branches gives enough.
        ("http://b.org/ad/9", "b.org/#like:go/#n", 7 / 8, "block"),
        ("http://c.org/ad/9", "c.org/ad/#n", 4 / 5, "allow"),
        ("http://b.org/docs/9", "b.org/docs/#n", 1 / 5, "allow"),
        ("http://b.org/0123456789abcdef", "b.org/#id", 0.5, "allow"),
    ]
    pages = create_small_dataframe(
        spark, [*labelled, *((row[0], None) for row in expected)], SCHEMA
    )
    result = filter_urls(pages, [], is_bad="is_spam").where("is_spam IS NULL")
    assert_same_rows(result.select("url", "template", "purity", "verdict"), expected)
