"""WARC archive and index tests. All pages are synthetic."""

import gzip
import hashlib
import re

import pytest

from feedlens.frames import create_small_dataframe
from feedlens.llm.warc import collection, index
from feedlens.llm.warc.records import format_record, parse_record, url_key
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

SCHEMA = "page_id bigint, url string, html string"
LARGE, JUST_SMALL = "é" * 500, "x" * 999
PAGES = [
    *((n, f"http://www.site{n % 7}.org/{n}", f"<p>{n}</p>") for n in range(100)),
    *((n, "https://blog.site1.org/hot", LARGE) for n in range(100, 160)),
    (160, "http://a.org/", JUST_SMALL),
    (161, "http://a.org/#again", JUST_SMALL),
    (162, None, None),
    (163, "", ""),
    (164, "http://b.org/a b\r\nWARC-Type: forged/é", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (165, "http://c.org/" + "long/" * 5_000, "😀" * 1_000_000),
    (-166, "http://c.org/" + "long/" * 5_001, "\x00"),
]


def make_urls_df(spark, *urls):
    return create_small_dataframe(spark, zip(urls), "url string")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("collection")
    pages = create_small_dataframe(
        spark, [*PAGES, PAGES[0], (None, "http://a.org/", "no id")], SCHEMA
    )
    pages = with_conflicting_columns(pages, "payload", "refers_to", "url_key")
    collection.write_collection(
        pages, f"file://{path}", archive_bytes=3_000, lines_per_block=4
    )
    return path


def test_all_pages_round_trip_through_index(spark, folder):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        original_id = 159 if 100 <= page_id < 159 else None
        record_type = "revisit" if original_id else "response"
        expected.append(
            (
                page_id,
                record_type,
                original_id,
                hashlib.sha1(payload).hexdigest(),
                payload,
            )
        )
    records = collection.read_urls(
        make_urls_df(spark, *(url for _, url, _ in PAGES)), str(folder)
    )
    assert_same_rows(
        collection.resolve_revisits(records, "payload").drop("url"), expected
    )


def test_archives_are_valid_gzip_with_complete_records(folder):
    archives = list(folder.glob("archives/*.warc.gz"))
    n_records = 0
    content = b"".join(gzip.decompress(path.read_bytes()) for path in archives)
    assert len(archives) > 8 and content.count(LARGE.encode()) == 1
    while content:
        header, _, rest = content.partition(b"\r\n\r\n")
        assert (
            header.startswith(b"WARC/1.1\r\n") and header.count(b"\r\nWARC-Type: ") == 1
        )
        length = int(re.search(rb"Content-Length: (\d+)", header)[1])
        content = rest[length + 4 :]
        n_records = n_records + 1
    assert n_records == len(PAGES)


def test_url_and_prefix_lookups_return_only_matching_records(spark, folder):
    urls = make_urls_df(
        spark, "https://SITE3.org:443/10#top", "http://absent.org/", "http://z.zz/", "!"
    )
    assert collect_rows(collection.read_urls(urls, str(folder)).select("url")) == [
        (PAGES[10][1],)
    ]
    prefixes = make_urls_df(spark, "org,site1", "org,site1)/1", None)
    matches = collection.read_prefixes(prefixes, str(folder), "url").select("page_id")
    assert_same_rows(
        matches, [(page_id,) for page_id, url, _ in PAGES if "site1" in (url or "")]
    )


@pytest.mark.parametrize(
    ("key", "blocks"), [("a", []), ("c", [0]), ("d", [0, 1, 2]), ("z", [3])]
)
def test_index_prunes_blocks_by_key_range(key, blocks):
    assert (
        list(index._find_overlapping_entries(["b", "d", "d", "f"], key, key)) == blocks
    )


def test_url_key_reverses_host(spark):
    keys = make_urls_df(
        spark, "https://me@WWW.News.Example.org:8080/A?b#c", None
    ).select(url_key("url"))
    assert collect_rows(keys) == [("org,example,news:8080)/A?b",), (")/",)]


def test_parse_rejects_corrupt_record():
    page = {
        "page_id": 1,
        "url": "http://a.org/",
        "payload": b"hello",
        "refers_to": None,
    }
    record = format_record(page, "2024-05-17T22:00:00Z")
    for corrupt_record in record.replace(b"hello", b"jello"), record[:-5]:
        with pytest.raises(ValueError):
            parse_record(corrupt_record)


def test_existing_collection_is_not_overwritten(spark, tmp_path):
    first, second = (
        create_small_dataframe(spark, [(n, "http://example.org/", "x")], SCHEMA)
        for n in (1, 2)
    )
    collection.write_collection(first, str(tmp_path))
    with pytest.raises(FileExistsError):
        collection.write_collection(second, str(tmp_path))
    assert_same_rows(
        collection.read_urls(second, str(tmp_path)).select("page_id"), [(1,)]
    )
