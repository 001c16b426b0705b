"""WARC 1.1 (ISO 28500) response and revisit records, and URL sort keys."""

import hashlib
from string import ascii_lowercase, ascii_uppercase, punctuation
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    translate,
)

from feedlens.functions.columns import ColumnOrName
from feedlens.llm.common.rows import sanitize_text

RESPONSE, REVISIT = "response", "revisit"
_VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_BLANK_LINE = b"\r\n\r\n"
# Skips the scheme and user info. Captures the host, the port, and the path with its query string.
_URL_PATTERN = (
    r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#:]*)([^/?#]*)/?([^#]*)"
)


def url_key(url: ColumnOrName) -> Column:
    """Return a SURT-style key with the host reversed, so that a site's pages sort together.

    "https://www.Example.org/a?b#c" becomes "org,example)/a?b". The scheme, user info, "www",
    default ports, fragment and whitespace are dropped. A null or empty URL becomes ")/".
    """
    clean_url = regexp_replace(sanitize_text(url), r"[\x00-\x20]+", "")
    host, port, path_and_query = (
        regexp_extract(clean_url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    host = regexp_replace(
        translate(host, ascii_uppercase, ascii_lowercase), r"^www\.", ""
    )
    reversed_host = array_join(reverse(split(host, r"\.")), ",")
    return concat(
        reversed_host,
        regexp_replace(port, "^:(80|443)$", ""),
        lit(")/"),
        path_and_query,
    )


class Record(NamedTuple):
    """A page capture. For revisits, `refers_to` is the page ID of the response with the payload."""

    page_id: int
    url: str
    record_type: str
    refers_to: int | None
    payload_digest: str
    payload: bytes | None


RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, "
    "payload binary"
)


def _format_record_id(page_id: int) -> str:
    return f"<urn:x-page:{page_id}>"


def _parse_page_id(record_id: str) -> int:
    return int(record_id.removesuffix(">").rpartition(":")[2])


def _encode_uri(url: str | None) -> str:
    return quote(url, safe=punctuation) if url else _PLACEHOLDER_URL


def _format_headers(start_line: str, headers: dict[str, object]) -> bytes:
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def format_record(page: dict, date: str) -> bytes:
    """Serialize a page (`page_id`, `url`, `payload`, `refers_to`, `refers_to_url`) to WARC."""
    payload = page["payload"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers)
    headers = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": _format_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["refers_to"] is None:
        block += payload
    else:
        headers |= {
            "WARC-Type": REVISIT,
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(page["refers_to"]),
            "WARC-Refers-To-Target-URI": _encode_uri(page["refers_to_url"]),
            "WARC-Refers-To-Date": date,
        }
    return (
        _format_headers(_VERSION, headers | {"Content-Length": len(block)})
        + block
        + _BLANK_LINE
    )


def parse_record(content: bytes) -> Record:
    """Parse the output of `format_record`. Raises `ValueError` on a length or digest mismatch."""
    raw_headers, _, body = content.partition(_BLANK_LINE)
    version, *lines = raw_headers.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    if version != _VERSION or body[int(headers["Content-Length"]) :] != _BLANK_LINE:
        raise ValueError("not a whole WARC record")
    page_id = _parse_page_id(headers["WARC-Record-ID"])
    url = headers["WARC-Target-URI"]
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == REVISIT:
        return Record(
            page_id,
            url,
            REVISIT,
            _parse_page_id(headers["WARC-Refers-To"]),
            digest,
            None,
        )
    payload = body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)[2]
    if hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of page {page_id} does not match its digest")
    return Record(page_id, url, RESPONSE, None, digest, payload)
