"""Write pages to a collection of WARC archives and read them back through its index.

A collection contains `archives` (files with one gzip member per record) and `index`. Tasks open
these with Arrow, so the folder must be on a shared mount, HDFS, S3 or GCS.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    isnotnull,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)

from feedlens import storage
from feedlens.frames import materialize, estimate_num_partitions
from feedlens.llm.common.rows import deduplicate_by_key, sanitize_text
from feedlens.llm.common.tasks import map_rows
from feedlens.llm.warc.files import GzipMemberWriter, open_member_file, read_member
from feedlens.llm.warc.index import (
    CAPTURE_SCHEMA,
    LINES_PER_BLOCK,
    build_index,
    find_captures,
    has_index,
)
from feedlens.llm.warc.records import (
    RECORD_SCHEMA,
    format_record,
    parse_record,
    url_key,
)
from feedlens.operators.skew import skew_aware_left_join

MIN_REVISIT_BYTES = 1_000
ARCHIVE_BYTES = 2**30
# Requested records in each byte range of this size are read by a single task, in offset order.
_RANGE_BYTES = 8 * 2**20
_MAX_UNICODE_CHARACTER = "\U0010ffff"


def _with_revisit_references(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add `refers_to` and `refers_to_url` (null for responses). Groups by digest, not payload."""
    is_large = octet_length("payload") >= min_revisit_bytes
    pages = pages.withColumn("digest", when(is_large, unhex(sha2("payload", 256))))
    originals = (
        pages.where(is_large)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"), count("*").alias("count")
        )
        .where(col("count") > 1)
    )
    joined = skew_aware_left_join(
        pages, materialize(originals.drop("count"), "originals"), "digest"
    )
    original = when(col("original.page_id") != col("page_id"), col("original"))
    reference_columns = {
        "refers_to": original["page_id"],
        "refers_to_url": original["url"],
    }
    return joined.withColumns(reference_columns).drop("digest", "original")


def write_collection(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    lines_per_block: int = LINES_PER_BLOCK,
) -> None:
    """Write and index one WARC record per page, timestamped `captured_at` (default: now).

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest ID is
    written as a response and the rest as revisits. Payloads are never truncated. Null HTML becomes
    an empty payload, and a null or empty URL becomes about:blank. Record IDs must be unique, so
    rows with a null ID are dropped and the rest are deduplicated by ID, keeping the greatest
    (URL, HTML). Other columns are ignored. Empty input produces an empty collection.

    Only files from committed tasks are indexed, so a lost executor at worst leaves orphaned files.
    Raises `FileExistsError` if the folder already has an index.
    """
    spark = pages.sparkSession
    archive_folder = f"{folder}/archives"
    if has_index(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} holds a collection already")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select(
        col(key).cast("bigint").alias("page_id"),
        sanitize_text(url).alias("url"),
        sanitize_text(html).cast("binary").alias("payload"),
    )
    pages = deduplicate_by_key(
        pages.where(isnotnull("page_id")), "page_id", "url", "payload"
    )
    fields = "url_key", "page_id", "url", "payload", "refers_to", "refers_to_url"

    def write_archives(rows: Iterator[tuple]) -> Iterator[tuple]:
        for first_row in rows:
            index_entries = []
            with GzipMemberWriter(archive_folder) as writer:
                for row in chain([first_row], rows):
                    record = format_record(dict(zip(fields, row, strict=True)), date)
                    index_entries.append((row[:2], writer.add(record)))
                    if writer.size >= archive_bytes:
                        break
                filename = writer.publish(".warc.gz")
            yield from (
                (*capture_key, filename, *byte_range)
                for capture_key, byte_range in index_entries
            )

    storage.make_folder(spark, archive_folder)
    with storage.brief_scratch(spark):
        records = _with_revisit_references(pages, min_revisit_bytes).withColumn(
            "url_key", url_key("url")
        )
        captures = map_rows(records.select(*fields), write_archives, CAPTURE_SCHEMA)
        build_index(
            materialize(captures, "captures"), f"{folder}/index", lines_per_block
        )


def _read_ranges(key_ranges: DataFrame, folder: str) -> DataFrame:
    def read_records(rows: Iterator[tuple]) -> Iterator[tuple]:
        for filename, file_locations in groupby(rows, itemgetter(0)):
            with open_member_file(f"{folder}/archives", filename) as file:
                for (_, *byte_range), _ in groupby(file_locations):
                    yield parse_record(read_member(file, *byte_range))

    locations = find_captures(key_ranges, f"{folder}/index").select(
        "archive", "offset", "length"
    )
    offset_bucket = floor(col("offset") / _RANGE_BYTES)
    partitioned = locations.repartition(
        estimate_num_partitions(key_ranges), "archive", offset_bucket
    )
    return map_rows(
        partitioned.sortWithinPartitions("archive", "offset"),
        read_records,
        RECORD_SCHEMA,
    )


def read_urls(requests: DataFrame, folder: str, url: str = "url") -> DataFrame:
    """Read the distinct records matching the requested URLs by key. Null URLs are treated as empty.

    The columns are `page_id`, `url`, `record_type`, `refers_to`, `payload_digest` (hexadecimal
    SHA-1) and `payload`, which is null for revisits. A corrupt record fails the job.
    """
    key = url_key(url)
    return _read_ranges(requests.select(key.alias("low"), key.alias("high")), folder)


def read_prefixes(
    requests: DataFrame, folder: str, prefix: str = "prefix"
) -> DataFrame:
    """Like `read_urls`, but match URL keys by prefix, such as "org,example)/docs/"."""
    high = concat(prefix, lit(_MAX_UNICODE_CHARACTER))
    return _read_ranges(
        requests.select(col(prefix).alias("low"), high.alias("high")), folder
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's `columns` from its response, or with nulls if that is not in `records`.

    The columns can be the payload itself or, more cheaply, values derived from it.
    """
    records = materialize(records, "records")
    referenced_ids = records.select(col("refers_to").alias("page_id")).distinct()
    responses = records.join(referenced_ids.hint("merge"), "page_id").select(
        col("page_id").alias("refers_to"), struct(*columns).alias("response")
    )
    is_revisit = col("refers_to").isNotNull()
    revisits = skew_aware_left_join(
        records.where(is_revisit), materialize(responses, "responses"), "refers_to"
    )
    resolved = revisits.withColumns({name: col("response")[name] for name in columns})
    return records.where(~is_revisit).unionByName(resolved.drop("response"))
