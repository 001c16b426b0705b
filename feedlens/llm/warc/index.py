"""A two-level index from URL keys to the byte ranges of captures.

Captures are range-partitioned by key into sorted shards. Each shard is one file: compressed blocks
of a few thousand lines, followed by a sparse block index with each block's first key and byte
range. A lookup binary-searches the block index, then reads and binary-searches only the candidate
blocks.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from feedlens import storage
from feedlens.frames import estimate_num_partitions
from feedlens.llm.common.tasks import map_rows
from feedlens.llm.warc.files import GzipMemberWriter, open_member_file, read_member
from feedlens.session import task_count

CAPTURE_SCHEMA = (
    "url_key string, page_id bigint, archive string, offset bigint, length bigint"
)
LINES_PER_BLOCK = 3_000
LINES_PER_SHARD = 2_000_000
# Caps the size of the shard list broadcast during lookups. Past this limit, shards grow instead.
MAX_SHARDS = 20_000
# Shard and block boundary keys are truncated to this many characters.
_MAX_BOUNDARY_KEY_CHARS = 256
_SHARD_SCHEMA = (
    "first_key string, number int, file string, offset bigint, length bigint"
)
_BLOCK_SCHEMA = "file string, offset bigint, length bigint, low string, high string"


def _encode_block(rows: Iterable[Sequence]) -> bytes:
    return "\n".join(" ".join(map(str, row)) for row in rows).encode()


def _read_block(file: pa.NativeFile, offset: int, length: int) -> list[list[str]]:
    return [
        line.split(" ")
        for line in read_member(file, offset, length).decode().split("\n")
    ]


def _find_overlapping_entries(
    entries: Sequence[Sequence], low: str, high: str
) -> range:
    """Return the indices of `entries` (sorted by first key) that may overlap [low, high]."""
    start = bisect_left(entries, low[:_MAX_BOUNDARY_KEY_CHARS], key=itemgetter(0))
    return range(max(start - 1, 0), bisect_right(entries, high, key=itemgetter(0)))


def has_index(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains an index, even a partially written one."""
    return storage.exists(spark, f"{folder}/shards")


def build_index(
    captures: DataFrame, folder: str, lines_per_block: int = LINES_PER_BLOCK
) -> None:
    """Write an index of materialized captures to `folder`. Hot keys can span blocks and shards."""
    spark = captures.sparkSession
    storage.make_folder(spark, folder)
    target_shards = max(
        task_count(spark), math.ceil(captures.count() / LINES_PER_SHARD)
    )

    def write_shard(rows: Iterator[tuple]) -> Iterator[tuple]:
        for partition_id, partition_rows in groupby(rows, itemgetter(0)):
            with GzipMemberWriter(folder) as writer:
                block_index = [
                    (
                        lines[0][0][:_MAX_BOUNDARY_KEY_CHARS],
                        *writer.add(_encode_block(lines)),
                    )
                    for lines in batched(
                        (row[1:] for row in partition_rows), lines_per_block
                    )
                ]
                byte_range = writer.add(_encode_block(block_index))
                yield block_index[0][0], partition_id, writer.publish(
                    ".cdx.gz"
                ), *byte_range

    sort_keys = "url_key", "page_id"
    partitioned = captures.repartitionByRange(
        min(target_shards, MAX_SHARDS), *sort_keys
    )
    partitioned = partitioned.sortWithinPartitions(*sort_keys)
    shards = map_rows(
        partitioned.select(spark_partition_id(), "*"), write_shard, _SHARD_SCHEMA
    )
    shards.write.parquet(f"{folder}/shards")


def _repartition_and_sort(df: DataFrame, n_partitions: int, *keys: str) -> DataFrame:
    return df.repartition(n_partitions, *keys).sortWithinPartitions(*keys)


def find_captures(key_ranges: DataFrame, folder: str) -> DataFrame:
    """Return the captures with a key in [`low`, `high`], once per distinct matching range.

    Requests are partitioned by shard and then by block, so each block index and block is read once.
    """
    spark = key_ranges.sparkSession
    n_partitions = estimate_num_partitions(key_ranges)
    shard_rows = spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards").collect()
    shards = spark.sparkContext.broadcast(sorted(map(tuple, shard_rows)))

    def lookup_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (shard, *bounds)
            for bounds in rows
            for shard in _find_overlapping_entries(shards.value, *bounds)
        )

    def lookup_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for shard, requests in groupby(rows, itemgetter(0)):
            _, _, filename, *byte_range = shards.value[shard]
            with open_member_file(folder, filename) as file:
                block_index = _read_block(file, *byte_range)
            for _, *bounds in requests:
                for block in _find_overlapping_entries(block_index, *bounds):
                    yield filename, *map(int, block_index[block][1:]), *bounds

    def lookup_captures(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (filename, *byte_range), requests in groupby(rows, itemgetter(0, 1, 2)):
            with open_member_file(folder, filename) as file:
                lines = _read_block(file, *byte_range)
            keys = [line[0] for line in lines]
            for *_, low, high in requests:
                matches = lines[bisect_left(keys, low) : bisect_right(keys, high)]
                for key, page_id, archive, offset, length in matches:
                    yield key, int(page_id), archive, int(offset), int(length)

    requests = key_ranges.select("low", "high").dropna().distinct()
    requests = map_rows(requests, lookup_shards, "shard int, low string, high string")
    requests = map_rows(
        _repartition_and_sort(requests, n_partitions, "shard"),
        lookup_blocks,
        _BLOCK_SCHEMA,
    )
    return map_rows(
        _repartition_and_sort(requests, n_partitions, "file", "offset"),
        lookup_captures,
        CAPTURE_SCHEMA,
    )
