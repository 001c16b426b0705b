"""Blocking: assign documents to small blocks so that every similar pair shares at least one.

Shingles are ordered globally, rarest first. If two documents are similar, their first shared
shingle is followed in both by enough shingles to reach the required overlap (the prefix filter of
Chaudhuri, Ganti and Kaushik, 2006). A document with many unshared shingles is assigned no block.

A shingle's blocking key is the smallest id of any document containing it. Shingles from the same
passage therefore share a block, so near-duplicates fall into a few blocks, not one per shingle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode

from feedlens.frames import materialize, estimate_num_partitions
from feedlens.llm.common.hashing import mix64
from feedlens.llm.common.ragged import Ragged, run_offsets
from feedlens.llm.common.tasks import (
    Columns,
    map_batches,
    map_groups,
    split_text_batches,
)
from feedlens.llm.jaccard.postings import (
    PACKED_SCHEMA,
    Postings,
    bundle_width,
    unbundle,
)
from feedlens.llm.jaccard.settings import SimilaritySettings
from feedlens.llm.jaccard.shingles import build_shingle_sets
from feedlens.session import task_count

# Caps the broadcast at 24 MB. Shingles over the limit are counted as regular shingles.
MAX_COMMON_SHINGLES = 1_000_000
_MIN_PROBE_COUNT = 3
_KEY_MASK = 2**32 - 1


@dataclass(frozen=True)
class _CommonShingles:
    """Sorted hashes of frequent shingles, with their count and minimum document id in the sample.

    These shingles come last in the global order and are never partitioned by shingle.
    """

    hashes: np.ndarray
    counts: np.ndarray
    blocks: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of common shingles in `hashes` and their positions in this table."""
        positions = np.searchsorted(self.hashes, hashes)
        in_bounds = np.flatnonzero(positions < len(self.hashes))
        matched = in_bounds[self.hashes[positions[in_bounds]] == hashes[in_bounds]]
        return matched, positions[matched]


def _find_common_shingles(sample: DataFrame) -> _CommonShingles:
    """Collect the sample's most frequent shingles, using a count histogram to pick the cutoff."""
    frequencies = (
        sample.select("id", explode("shingles").alias("hash"))
        .groupBy("hash")
        .agg(F.count("*").alias("uses"), F.min("id").alias("block"))
    )
    frequencies = materialize(
        frequencies.where(col("uses") >= _MIN_PROBE_COUNT), "common"
    )
    histogram = sorted(frequencies.groupBy("uses").count().collect(), reverse=True)
    running_totals = zip(
        histogram, accumulate(count for _, count in histogram), strict=True
    )
    cutoff = next(
        (row.uses for row, total in running_totals if total > MAX_COMMON_SHINGLES), 0
    )
    table = frequencies.where(col("uses") > cutoff).toArrow()
    hashes, counts, blocks = (column.to_numpy() for column in table.columns)
    order = np.argsort(hashes.view(np.uint64))
    return _CommonShingles(hashes.view(np.uint64)[order], counts[order], blocks[order])


def _build_postings(
    ids: np.ndarray, sets: Ragged, common: _CommonShingles, n_shards: int
) -> Postings:
    """Build one posting per (document, shingle) pair.

    Keys are hashes truncated to 32 bits. Colliding shingles share a rank, which can only add
    candidates. Common shingles are hash-partitioned by document into shards `n_shards` and above.
    """
    doc_ids = np.repeat(ids, sets.lengths)
    keys = sets.values.astype(np.uint32)
    shards = (sets.values >> 32) * np.uint64(n_shards) >> 32
    matched, positions = common.find(sets.values)
    keys[matched], shards[matched] = (
        positions,
        n_shards + mix64(doc_ids[matched]) % n_shards,
    )
    return Postings(shards.view(np.int64), keys, doc_ids)


def _count_shared_shingles(
    shard: pa.RecordBatch, common: _CommonShingles, n_shards: int
) -> Columns:
    """Count the shingles each document shares with other documents, by rank and block."""
    shards, keys, doc_ids = Postings.unpack(shard)
    if shards[0] >= n_shards:
        ranks = 2**40 + common.counts[keys]
        blocks = common.blocks[keys]
    else:
        sorted_keys = np.sort(
            keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
        )
        counts = np.diff(run_offsets(sorted_keys >> 32))
        sorted_keys = sorted_keys[np.repeat(counts > 1, counts)]
        doc_ids = doc_ids[sorted_keys & _KEY_MASK]
        counts = counts[counts > 1]
        min_doc_ids = np.minimum.reduceat(doc_ids, np.cumsum(counts) - counts)
        ranks = np.repeat(counts, counts)
        blocks = np.repeat(min_doc_ids, counts)
    shared = pa.table({"id": doc_ids, "rank": ranks, "block": blocks})
    totals = shared.group_by(shared.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    # Sorted rows compress better in the shuffle.
    totals = totals.sort_by([("block", "ascending"), ("id", "ascending")])
    return [
        totals[name].combine_chunks() for name in (*shared.column_names, "count_all")
    ]


def assign_blocks(
    texts: DataFrame,
    sizes: DataFrame,
    sample: DataFrame,
    n_postings: int,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Return (`block`, `id`, `size`, `reach`) rows for the documents (`id`, `size`) in `sizes`.

    `reach` is an upper bound on the overlap with any document whose first shared block is this one.
    `texts` has the `id` and `text` of all documents, and `n_postings` is their total shingle count.
    `sample` has the `id` and `shingles` of a sample of those documents.
    """
    spark = texts.sparkSession
    n_shards = max(
        task_count(spark), math.ceil(n_postings / similarity.postings_per_shard)
    )
    width = bundle_width(n_shards, similarity.max_fan_out)
    n_tasks = estimate_num_partitions(texts)
    common = spark.sparkContext.broadcast(_find_common_shingles(sample))

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            sets = build_shingle_sets(batch["text"], similarity.width)
            yield _build_postings(
                batch["id"].to_numpy(), sets, common.value, n_shards
            ).pack(width)

    shared_counts = map_groups(
        unbundle(map_batches(texts, emit_postings, PACKED_SCHEMA), width, n_tasks),
        ["shard"],
        n_tasks,
        lambda shard: _count_shared_shingles(shard, common.value, n_shards),
        "id bigint, rank bigint, block bigint, count int",
    )
    suffix_window = Window.partitionBy("id").orderBy(desc("rank"), desc("block"))
    return (
        shared_counts.repartition(n_tasks, "id")
        .groupBy("id", "rank", "block")
        .agg(F.sum("count").alias("count"))
        .withColumn("reach", F.sum("count").over(suffix_window))
        .join(sizes.hint("merge"), "id")
        .where(100 * col("reach") >= similarity.percent * col("size"))
        .groupBy("block", "id", "size")
        .agg(F.max("reach").alias("reach"))
    )
