"""Near-duplicate detection using the exact Jaccard similarity of word shingles.

Documents with identical shingle sets are first deduplicated to one representative. `blocks` then
generates candidates, which are compared tile by tile using signature trees. No candidate is
dropped, so results are exact except for 64-bit shingle hash collisions.

All functions process full texts of any length and require integer ids. Null or blank texts never
match, even each other. The threshold is inclusive. Rows with the same id are deduplicated, keeping
the maximum text value. Null ids never match. Other columns do not affect matching, regardless of
their names, and empty input produces empty output.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from feedlens.frames import materialize, materialize_with_cleanup
from feedlens.llm.common.components import connected_components
from feedlens.llm.common.rows import deduplicate_by_key, sanitize_text
from feedlens.llm.common.tasks import Columns, with_text_columns
from feedlens.llm.jaccard.blocks import assign_blocks
from feedlens.llm.jaccard.settings import SimilaritySettings
from feedlens.llm.jaccard.shingles import build_shingle_sets
from feedlens.llm.jaccard.tiles import (
    chunk_count,
    join_tiles,
    build_pivot_tiles,
    build_candidate_tiles,
)
from feedlens.operators.skew import skew_aware_left_join


class _Corpus:
    """Materialized DataFrames shared by the connected-components and all-pairs joins."""

    def __init__(
        self, documents: DataFrame, key: str, text: str, similarity: SimilaritySettings
    ) -> None:
        self._similarity = similarity
        texts = documents.select(col(key).cast("bigint"), sanitize_text(text)).toDF(
            "id", "text"
        )
        texts = deduplicate_by_key(texts, "id", "text")
        self.documents = materialize(self._fingerprints(texts), "fingerprints")
        by_set = self.documents.dropna().groupBy("digest", "size")
        sets = by_set.agg(F.min("id").alias("id"), count("*").alias("n_copies"))
        self.sets = materialize(sets, "sets")
        self.members = self._members(texts.dropna())
        candidate_ids = self.members.select(
            "id", lit(True).alias("is_needed")
        ).distinct()
        candidate_texts = skew_aware_left_join(texts, candidate_ids, "id").where(
            "is_needed"
        )
        self.texts = materialize(candidate_texts.drop("is_needed"), "candidates")

    def _fingerprints(self, texts: DataFrame) -> DataFrame:
        """Return (`id`, `size`, `digest`) rows. The digest is null for a null id or an empty set."""
        width = self._similarity.width

        def compute_fingerprints(batch: pa.Array) -> Columns:
            sets = build_shingle_sets(batch, width)
            return sets.lengths, [xxhash.xxh3_128_digest(row.data) for row in sets]

        fingerprints = with_text_columns(
            texts, "text", compute_fingerprints, "size bigint, digest binary"
        )
        can_match = col("id").isNotNull() & (col("size") > 0)
        return fingerprints.select(
            "id", "size", when(can_match, col("digest")).alias("digest")
        )

    def _members(self, texts: DataFrame) -> DataFrame:
        """Return members of blocks that may contain a match, with each block's `n_chunks` and `pivot`.

        At threshold t, the overlap of two similar sets covers at least 2t / (1 + t) of the smaller.
        The pivot is the member with the highest overlap bound relative to its size.
        """
        similarity = self._similarity

        def list_shingles(batch: pa.Array) -> Columns:
            sets = build_shingle_sets(batch, similarity.width)
            return [sets.with_values(sets.values.view(np.int64)).to_lists()]

        sample = texts.where(pmod(xxhash64("id"), lit(similarity.probe_every)) == 0)
        sample_shingles = with_text_columns(
            sample, "text", list_shingles, "shingles array<bigint>"
        )
        n_postings = self.documents.agg(F.sum("size")).first()[0] or 0
        sizes = self.sets.select("id", "size")
        members = assign_blocks(texts, sizes, sample_shingles, n_postings, similarity)
        members = materialize(members, "members")

        size = col("size")
        max_overlap = col("reach")
        percent = similarity.percent
        meets_overlap_bound = bool_or(
            (100 + percent) * max_overlap >= 2 * percent * size
        )
        blocks = members.groupBy("block").agg(
            (meets_overlap_bound & (count("*") > 1)).alias("is_open"),
            max_by("id", struct(max_overlap / size, "id")).alias("pivot"),
            chunk_count(similarity),
        )
        blocks = materialize(blocks.where("is_open").drop("is_open"), "blocks")
        return materialize(
            skew_aware_left_join(members, blocks, "block").dropna(), "members"
        )

    def components(self) -> DataFrame:
        """Return (`id`, `component`) for representatives, excluding each component's minimum id."""
        similarity = self._similarity
        edges = join_tiles(
            build_pivot_tiles(self.members), self.texts, similarity, spanning=True
        )
        components = connected_components(edges).toDF("id", "component")
        unresolved = self.members.where(col("n_chunks") > 1)
        if unresolved.isEmpty():
            return components
        labelled = skew_aware_left_join(
            skew_aware_left_join(unresolved, components, "id"),
            components.toDF("pivot", "centre"),
            "pivot",
        )
        label = coalesce("component", "id")
        columns = {"label": label, "is_central": label == coalesce("centre", "pivot")}
        labelled = materialize(labelled.withColumns(columns), "labels")
        tiles = build_candidate_tiles(labelled, similarity)
        edges = join_tiles(tiles, self.texts, similarity, spanning=True)
        return connected_components(edges.union(components)).toDF("id", "component")

    def links(self) -> DataFrame:
        """Return all similar (`left`, `right`) pairs of representatives, smaller id first."""
        members = self.members.withColumns(
            {"label": col("id"), "is_central": lit(False)}
        )
        tiles = build_candidate_tiles(members, self._similarity)
        pairs = join_tiles(tiles, self.texts, self._similarity, spanning=False)
        return pairs.select(
            least("left", "right"), greatest("left", "right")
        ).distinct()

    def spread(self, sets: DataFrame, group_col: str) -> DataFrame:
        """Propagate each set's `group_col` to its documents. Return (id, size, group) per document."""
        has_duplicates = (col("n_copies") > 1) | (col(group_col) != col("id"))
        groups = materialize(
            sets.where(has_duplicates).select("digest", group_col), "groups"
        )
        joined = skew_aware_left_join(self.documents, groups, "digest")
        return joined.select("id", "size", coalesce(group_col, "id"))


def find_duplicate_groups(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: SimilaritySettings = SimilaritySettings(),
) -> DataFrame:
    """Return `key`, `n_shingles` and `component_id` (the component's minimum id) per document.

    Pairs already in the same connected component are skipped, so a group of near-duplicates is
    processed in linear time.
    """

    def compute_groups() -> DataFrame:
        corpus = _Corpus(documents, key, text, similarity)
        sets = skew_aware_left_join(corpus.sets, corpus.components(), "id")
        groups = corpus.spread(
            sets.withColumn("group", coalesce("component", "id")), "group"
        )
        return groups.toDF(key, "n_shingles", "component_id")

    return materialize_with_cleanup(
        documents.sparkSession, "duplicates", compute_groups
    )


def find_similar_pairs(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: SimilaritySettings = SimilaritySettings(),
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of representatives (`left_id` < `right_id`) and a membership table.

    The membership table has `key`, `n_shingles` and `representative_id`, the minimum id among
    documents with the same shingle set.
    """
    corpus = _Corpus(documents, key, text, similarity)
    membership = corpus.spread(corpus.sets.withColumn("group", col("id")), "group")
    pairs = corpus.links().toDF("left_id", "right_id")
    return pairs, membership.toDF(key, "n_shingles", "representative_id")


def drop_near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: SimilaritySettings = SimilaritySettings(),
) -> DataFrame:
    """Keep the document with the minimum id in each duplicate group, preserving all columns."""
    documents = deduplicate_by_key(documents, key, text)
    texts = documents.select(key, text).toDF("id", "text")
    groups = find_duplicate_groups(texts, "id", "text", similarity)
    duplicates = groups.where(col("component_id") != col("id")).select(
        "id", "component_id"
    )
    rows = documents.select(
        col(key).cast("bigint").alias("id"), struct("*").alias("row")
    )
    return (
        skew_aware_left_join(rows, duplicates, "id")
        .where(col("component_id").isNull())
        .select("row.*")
    )
