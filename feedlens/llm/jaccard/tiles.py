"""Split blocks of any size into task-sized tiles and run the similarity join on each tile.

A tile is either a self-join of one chunk of a block or a join between two chunks. Its rows are
keyed by `block`, `first` and `second`. Each row also has an `id`, a `label` shared by documents
known to be connected, and an `is_second` flag marking its side of the join.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from feedlens.frames import materialize, estimate_num_partitions
from feedlens.llm.common.tasks import Columns, map_groups
from feedlens.llm.jaccard.settings import SimilaritySettings
from feedlens.llm.jaccard.shingles import build_shingle_sets
from feedlens.llm.jaccard.signature_tree import (
    UnionFind,
    build_tree,
    join_trees,
    make_leaves,
)
from feedlens.operators.skew import skew_aware_left_join

_TILE_KEYS = ("block", "first", "second")
_REACH_LEVELS = 16
_ROUNDING_TOLERANCE = 1e-9


def chunk_count(similarity: SimilaritySettings) -> Column:
    """Return an aggregate expression for the number of chunks a group of documents needs."""
    by_count = count("*") / similarity.chunk_documents
    return ceil(greatest(by_count, F.sum("size") / similarity.chunk_shingles)).alias(
        "n_chunks"
    )


def _assign_chunk() -> Column:
    return pmod(xxhash64("id"), "n_chunks")


def _explode_chunks(count_col: str = "n_chunks") -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build a self-join tile per chunk, replicating the block's `pivot` into each one.

    These fully resolve single-chunk blocks. In larger blocks, they connect all the pivot's matches.
    """
    is_pivot = col("id") == col("pivot")
    chunked = members.where(~is_pivot).withColumn("first", _assign_chunk())
    chunked = chunked.unionByName(
        members.where(is_pivot).withColumn("first", _explode_chunks())
    )
    tile_columns = {"second": col("first"), "label": col("id"), "is_second": lit(False)}
    return chunked.withColumns(tile_columns)


def _find_candidate_stratum_pairs(strata: DataFrame, percent: int) -> DataFrame:
    """Find each block's stratum pairs that may contain a new match (the traversal's top level)."""
    left, right = (
        strata.select("block", struct("*").alias(side)) for side in ("one", "other")
    )
    max_overlap = least("one.max_reach", "other.max_reach")
    sizes = col("one.min_size"), col("other.min_size")
    are_connected = coalesce(col("one.label") == col("other.label"), lit(False))
    # The union is the overlap plus each side's excess (the shingles that cannot overlap).
    max_similarity = 1 / (1 + col("one.min_excess") + col("other.min_excess"))
    return left.join(right.hint("merge"), "block").where(
        (col("one.stratum") <= col("other.stratum"))
        & ~are_connected
        & (100 * max_overlap >= percent * greatest(*sizes, sum(sizes) - max_overlap))
        & (100 * max_similarity >= percent - _ROUNDING_TOLERANCE)
    )


def build_candidate_tiles(
    members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Build tiles covering every candidate pair in a block that is not already connected.

    Each block is stratified by set size, overlap bound relative to size, and whether a member is
    connected to the pivot (`is_central`). Only stratum pairs that may contain a new match are tiled.
    """
    size, max_overlap = col("size"), col("reach")
    size_bin = floor(log2(size))
    overlap_bin = floor(_REACH_LEVELS * max_overlap / size)
    stratum = struct(
        "block", "is_central", size_bin.alias("magnitude"), overlap_bin.alias("level")
    )
    members = members.select(
        "block", "id", "label", "size", "reach", stratum.alias("stratum")
    )
    strata = members.groupBy("block", "stratum").agg(
        chunk_count(similarity),
        F.min(size).alias("min_size"),
        F.max(max_overlap).alias("max_reach"),
        F.min(size / max_overlap - 1).alias("min_excess"),
        when(F.min("label") == F.max("label"), F.min("label")).alias("label"),
    )
    strata = materialize(strata, "strata")

    def build_chunk_key(stratum_col: str, chunk_index: Column) -> Column:
        return struct(col(stratum_col).alias("stratum"), chunk_index.alias("number"))

    tiles = _find_candidate_stratum_pairs(strata, similarity.percent)
    for side, chunk_col in ("one", "first"), ("other", "second"):
        tiles = tiles.withColumn(chunk_col, _explode_chunks(f"{side}.n_chunks"))
        tiles = tiles.withColumn(
            chunk_col, build_chunk_key(f"{side}.stratum", col(chunk_col))
        )
    tile_chunks = explode(array_distinct(array("first", "second"))).alias("chunk")
    tiles = tiles.where(col("first") <= col("second")).select(*_TILE_KEYS, tile_chunks)
    chunked = skew_aware_left_join(
        members, strata.select("stratum", "n_chunks"), "stratum"
    ).select("id", "label", build_chunk_key("stratum", _assign_chunk()).alias("chunk"))
    tile_members = chunked.join(tiles.hint("merge"), "chunk")
    return tile_members.withColumn("is_second", col("chunk") != col("first"))


def join_tiles(
    tiles: DataFrame, texts: DataFrame, similarity: SimilaritySettings, spanning: bool
) -> DataFrame:
    """Return each tile's similar (`left`, `right`) pairs, or only a spanning forest if `spanning`."""

    def join_tile(tile: pa.RecordBatch) -> Columns:
        tile = tile.sort_by("id")
        ids = tile["id"].to_pylist()
        is_second = tile["is_second"].to_pylist()
        leaves = make_leaves(build_shingle_sets(tile["text"], similarity.width))
        first_tree = build_tree([leaf for leaf in leaves if not is_second[leaf.member]])
        second_tree = build_tree([leaf for leaf in leaves if is_second[leaf.member]])
        if tile["first"][0] == tile["second"][0]:
            second_tree = first_tree
        union_find = UnionFind(tile["label"].to_pylist()) if spanning else None
        pairs = list(
            join_trees(first_tree, second_tree, similarity.percent, union_find)
        )
        return [ids[left] for left, _ in pairs], [ids[right] for _, right in pairs]

    tile_texts = tiles.select(*_TILE_KEYS, "id", "label", "is_second").join(
        texts.hint("merge"), "id"
    )
    return map_groups(
        tile_texts,
        _TILE_KEYS,
        estimate_num_partitions(texts),
        join_tile,
        "left bigint, right bigint",
    )
