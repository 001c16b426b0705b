"""Cluster near-duplicate embedding vectors.

Identical vectors are deduplicated first. Each label's remaining vectors are hash-partitioned into
shards of bounded size, each shard is indexed with an HNSW graph, and every shard is queried with
all vectors of its label. Tasks emit counts and spanning edges, never all pairs in a cluster.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    md5,
    pmod,
    sequence,
    size,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from feedlens.frames import (
    materialize,
    materialize_with_cleanup,
    estimate_num_partitions,
)
from feedlens.llm.common.components import connected_components
from feedlens.llm.common.hashing import mix64
from feedlens.llm.common.ragged import Ragged
from feedlens.llm.common.rows import deduplicate_by_key
from feedlens.llm.common.tasks import Columns, map_groups
from feedlens.llm.embeddings.hnsw import Graph
from feedlens.llm.embeddings.shards import (
    SearchSettings,
    Shard,
    link_shards,
    l2_normalize,
)
from feedlens.operators.skew import skew_aware_left_join

_GRAPH_SCHEMA = (
    "space binary, n_shards bigint, shard bigint, id bigint, copies bigint, vector array<double>, "
    "place int, leader int, neighbours array<int>, beam int, recall double"
)
_TASKS_PER_GROUP = 2
_MAX_TASKS = 200_000


def _to_scaled_matrix(list_array: pa.Array) -> np.ndarray:
    """Stack the vectors, scaling each by a power of two to avoid overflow and preserve cosines."""
    vectors = list_array.flatten().to_numpy().reshape(len(list_array), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _build_graph(rows: pa.RecordBatch, search: SearchSettings) -> Columns:
    """Build a shard's graph as one row per vector, concatenating its neighbours across layers."""
    rows = rows.take(np.argsort(mix64(rows["id"].to_numpy())))
    vectors = _to_scaled_matrix(rows["vector"])
    graph = Graph.build(
        l2_normalize(vectors), search.degree, search.build_beam, search.threshold
    )
    shard = Shard(graph, vectors)
    audit_result = shard.audit(shard.probes(search), search.beam, search)
    indices = np.arange(len(rows))
    adjacency = [
        np.hstack([layer[i] for layer in graph.layers if i < len(layer)])
        for i in indices
    ]
    neighbours = Ragged.of_rows(adjacency, np.int32).to_lists()
    beam_widths, recalls = (np.full(len(rows), value) for value in audit_result)
    return *rows.columns, indices, graph.leaders, neighbours, beam_widths, recalls


def _load_shard(rows: pa.RecordBatch, degree: int) -> Shard:
    vectors = _to_scaled_matrix(rows["vector"])
    neighbours = Ragged.of_lists(rows["neighbours"])
    layer_offsets = [0, *range(2 * degree, len(neighbours[0]) + 1, degree)]
    row_starts = neighbours.offsets[:-1, None]
    layers = [
        neighbours.values[row_starts[neighbours.lengths >= end] + np.arange(start, end)]
        for start, end in pairwise(layer_offsets)
    ]
    return Shard(
        Graph(l2_normalize(vectors), rows["leader"].to_numpy(), layers), vectors
    )


def _link_tile(rows: pa.RecordBatch, search: SearchSettings) -> Columns:
    """Return the vectors that have matches within one shard or between a pair of shards.

    The first row is always emitted so that the audited recall is reported even without matches.
    """
    rows = rows.sort_by([("shard", "ascending"), ("place", "ascending")])
    split_index = np.count_nonzero(rows["shard"].to_numpy() == rows["shard"][0].as_py())
    shard_batches = [
        batch for batch in (rows[:split_index], rows[split_index:]) if len(batch)
    ]
    n_links, roots, recall = link_shards(
        [_load_shard(batch, search.degree) for batch in shard_batches],
        [batch["copies"].to_numpy() for batch in shard_batches],
        int(np.max(rows["beam"])),
        search,
    )
    ids = rows["id"].to_numpy()
    output_indices = np.union1d([0], np.flatnonzero(n_links))
    recalls = np.full(len(output_indices), min(recall, np.min(rows["recall"])))
    return (
        ids[output_indices],
        ids[roots[output_indices]],
        n_links[output_indices],
        recalls,
    )


def _fingerprint(*columns: Column) -> Column:
    return unhex(md5(to_json(struct(*columns))))


def _find_links(distinct_df: DataFrame, search: SearchSettings) -> DataFrame:
    """Return (`id`, `root`, `n_links`, `recall`) per matched vector in each tile (shard pair)."""
    shard_count_agg = ceil(count("*") / search.shard_size).alias("n_shards")
    spaces_df = materialize(distinct_df.groupBy("space").agg(shard_count_agg), "spaces")
    n_shards = col("n_shards")
    n_graphs, n_tiles = spaces_df.agg(
        F.sum(n_shards), F.sum(n_shards * (n_shards + 1) / 2)
    ).first()

    def get_task_count(n_groups: float | None) -> int:
        return max(
            estimate_num_partitions(distinct_df),
            min(int(_TASKS_PER_GROUP * (n_groups or 0)), _MAX_TASKS),
        )

    sharded_df = skew_aware_left_join(distinct_df, spaces_df, "space").select(
        "space",
        "n_shards",
        pmod(xxhash64("id"), n_shards).alias("shard"),
        "id",
        "copies",
        "vector",
    )
    build_graph = partial(_build_graph, search=search)
    graphs_df = map_groups(
        sharded_df,
        ["space", "shard"],
        get_task_count(n_graphs),
        build_graph,
        _GRAPH_SCHEMA,
    )
    tiles_df = (
        materialize(graphs_df, "graphs")
        .withColumn("other", explode(sequence(lit(0), n_shards - 1)))
        .withColumns(
            {"low": least("shard", "other"), "high": greatest("shard", "other")}
        )
    )
    schema = "id bigint, root bigint, n_links bigint, recall double"
    keys = ["space", "low", "high"]
    return map_groups(
        tiles_df,
        keys,
        get_task_count(n_tiles),
        lambda rows: _link_tile(rows, search),
        schema,
    )


def _assign_components(rows: DataFrame, search: SearchSettings) -> DataFrame:
    vector, label = col("vector"), col("label")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid_vector = is_finite & exists(vector, lambda value: value != 0)
    is_matchable = col("id").isNotNull() & label.isNotNull() & is_valid_vector
    hashes = (
        xxhash64(lit(seed), label, vector).alias(f"hash{seed}") for seed in range(2)
    )
    rows = rows.withColumn("digest", when(is_matchable, struct(*hashes)))
    distinct_df = (
        rows.where(col("digest").isNotNull())
        .groupBy("digest", _fingerprint(label, size(vector)).alias("space"), "vector")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    distinct_df = materialize(distinct_df, "vectors")
    links_df = materialize(_find_links(distinct_df, search), "links")
    min_recall = links_df.agg(coalesce(F.min("recall"), lit(1.0))).first()[0]
    components_df = connected_components(links_df.select("id", "root")).toDF(
        "id", "component"
    )
    counts_df = links_df.groupBy("id").agg(F.sum("n_links").alias("n_others"))
    assignments_df = (
        distinct_df.join(counts_df, "id", "left")
        .join(components_df, "id", "left")
        .select(
            "digest",
            (coalesce("n_others", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("component", "id").alias("component"),
        )
    )
    matched_df = materialize(assignments_df.where(col("n_links") > 0), "linked")
    component = coalesce("component", "id")
    return skew_aware_left_join(
        rows.select("id", "digest"), matched_df, "digest"
    ).select(
        "id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
        lit(min_recall).alias("audited_recall"),
    )


def near_duplicate_vectors(
    embeddings_df: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = "label",
    search: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return `id_col`, `n_links`, `component_id`, `kept` and `audited_recall` for each vector.

    Vectors are compared if they have the same dimension and, when `label_col` is set, the same
    label. `n_links` counts the other vectors found at or above the similarity threshold; pairs
    below it never match. `component_id` is the smallest id in the connected component, and that
    vector is marked `kept`. `audited_recall` is the minimum final recall across all shard audits.

    Rows with a null id or label never match, nor do vectors that are null, empty, all zero, or
    contain a null or non-finite element. Rows are deduplicated by id, keeping the greatest label
    and vector. Other columns are ignored, and empty input produces empty output.
    """
    vectors_df = embeddings_df.select(
        col(id_col).cast("bigint").alias("id"),
        (col(label_col) if label_col else lit(0)).alias("label"),
        col(vector_col).cast("array<double>").alias("vector"),
    )
    vectors_df = deduplicate_by_key(vectors_df, "id", "label", "vector")
    clusters_df = materialize_with_cleanup(
        vectors_df.sparkSession,
        "vector-groups",
        lambda: _assign_components(vectors_df, search),
    )
    return clusters_df.withColumnRenamed("id", id_col)
