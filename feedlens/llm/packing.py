"""Pack tokenized documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of the
squared lengths of its pieces. Pieces are placed longest first, each in the tightest-fitting
sequence that satisfies all three limits (Panigrahy et al., "Heuristics for Vector Bin
Packing", 2011).
"""

import math
from dataclasses import dataclass
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from feedlens.frames import estimate_input_bytes, materialize
from feedlens.functions.columns import ColumnOrName
from feedlens.llm.common.ragged import Ragged, ragged_arange, lengths_to_offsets
from feedlens.llm.common.tasks import Columns, map_groups, with_text_columns
from feedlens.llm.tokens.byte_level import load_tokenizer

SEQUENCE_TOKENS = 1024
PIECES_PER_SHARD = 50_000
_BYTES_PER_SHARD = 32 * 2**20
_SLICE_BYTES = 6 * 2**20


@dataclass(frozen=True)
class Capacity:
    """Per-sequence capacity limits and the best-fit heuristic.

    `attention` defaults to the cost of one piece that fills the sequence. Each residual capacity
    is normalized by its limit and weighted. `norm` minimizes the norm of the residual after
    placement; `dot` minimizes the dot product of the residual and the piece's demand.
    """

    tokens: int = SEQUENCE_TOKENS
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)
    fit: Literal["dot", "norm"] = "dot"

    def __post_init__(self) -> None:
        if (
            self.limits.min() < 1
            or min(self.weights) < 0
            or self.fit not in ("dot", "norm")
        ):
            raise ValueError(
                "capacities must be positive, weights not negative, fit dot or norm"
            )

    @property
    def limits(self) -> np.ndarray:
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, self.documents, attention])

    def need(self, length: int) -> np.ndarray:
        """Return a piece's demand vector. A piece that exceeds any limit takes a whole sequence."""
        demand = np.array([length, 1, length**2])
        return demand if (demand <= self.limits).all() else self.limits

    def slack(self, residual: np.ndarray, demand: np.ndarray) -> np.ndarray:
        """Score a piece's fit in each sequence (a row of `residual`). Lower is tighter."""
        terms = (
            residual * demand.astype(float)
            if self.fit == "dot"
            else (residual - demand) ** 2.0
        )
        return (terms * (self.weights / self.limits**2.0)).sum(axis=1)


def pack_best_fit(
    lengths: np.ndarray, capacity: Capacity
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's sequence and offset. Ties go to the earlier piece and the older sequence.

    Adding a piece only reduces a sequence's slack, so it remains the best fit for pieces of that
    length until it is full. All pieces of the same length are therefore placed in one step.
    """
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    residual = np.tile(capacity.limits, (len(lengths), 1))
    n_open = 0
    for length in np.unique(lengths)[::-1].tolist():
        pieces = np.flatnonzero(lengths == length)
        demand = capacity.need(length)
        eligible = np.flatnonzero(residual[:n_open, 0] >= demand[0])
        ranked = eligible[
            np.argsort(capacity.slack(residual[eligible], demand), kind="stable")
        ]
        candidates = np.concatenate([ranked, n_open + np.arange(len(pieces))])
        max_pieces = (residual[candidates][:, demand > 0] // demand[demand > 0]).min(
            axis=1
        )
        n_assigned = np.diff(np.minimum(lengths_to_offsets(max_pieces), len(pieces)))
        sequences[pieces] = assignments = np.repeat(candidates, n_assigned)
        offsets[pieces] = (
            capacity.tokens
            - residual[assignments, 0]
            + length * ragged_arange(n_assigned)
        )
        residual[candidates] -= n_assigned[:, None] * demand
        n_open = max(n_open, assignments.max() + 1)
    return sequences, offsets


def _split_into_pieces(ids: Ragged, end_id: int, max_tokens: int) -> pa.Array:
    """Append `end_id` to each document and split it into pieces of at most `max_tokens` tokens."""
    tokens = np.insert(ids.values, ids.offsets[1:], end_id).astype("<u4")
    n_tokens = ids.lengths + 1
    n_pieces = -(-n_tokens // max_tokens)
    piece_indices = ragged_arange(n_pieces)
    ends = (
        np.repeat(n_tokens - (n_pieces - 1) * max_tokens, n_pieces)
        + piece_indices * max_tokens
    )
    starts = np.maximum(ends - max_tokens, 0)
    token_bytes = Ragged(tokens, lengths_to_offsets(ends - starts)).to_binary()
    columns = {
        "piece": piece_indices,
        "start": starts,
        "length": ends - starts,
        "ids": token_bytes,
    }
    pieces = pa.record_batch(columns).to_struct_array()
    return pa.ListArray.from_arrays(lengths_to_offsets(n_pieces), pieces)


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int = SEQUENCE_TOKENS,
    key: str = "doc_id",
    text: ColumnOrName = "text",
) -> DataFrame:
    """Tokenize texts, append `end_id` and return (`key`, `piece`, `start`, `length`, `ids`) rows.

    Only documents over `max_tokens` are split; every piece but the first is then full length.
    `ids` holds little-endian unsigned 32-bit integers. A null or empty text yields one piece
    containing only `end_id`. Each row is a separate document, even with a null or duplicate key.
    Other columns are dropped.
    """
    tokenizer_bytes = Path(tokenizer_path).read_bytes()

    def tokenize_batch(texts: pa.Array) -> Columns:
        return [
            _split_into_pieces(
                load_tokenizer(tokenizer_bytes).encode(texts), end_id, max_tokens
            )
        ]

    schema = (
        "pieces array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"
    )
    texts = documents.select(key, text).toDF("id", "text")
    tokenized = with_text_columns(texts, "text", tokenize_batch, schema, _SLICE_BYTES)
    return tokenized.select(col("id").alias(key), inline("pieces"))


def pack(
    pieces: DataFrame,
    capacity: Capacity = Capacity(),
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack pieces contiguously into sequences, adding or replacing `sequence_id` and `offset`.

    `pieces` requires a `length` column, where null counts as 0. Other columns are passed through
    and may be of any type except map. Every row is placed, including duplicates, and empty input
    produces empty output.

    The pieces are materialized, then hash-partitioned by content into shards of bounded size that
    are packed independently. Duplicate rows are distributed round-robin. The result is independent
    of row order and partitioning, unless rows are so wide that byte size sets the shard count.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    shard_estimates = (
        pieces.count() / pieces_per_shard,
        estimate_input_bytes(pieces) / _BYTES_PER_SHARD,
    )
    n_shards = math.ceil(max(1, *shard_estimates))

    def pack_shard(shard: pa.RecordBatch) -> Columns:
        shard = shard.sort_by("lot")
        shard = shard.take(np.repeat(np.arange(len(shard)), shard["copies"]))
        sequences, offsets = pack_best_fit(shard["length"].to_numpy(), capacity)
        return shard["row"], sequences * n_shards + shard["shard"].to_numpy(), offsets

    row_hash = xxhash64("row")
    salt = col("turn")
    count = col("count")
    sharded = (
        pieces.select(struct("*").alias("row"))
        .groupBy("row")
        .count()
        .withColumn("turn", explode(sequence(lit(0), least(count, lit(n_shards)) - 1)))
        .select(
            "row",
            row_hash.alias("lot"),
            pmod(row_hash % n_shards + salt, lit(n_shards)).alias("shard"),
            ceil((count - salt) / n_shards).alias("copies"),
            greatest("row.length", lit(0)).cast("bigint").alias("length"),
        )
    )
    schema = f"row struct<{pieces.schema.toDDL()}>, sequence_id bigint, offset bigint"
    packed = map_groups(sharded, ["shard"], n_shards, pack_shard, schema)
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame, key: str = "doc_id") -> DataFrame:
    """Aggregate packed `tokenize_into_pieces` output into one row per training sequence.

    `ids` holds the tokens; `keys` and `lengths` identify piece boundaries for the attention mask.
    """
    pieces = sort_array(collect_list(struct("offset", key, "length", "ids")))
    ids = aggregate(
        pieces["ids"], lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return packed.groupBy("sequence_id").agg(
        ids.alias("ids"), pieces[key].alias("keys"), pieces["length"].alias("lengths")
    )
