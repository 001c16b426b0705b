"""Compact encoding of (shingle, document) postings for shuffling to their shards."""

import math
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from feedlens.llm.common.ragged import Ragged, run_offsets
from feedlens.llm.common.tasks import Columns, map_groups

PACKED_SCHEMA = "shard int, keys binary, steps binary, jumps binary, lanes binary"
_DELTA_ESCAPE = 255


class Postings(NamedTuple):
    """Parallel arrays holding each posting's shard, 32-bit shingle key and document id."""

    shards: np.ndarray
    keys: np.ndarray
    owners: np.ndarray

    def pack(self, width: int = 1) -> Columns:
        """Encode one row per bundle of `width` consecutive shards, keyed by its first shard.

        Document ids are delta-encoded. Most deltas are small and non-negative, and take one byte in
        `steps`. Otherwise `steps` holds an escape byte and `jumps` holds the full id. For bundles
        of several shards, `lanes` holds each posting's shard offset within the bundle.
        """
        bundles = self.shards // width * width if width > 1 else self.shards
        sort_keys = np.sort(bundles << 32 | np.arange(len(bundles)))
        order = sort_keys.astype(np.uint32)
        shards = sort_keys >> 32
        offsets = run_offsets(shards)
        doc_ids = self.owners[order]
        deltas = np.minimum(
            np.diff(doc_ids, prepend=0).view(np.uint64), _DELTA_ESCAPE
        ).astype(np.uint8)
        deltas[offsets[:-1]] = _DELTA_ESCAPE
        escaped_ids = Ragged(doc_ids, offsets).where(deltas == _DELTA_ESCAPE)
        shard_offsets = Ragged(np.empty(0, np.uint16), np.zeros_like(offsets))
        if width > 1:
            shard_offsets = Ragged(
                (self.shards[order] - shards).astype(np.uint16), offsets
            )
        columns = (
            Ragged(self.keys[order], offsets),
            Ragged(deltas, offsets),
            escaped_ids,
            shard_offsets,
        )
        return shards[offsets[:-1]], *(column.to_binary() for column in columns)

    @classmethod
    def unpack(cls, batch: pa.RecordBatch) -> Self:
        keys = Ragged.of_binary(batch["keys"], np.uint32)
        deltas = Ragged.of_binary(batch["steps"]).values
        prefix_sums = np.cumsum(deltas, dtype=np.int64)
        escapes = np.flatnonzero(deltas == _DELTA_ESCAPE)
        id_offsets = (
            Ragged.of_binary(batch["jumps"], np.int64).values - prefix_sums[escapes]
        )
        doc_ids = prefix_sums + np.repeat(
            id_offsets, np.diff(escapes, append=len(deltas))
        )
        shards = np.repeat(batch["shard"].to_numpy().astype(np.int64), keys.lengths)
        shard_offsets = Ragged.of_binary(batch["lanes"], np.uint16).values
        return cls(
            shards + shard_offsets if len(shard_offsets) else shards,
            keys.values,
            doc_ids,
        )


def bundle_width(n_shards: int, max_fan_out: int) -> int:
    """Return the number of shards packed into each row for the first shuffle.

    Partitioning a batch directly into millions of shards would produce one row per posting. A
    two-stage shuffle limits each batch's fan-out to the square root of the shard count.
    """
    return 1 if n_shards <= max_fan_out else math.ceil(math.sqrt(n_shards))


def unbundle(packed: DataFrame, width: int, n_tasks: int) -> DataFrame:
    """Split per-bundle rows into per-shard rows.

    Each bundle is processed in `width` parts, each roughly the size of a shard. A posting's part is
    derived from its document's partition id, which is stable across task retries.
    """
    if width == 1:
        return packed

    def repack(batch: pa.RecordBatch) -> Columns:
        return Postings.unpack(batch).pack()

    salted = packed.withColumn("part", spark_partition_id() % width)
    return map_groups(salted, ["shard", "part"], n_tasks, repack, PACKED_SCHEMA)
