"""Distributed aggregation of the hinge loss and its gradient for linear models.

The examples are packed once into cached blocks of numpy arrays. A pass broadcasts the weights of
any number of models, scans the blocks once and returns one sum per model and feature. Every term is
quantized to a binary fraction before it is added, so the sums are exact and independent of
partitioning.

Executor-side functions are nested and use only numpy and pyarrow. They are serialized by value, so
this package does not need to be installed on the executors.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from feedlens.frames import cached, estimate_num_partitions
from feedlens.session import scoped_settings

_BLOCK_SCHEMA = "signs binary, folds binary, lengths binary, indices binary"
_SHARD_SCHEMA = StructType().add("start", "long").add("totals", "binary")
_SHARD_LENGTH = 2**14
# Maximum number of partial sums to collect directly; beyond this, a shuffle merges them first.
_MAX_FETCHED_SUMS = 2**21
# Each task returns a full set of sums regardless of input size, so it needs enough words to
# amortize that cost.
_MIN_WORDS_PER_TASK = 2**20
_GRAIN = 2.0**-24
_BATCH_BYTES = 2**20
# Relative tolerance added to the weight bounds, well above the rounding error of a margin.
_ROUNDING = 1e-9

Batches = Iterator[pa.RecordBatch]
Block = dict[str, np.ndarray]
SubgradientFn = Callable[[np.ndarray], np.ndarray]


class LossRequest(NamedTuple):
    """A request to evaluate a model on all examples outside `skipped_folds`.

    With slack = 1 - y * (w . x), where y is +1 or -1, an example's activity is 1 if its slack is
    positive and 0 otherwise. With `smoothing`, it ramps linearly over an interval of that width.
    """

    weights: np.ndarray
    smoothing: float = 0.0
    skipped_folds: tuple[int, ...] = ()


class HingeSums(NamedTuple):
    """Sums over the examples of a `LossRequest`. `pull` is the sum of activity * y * x."""

    n_examples: float
    activity: float
    loss: float
    smoothed_loss: float
    pull: np.ndarray


class WeightBounds(NamedTuple):
    """Inclusive lower and upper bounds for each weight."""

    low: np.ndarray
    high: np.ndarray

    def hold(self, weights: np.ndarray) -> bool:
        return bool(np.all((self.low <= weights) & (weights <= self.high)))


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to about 1 MB for actions run in this context.

    The default batch size is 10,000 rows. When each row is a packed block or a long text, a worker
    would have to hold many megabytes in memory at once.
    """
    return scoped_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)}
    )


def sum_over_blocks(
    blocks: DataFrame, n_tasks: int, add_block: Callable, payload: object, size: int
) -> np.ndarray:
    """Aggregate blocks into `size` totals, merging the partial sums of up to `n_tasks` tasks."""
    broadcast = blocks.sparkSession.sparkContext.broadcast(payload)

    def serialize_shards(shards: Iterable[tuple[int, np.ndarray]]) -> Batches:
        for start, totals in shards:
            if totals.any():
                yield pa.record_batch({"start": [start], "totals": [totals.tobytes()]})

    def aggregate_partition(batches: Batches) -> Batches:
        totals = np.zeros(size)
        for batch in batches:
            for row in range(len(batch)):
                buffers = {
                    name: batch[name][row].as_buffer() for name in batch.schema.names
                }
                block = {
                    n: np.frombuffer(b, "<i4").astype(np.intp)
                    for n, b in buffers.items()
                }
                add_block(totals, block, broadcast.value)
        starts = range(0, size, _SHARD_LENGTH)
        return serialize_shards(
            (start, totals[start : start + _SHARD_LENGTH]) for start in starts
        )

    def merge_shards(batches: Batches) -> Batches:
        shards: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, totals in zip(
                batch["start"].to_pylist(), batch["totals"], strict=True
            ):
                shards[start] = shards.get(start, 0) + np.frombuffer(totals.as_buffer())
        return serialize_shards(shards.items())

    sums = blocks.coalesce(n_tasks).mapInArrow(aggregate_partition, _SHARD_SCHEMA)
    if n_tasks > 1 and n_tasks * size > _MAX_FETCHED_SUMS:
        sums = sums.repartition("start").mapInArrow(merge_shards, _SHARD_SCHEMA)
    result = np.zeros(size)
    try:
        with small_arrow_batches(blocks.sparkSession):
            for start, totals in sums.collect():
                result[start : start + _SHARD_LENGTH] += np.frombuffer(totals)
    finally:
        broadcast.destroy()
    return result


class PackedExamples:
    """Labeled sparse examples, packed for repeated passes.

    `n_examples` is the example count, and `frequencies` is each feature's mean count per example.
    """

    def __init__(self, blocks: DataFrame, n_features: int) -> None:
        def count_block(totals: np.ndarray, block: Block, _: None) -> None:
            """Count non-empty partitions, examples and feature occurrences, in that order."""
            totals[0] = 1
            totals[1] += len(block["signs"])
            np.add.at(totals[2:], block["indices"], 1.0)

        n_tasks = estimate_num_partitions(blocks)
        counts = sum_over_blocks(blocks, n_tasks, count_block, None, 2 + n_features)
        self._blocks = blocks
        self._max_tasks = max(int(counts[0]), 1)
        self._n_words = int(counts[2:].sum())
        self.n_examples = int(counts[1])
        self.frequencies = counts[2:] / max(self.n_examples, 1)

    def _n_tasks(self, n_models: int) -> int:
        return min(self._max_tasks, 1 + n_models * self._n_words // _MIN_WORDS_PER_TASK)

    def measure(self, requests: Sequence[LossRequest]) -> list[HingeSums]:
        """Compute the hinge sums for all requests in a single pass."""
        n_scalars = len(HingeSums._fields) - 1

        def add_block(totals: np.ndarray, block: Block, models: list[tuple]) -> None:
            signs = block["signs"]
            lengths = block["lengths"]
            indices = block["indices"]
            offsets = (np.cumsum(lengths) - lengths)[lengths > 0]
            margins = np.zeros(len(signs))
            by_model = np.split(totals, len(models))
            for sums, (weights, smoothing, skipped_folds) in zip(
                by_model, models, strict=True
            ):
                margins[lengths > 0] = np.add.reduceat(weights.take(indices), offsets)
                slack = 1 - signs * margins
                fold_mask = ~np.isin(block["folds"], skipped_folds)
                active = (
                    np.clip(slack / smoothing + 0.5, 0, 1)
                    if smoothing
                    else 1.0 * (slack > 0)
                )
                smoothed = active * (slack + smoothing / 2 * (1 - active))
                terms = (
                    np.array([fold_mask, active, np.maximum(slack, 0), smoothed])
                    * fold_mask
                )
                terms = np.rint(terms / _GRAIN) * _GRAIN
                sums[:n_scalars] += terms.sum(axis=1)
                np.add.at(
                    sums[n_scalars:], indices, np.repeat(terms[1] * signs, lengths)
                )

        models = [tuple(request) for request in requests]
        size = len(requests) * (n_scalars + len(self.frequencies))
        totals = sum_over_blocks(
            self._blocks, self._n_tasks(len(requests)), add_block, models, size
        )
        return [
            HingeSums(*s[:n_scalars], s[n_scalars:])
            for s in np.split(totals, len(requests))
        ]

    def pull(self, weights: np.ndarray) -> np.ndarray:
        """Return the negative subgradient: the sum of y * x over examples with positive slack."""
        return self.measure([LossRequest(weights)])[0].pull

    @contextmanager
    def _rewritten(
        self, transform: Callable, payload: object, n_features: int
    ) -> Iterator[Self]:
        """Apply `transform` to each block with the broadcast `payload`, and cache the result."""
        broadcast = self._blocks.sparkSession.sparkContext.broadcast(payload)

        def map_blocks(batches: Batches) -> Batches:
            for batch in batches:
                buffers = {
                    name: b"".join(batch[name].to_pylist())
                    for name in batch.schema.names
                }
                block = {
                    n: np.frombuffer(b, "<i4").astype(np.intp)
                    for n, b in buffers.items()
                }
                arrays = transform(block, broadcast.value)
                yield pa.record_batch(
                    {n: [a.astype("<i4").tobytes()] for n, a in arrays.items()}
                )

        transformed = self._blocks.coalesce(self._n_tasks(1)).mapInArrow(
            map_blocks, _BLOCK_SCHEMA
        )
        try:
            with cached(transformed) as blocks:
                yield type(self)(blocks, n_features)
        finally:
            broadcast.destroy()

    def _undecided(self, bounds: WeightBounds) -> AbstractContextManager[Self]:
        """Select the examples whose slack can change sign for weights within `bounds`."""

        def filter_block(block: Block, center_and_radius: tuple) -> Block:
            lengths = block["lengths"]
            indices = block["indices"]
            offsets = (np.cumsum(lengths) - lengths)[lengths > 0]
            margins, max_deviations = np.zeros((2, len(lengths)))
            for sums, values in zip(
                (margins, max_deviations), center_and_radius, strict=True
            ):
                sums[lengths > 0] = np.add.reduceat(values.take(indices), offsets)
            row_mask = np.abs(1 - block["signs"] * margins) <= max_deviations
            masks = dict.fromkeys(block, row_mask) | {
                "indices": np.repeat(row_mask, lengths)
            }
            return {name: values[masks[name]] for name, values in block.items()}

        center = (bounds.low + bounds.high) / 2
        radius = (bounds.high - center) * (1 + _ROUNDING) + (
            1 + np.abs(center)
        ) * _ROUNDING
        return self._rewritten(filter_block, (center, radius), len(self.frequencies))

    @contextmanager
    def _compact_pulls(self) -> Iterator[SubgradientFn]:
        """Yield a version of `pull` that transfers only the features present in the examples."""
        used_features = np.flatnonzero(self.frequencies)
        compact_indices = np.cumsum(self.frequencies > 0, dtype=np.int32) - 1

        def reindex(block: Block, index_map: np.ndarray) -> Block:
            return block | {"indices": index_map.take(block["indices"])}

        with self._rewritten(reindex, compact_indices, len(used_features)) as compact:

            def compute_negative_subgradient(weights: np.ndarray) -> np.ndarray:
                sums = np.zeros(len(weights))
                sums[used_features] = compact.pull(weights[used_features])
                return sums

            yield compute_negative_subgradient

    @contextmanager
    def pulls_within(self, bounds: WeightBounds) -> Iterator[SubgradientFn]:
        """Yield a function that equals `pull` for any weights but is cheaper within `bounds`.

        Within the bounds, examples whose slack cannot change sign contribute a constant, which is
        precomputed. This optimization is skipped if there is less than one task's worth of data.
        """
        if self._n_words < _MIN_WORDS_PER_TASK:
            yield self.pull
            return
        with self._undecided(
            bounds
        ) as working_set, working_set._compact_pulls() as variable_sum:
            fixed_sum = self.pull(bounds.low) - variable_sum(bounds.low)
            yield lambda w: (
                fixed_sum + variable_sum(w) if bounds.hold(w) else self.pull(w)
            )


@contextmanager
def packed_examples(examples: DataFrame, n_features: int) -> Iterator[PackedExamples]:
    """Pack and cache rows with a 0/1 `label`, feature `indices` and an optional zero-based `fold`.

    Each index appears once per occurrence of its feature.
    """

    def pack(batches: Batches) -> Batches:
        for batch in batches:
            arrays = {
                "signs": 2 * batch["label"].to_numpy() - 1,
                "folds": batch["fold"].to_numpy(),
                "lengths": batch["indices"].value_lengths().to_numpy(),
                "indices": batch["indices"].flatten().to_numpy(),
            }
            yield pa.record_batch(
                {name: [a.astype("<i4").tobytes()] for name, a in arrays.items()}
            )

    fold = col("fold") if "fold" in examples.columns else lit(0)
    df = examples.select("label", fold.alias("fold"), "indices")
    with cached(df.mapInArrow(pack, _BLOCK_SCHEMA)) as blocks:
        yield PackedExamples(blocks, n_features)
