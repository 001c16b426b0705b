"""Online k-means: centers are updated after each time slot, and past points are never reassigned."""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col

from feedlens.frames import cached
from feedlens.functions.columns import nested_literal
from feedlens.functions.geometry import Center
from feedlens.operators.clustering.kmeans import Cluster, FitSpec, ClusteringEvaluator

_SLOTS_PER_PASS = 64


class MovingCenter(NamedTuple):
    """A center at the running mean of its `n_total` points, `n_new` of them from the latest slot."""

    center_id: int
    x: float
    y: float
    n_total: int = 0
    n_new: int = 0

    @property
    def center(self) -> Center:
        return Center(self.center_id, self.x, self.y)

    def absorb(self, cluster: Cluster) -> Self:
        n_total = self.n_total + cluster.n_points
        weight = cluster.n_points / max(n_total, 1)
        x = (1 - weight) * self.x + weight * cluster.mean.x
        y = (1 - weight) * self.y + weight * cluster.mean.y
        return self._replace(x=x, y=y, n_total=n_total, n_new=cluster.n_points)


Centers = list[MovingCenter]


def _update_centers(
    evaluator: ClusteringEvaluator, n_slots: int, initial_centers: Centers
) -> list[Centers]:
    """Return the centers after each slot from 0 to `n_slots` - 1.

    Each slot's assignments depend on the centers produced by the previous slots. Instead of running
    sequentially, each pass speculatively assigns all pending slots using estimated centers, which
    yields better estimates. A slot is finalized once its estimate proves exact. Every pass finalizes
    at least one slot, and because centers move little, a few passes are usually enough.
    """
    history, n_finalized = [initial_centers] * (n_slots + 1), 0
    while n_finalized < n_slots:
        estimates = {
            FitSpec(len(initial_centers), group=slot): history[slot]
            for slot in range(n_finalized, n_slots)
        }
        results = evaluator.measure(
            {fit: [c.center for c in estimate] for fit, estimate in estimates.items()}
        )
        for fit, estimate in estimates.items():
            previous = history[fit.group]
            history[fit.group + 1] = [
                c.absorb(cluster)
                for c, cluster in zip(previous, results[fit], strict=True)
            ]
            if fit.group == n_finalized and estimate == previous:
                n_finalized += 1
    return history[1:]


def update_centers_by_slot(
    points: DataFrame, centers: Sequence[MovingCenter]
) -> dict[int, Centers]:
    """Return the updated centers for each `slot_end_ms` in `points`, in chronological order.

    Each slot's points are assigned to their nearest center, which then moves to the running mean of
    all points assigned to it so far.
    """
    current, centers_by_slot = sorted(centers), {}
    with cached(points):
        slots = sorted(
            end for (end,) in points.select("slot_end_ms").distinct().collect()
        )
        for offset in range(0, len(slots), _SLOTS_PER_PASS):
            slot_ends = slots[offset : offset + _SLOTS_PER_PASS]
            group = (
                array_position(
                    nested_literal(slot_ends, "array<bigint>"), col("slot_end_ms")
                )
                - 1
            )
            batch = points.where(
                col("slot_end_ms").between(slot_ends[0], slot_ends[-1])
            )
            evaluator = ClusteringEvaluator(
                batch.withColumn("group", group.cast("int")), len(current)
            )
            centers_by_slot.update(
                zip(
                    slot_ends,
                    _update_centers(evaluator, len(slot_ends), current),
                    strict=True,
                )
            )
            current = centers_by_slot[slot_ends[-1]]
    return centers_by_slot
