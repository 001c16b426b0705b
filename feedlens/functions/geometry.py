"""Planar distances on raw degrees. Coordinates are neither range-checked nor wrapped."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    get,
    least,
    when,
    zip_with,
)

from feedlens.functions.columns import nested_literal

CENTER_SCHEMA = "center_id bigint, x double, y double"
CENTERS_TYPE = "struct<ids: array<bigint>, xs: array<double>, ys: array<double>>"
# Up to this many centers, the search is unrolled for codegen. Above it, the generated method would
# be too large for the JVM to compile, and looping over the arrays is faster.
_MAX_UNROLLED_CENTERS = 12


class Center(NamedTuple):
    center_id: int
    x: float
    y: float


def centers_value(centers: Sequence[Center]) -> dict[str, list]:
    """Convert centers to a dict matching `CENTERS_TYPE`, sorted by id."""
    ordered = sorted(centers)
    return {
        name: [c[index] for c in ordered]
        for index, name in enumerate(("ids", "xs", "ys"))
    }


def centers_literal(centers: Sequence[Center]) -> Column:
    return nested_literal(centers_value(centers), CENTERS_TYPE)


def squared_distance_to(x: Column, y: Column) -> Column:
    """Return the squared distance from a row's `x` and `y` columns to the given position."""
    dx, dy = col("x") - x, col("y") - y
    return dx * dx + dy * dy


class NearestCenter:
    """Add each point's nearest `center_id` and `squared_distance`, breaking ties by lowest id.

    `centers` is a `CENTERS_TYPE` column with `size` centers. No join or shuffle is needed, so this
    also works on streams. The expressions are built once and can be reused across DataFrames.
    """

    def __init__(self, centers: Column, size: int) -> None:
        xs = centers["xs"]
        ys = centers["ys"]
        min_dist = col("squared_distance")
        if 1 < size <= _MAX_UNROLLED_CENTERS:
            distances = {
                f"_to_{i}": squared_distance_to(get(xs, i), get(ys, i))
                for i in range(size)
            }
            self._least = least(*distances)
            index = coalesce(
                *(when(col(d) == min_dist, i) for i, d in enumerate(distances))
            )
        else:
            distances = {"_to_all": zip_with(xs, ys, squared_distance_to)}
            self._least = array_min("_to_all")
            index = array_position("_to_all", min_dist).cast("int") - 1
        self._distances = distances
        self._center_id = get(centers["ids"], index)

    def __call__(self, points: DataFrame) -> DataFrame:
        return (
            points.withColumns(self._distances)
            .withColumn("squared_distance", self._least)
            .withColumn("center_id", self._center_id)
            .drop(*self._distances)
        )
