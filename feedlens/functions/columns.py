"""General column helpers."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    isnull,
    lit,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Convert a nested Python value to a single literal column.

    Catalyst constant-folds it into one object outside the generated code, so rerunning a plan with
    different values reuses the compiled code.
    """
    return from_json(lit(json.dumps(value)), data_type)


def evaluate_once(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    Catalyst would otherwise inline it and re-evaluate it per element in higher-order functions.
    """
    return transform(array(value), lambda x: func(x))[0]


def weighted_mode(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Aggregate to the non-null `value` with the highest `count`, breaking ties by lowest value."""
    value = as_column(value)
    sort_key = struct((-as_column(count)).alias("rarity"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]


def min_struct(*names: str) -> Column:
    """Aggregate to the lexicographically smallest struct of the named columns, with nulls last."""
    sort_keys = [
        key for name in names for key in (isnull(name).alias(f"_no_{name}"), name)
    ]
    return F.min(struct(*sort_keys)).dropFields(*(f"_no_{name}" for name in names))


def seeded_fraction(seed: int, *keys: ColumnOrName) -> Column:
    """Hash the seed and keys to a uniformly distributed value in [0, 1).

    Unlike `rand`, the result is deterministic across row orders, file layouts and task retries.
    """
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)
