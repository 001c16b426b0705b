"""DataFrame helpers shared by the corpus operators."""

import uuid
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    max_by,
)

from feedlens.frames import create_small_dataframe
from feedlens.functions.columns import (
    ColumnOrName,
    as_column,
    nested_literal,
    seeded_fraction,
)

MAX_CLASSES = 1_000
_SAMPLE_SEED = 17


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(as_column(text).cast("string")), lit(""))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, replacing any with the same names.

    The struct is wrapped in `explode` so that later filters and projections cannot inline and
    re-evaluate it.
    """
    temp_col = f"_{uuid.uuid4().hex}"
    struct_df = df.withColumn(temp_col, explode(array(struct)))
    names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns({name: col(temp_col)[name] for name in names}).drop(
        temp_col
    )


def deduplicate_by_key(df: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Keep the row with the greatest `order_by` values for each `key`. Null keys form one group.

    The key column is checked for duplicates first, to avoid shuffling full rows if it is unique.
    """
    if df.groupBy(col(key).alias("id")).count().where(col("count") > 1).isEmpty():
        return df
    max_row = max_by(F.struct("*"), F.struct(*order_by)).alias("row")
    return df.groupBy(col(key).alias("id")).agg(max_row).select("row.*")


def balanced_sample(df: DataFrame, max_rows: int) -> tuple[DataFrame, list[str]]:
    """Return a stratified sample of at most `max_rows` rows, and the sorted class labels.

    `df` must have an `id` and a non-null string `label`. Each class gets an equal quota and keeps
    the rows with the lowest id hashes, ranked from 1 in `draw`, so the sample is independent of
    row order and partitioning. Rows with the same id and label are deduplicated to the smallest.
    """
    class_counts = dict(df.groupBy("label").count().take(MAX_CLASSES + 1))
    if len(class_counts) > min(MAX_CLASSES, max_rows):
        raise ValueError(
            f"there are more than {min(MAX_CLASSES, max_rows)} different labels"
        )
    quota = max_rows // max(len(class_counts), 1)
    # Oversample the quota by about 25%, so the candidate count does not grow with the input.
    fractions = {
        label: (1.25 * quota + 100) / count for label, count in class_counts.items()
    }
    hashed_df = df.withColumn("lot", seeded_fraction(_SAMPLE_SEED, "id"))
    candidates_df = hashed_df.where(
        col("lot") < nested_literal(fractions, "map<string, double>")[col("label")]
    )
    candidate_keys = sorted(candidates_df.select("label", "lot").distinct().collect())
    ranked_keys = [
        (*key, rank)
        for _, class_keys in groupby(candidate_keys, itemgetter(0))
        for rank, key in enumerate(islice(class_keys, quota), start=1)
    ]
    keys_df = create_small_dataframe(
        df.sparkSession, ranked_keys, "label string, lot double, draw int"
    )
    grouped = candidates_df.join(broadcast(keys_df), ["label", "lot"]).groupBy(
        "label", "draw"
    )
    sample_df = grouped.agg(F.min(F.struct(*df.columns)).alias("row"))
    return sample_df.select("row.*", "draw"), sorted(class_counts)
