"""Geotagged posts, from `x,y,time,user[,spam],message` lines or from posts with coordinates.

The lines are not CSV. Nothing is quoted, the flag is optional and the message may contain commas.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    length,
    lit,
    rtrim,
    split,
    substr,
    substring_index,
    when,
)

from feedlens.functions.numbers import is_finite, parse_double, parse_long
from feedlens.sources.lines import filter_well_formed

GEO_FIELDS = ("x", "y", "ts_raw", "user_id", "spam", "message", "last_field")


def has_position() -> Column:
    """Return whether a row's `x` and `y` are both finite numbers."""
    return coalesce(is_finite("x") & is_finite("y"), lit(False))


def _with_raw_fields(lines: DataFrame) -> DataFrame:
    head = col("_head")
    fields = col("_fields")
    rest = col("_rest")
    has_spam_flag = rest.startswith("0,") | rest.startswith("1,")
    return (
        lines.withColumn("_head", substring_index("line", ",", 4))
        .withColumn("_fields", split(head, ","))
        .withColumn(
            "_rest", when(head != col("line"), substr("line", length(head) + 2))
        )
        .withColumns(
            {
                "x": parse_double(get(fields, 0)),
                "y": parse_double(get(fields, 1)),
                "ts_raw": parse_long(get(fields, 2)),
                "user_id": parse_long(get(fields, 3)),
                "spam": when(has_spam_flag, rest.startswith("1").cast("int")),
                "message": when(has_spam_flag, substr(rest, lit(3))).otherwise(rest),
                "last_field": substring_index(rtrim("line", lit(",")), ",", -1),
            }
        )
        .drop("_head", "_fields", "_rest")
    )


def parse_geo_lines(lines: DataFrame) -> DataFrame:
    """Add `is_valid` and the typed fields to every line; the fields are null for invalid lines.

    A line is valid if it starts with two finite numbers. `message` is all text after the fixed
    fields, and `last_field` is the text after the last comma, as shown in cluster reports.
    A leading `0,` or `1,` in a message is ambiguous and is parsed as the spam flag.
    """
    parsed = _with_raw_fields(lines).withColumn("is_valid", has_position())
    fields = [when(col("is_valid"), col(name)).alias(name) for name in GEO_FIELDS]
    return parsed.select(*lines.columns, "is_valid", *fields)


def geo_points(lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Replace `line` with typed fields. Invalid lines are dropped, or fail the job if `strict`."""
    points = filter_well_formed(
        _with_raw_fields(lines), has_position(), ["x", "y"], strict=strict
    )
    return points.select(*lines.drop("line").columns, *GEO_FIELDS)


def with_coordinates(posts: DataFrame) -> DataFrame:
    """Extract `x` and `y` from each post's `geo` struct without validating them."""
    return posts.withColumns({"x": col("geo.x"), "y": col("geo.y")})


def filter_located_posts(posts: DataFrame) -> DataFrame:
    """Return the posts with finite coordinates, added as `x` and `y` columns."""
    return with_coordinates(posts).where(is_finite("x") & is_finite("y"))
