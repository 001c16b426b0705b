"""Read text files as DataFrames with one row per line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)

from feedlens.frames import materialize
from feedlens.operators.ordering import with_running_totals
from feedlens.operators.skew import skew_aware_left_join
from feedlens.sources.tables import LINE_SCHEMA

LINE_FORMATS = ("text", "parquet")


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read `file_name` and `line` for every line of a UTF-8 file or directory of files.

    Lines end in LF or CRLF, and the final newline is optional. A leading U+FEFF is treated as the
    file's byte-order mark and excluded from the first line.
    """
    return spark.read.text(path).select(
        "_metadata.file_name", col("value").alias("line")
    )


def scan_numbered_text(spark: SparkSession, path: str) -> DataFrame:
    """Read `line_id` and `line` for every line, numbering from 1 across files in name order.

    An ID is the line's position in its file split plus the line count of all preceding splits, so
    only the splits are sorted. IDs are independent of split boundaries and can seed a random split.
    """
    lines = spark.read.text(path).select(
        struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
    )
    lines = materialize(lines, "lines")
    splits = lines.groupBy("split").agg(
        count("*").alias("n_lines"), F.max("place").alias("last")
    )
    split_offsets = with_running_totals(
        splits, ["split"], {"n_so_far": "n_lines"}
    ).select("split", (col("n_so_far") - col("last")).alias("shift"))
    line_id = (col("place") + col("shift")).alias("line_id")
    return skew_aware_left_join(lines, split_offsets, "split").select(line_id, "line")


def read_lines(
    spark: SparkSession, path: str, line_format: str | None = None
) -> DataFrame:
    """Read `line_id` and `line` from a Parquet line table or from text files.

    `line_format` defaults to Parquet for paths ending in `.parquet`, and to text otherwise.
    """
    line_format = line_format or (
        "parquet" if path.rstrip("/").endswith(".parquet") else "text"
    )
    if line_format not in LINE_FORMATS:
        raise ValueError(
            f"line_format must be one of {LINE_FORMATS}, not {line_format!r}"
        )
    if line_format == "parquet":
        return spark.read.schema(LINE_SCHEMA).parquet(path)
    return scan_numbered_text(spark, path)


def raise_if_malformed(malformed_lines: DataFrame) -> None:
    """Raise an error reporting the first `line` if `malformed_lines` is not empty."""
    malformed_lines.select(_malformed_line_error()).take(1)


def _malformed_line_error() -> Column:
    return raise_error(concat(lit("malformed line: "), "line"))


def filter_well_formed(
    parsed: DataFrame, is_valid: Column, fields: Sequence[str], *, strict: bool = False
) -> DataFrame:
    """Drop parsed lines that do not satisfy `is_valid`, or fail on the first one if `strict`.

    Catalyst pushes every filter on a parsed field below the projection, reparsing the line each
    time. Passing the expensive `fields` through a generator of zero or one rows blocks pushdown.
    """
    valid_rows = when(is_valid, array(struct(*fields)))
    valid_rows = valid_rows.otherwise(_malformed_line_error() if strict else None)
    return parsed.select(
        *(name for name in parsed.columns if name not in fields), inline(valid_rows)
    )
