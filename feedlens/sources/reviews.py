"""Parse labeled review lines: a sentence, a delimiter and a label of 0 (negative) or 1."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring_index, when

from feedlens.functions.numbers import parse_double
from feedlens.sources.lines import filter_well_formed

# Two spaces and a TAB. A TAB alone is part of the sentence.
DELIMITER = "  \t"


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Add `status`, `sentence` and `label` to every line.

    The status is `ok`, `no_delimiter` or `bad_label`; `sentence` and `label` are null unless it is
    `ok`. The sentence is not trimmed, and fields after the label are ignored.
    """
    has_delimiter = col("line").contains(DELIMITER)
    label_value = col("_number")
    label_field = substring_index(substring_index("line", DELIMITER, 2), DELIMITER, -1)
    is_valid = (label_value == 0) | (label_value == 1)
    status = (
        when(is_valid, "ok").when(has_delimiter, "bad_label").otherwise("no_delimiter")
    )
    return (
        lines.withColumn("_field", when(has_delimiter, label_field))
        .withColumn("_number", parse_double(col("_field")))
        .select(
            *lines.columns,
            status.alias("status"),
            when(is_valid, substring_index("line", DELIMITER, 1)).alias("sentence"),
            when(is_valid, (label_value == 1).cast("int")).alias("label"),
        )
    )


def labeled_reviews(lines: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse `sentence` and `label`. Invalid lines are dropped, or fail the job if `strict`."""
    parsed = parse_review_lines(lines)
    is_valid = col("status") == "ok"
    reviews = filter_well_formed(parsed, is_valid, ["sentence", "label"], strict=strict)
    return reviews.drop("line", "status")
