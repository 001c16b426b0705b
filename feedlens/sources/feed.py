"""Parse the raw feed: one JSON message per line, mixed with keep-alive and malformed lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    json_array_length,
    lit,
    schema_of_variant,
    struct,
    timestamp_millis,
    trim,
    when,
)

from feedlens.sources.lines import filter_well_formed

# Text fields are read as variants, because a string column would accept any JSON value.
MESSAGE_SCHEMA = (
    "id bigint, timestamp_ms bigint, user struct<id: bigint>, lang variant, text variant, "
    "geo struct<x: double, y: double>, "
    "delete struct<id: bigint, user_id: bigint>, limit struct<missed: bigint>"
)
POST_FIELDS = ("created_ms", "user_id", "lang", "text", "x", "y")

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# The first and last millisecond of the years 1 to 9999.
_TIMESTAMP_RANGE_MS = (-62_135_596_800_000, 253_402_300_799_999)


def _variant_as_string(variant: Column) -> Column:
    return when(schema_of_variant(variant) == "STRING", variant.try_cast("string"))


def _parse_message(line: Column) -> Column:
    """Parse a line into a struct, or return null unless it is exactly one JSON object.

    `from_json` ignores content after the first value, and some syntax errors in nested objects.
    Wrapping the line in a JSON array and checking its length catches both cheaply. A line could
    close that array itself, but the length would then stay the same with a longer suffix.
    """

    def get_array_length(suffix: str) -> Column:
        return json_array_length(concat(lit("["), line, lit(suffix)))

    is_single_value = (get_array_length(",0]") == 2) & (
        ~line.contains("]") | (get_array_length(",0,0]") == 3)
    )
    return when(is_single_value, from_json(line, MESSAGE_SCHEMA, _STANDARD_JSON))


def decode_feed(lines: DataFrame, kinds: Sequence[str] = ()) -> DataFrame:
    """Add each line's `kind` and parsed fields, optionally filtering to the given `kinds`.

    The kinds are `blank`, `post`, `delete`, `limit` and `bad`. Posts and deletions have a
    `post_id`, posts have the `POST_FIELDS`, and rate-limit notices have `n_missed`. A field that is
    missing or of the wrong type is null; a post requires only an integer ID and text.
    """
    message, kind = col("_message"), col("kind")
    post_fields = {
        "created_ms": message["timestamp_ms"],
        "user_id": message["user"]["id"],
        "lang": _variant_as_string(message["lang"]),
        "text": col("_text"),
        "x": message["geo"]["x"],
        "y": message["geo"]["y"],
    }
    post_id = when(kind == "post", message["id"]).when(
        kind == "delete", message["delete"]["id"]
    )
    decoded = (
        lines.withColumn("_message", _parse_message(col("line")))
        .withColumn("_text", _variant_as_string(message["text"]))
        .withColumn(
            "kind",
            when(trim("line") == "", "blank")
            .when(message["id"].isNotNull() & col("_text").isNotNull(), "post")
            .when(message["delete"]["id"].isNotNull(), "delete")
            .when(message["limit"].isNotNull(), "limit")
            .otherwise("bad"),
        )
        .select(
            *lines.columns,
            "kind",
            post_id.alias("post_id"),
            *(
                when(kind == "post", post_fields[name]).alias(name)
                for name in POST_FIELDS
            ),
            when(kind == "limit", message["limit"]["missed"]).alias("n_missed"),
        )
    )
    parsed_fields = decoded.columns[len(lines.columns) :]
    return (
        filter_well_formed(decoded, kind.isin(*kinds), parsed_fields)
        if kinds
        else decoded
    )


def with_post_columns(decoded: DataFrame) -> DataFrame:
    """Add the posts table's `ts` and `geo` columns. Out-of-range timestamps become null."""
    created_ms = when(
        col("created_ms").between(*_TIMESTAMP_RANGE_MS), col("created_ms")
    )
    position = when(col("x").isNotNull() | col("y").isNotNull(), struct("x", "y"))
    return decoded.withColumns({"ts": timestamp_millis(created_ms), "geo": position})
