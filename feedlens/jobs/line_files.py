"""Load directories of text files into typed tables, with line counts for reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, octet_length, when

from feedlens.frames import materialize, store
from feedlens.sources.geo import GEO_FIELDS, parse_geo_lines
from feedlens.sources.lines import scan_text
from feedlens.sources.reviews import parse_review_lines
from feedlens.storage import brief_scratch


def _load_source(
    parsed: DataFrame,
    is_valid: Column,
    fields: tuple[str, ...],
    source: str,
    output_dir: str,
) -> DataFrame:
    """Write one source's valid and quarantined rows, and return the status of each line."""
    status = when(is_valid, "ok").when(col("line") == "", "empty").otherwise("bad")
    status_df = parsed.select("file_name", "line", status.alias("status"), *fields)
    status_df = materialize(status_df, source)
    store(
        status_df.where(col("status") == "ok").select("file_name", *fields),
        output_dir,
        source,
    )
    rejected = status_df.where(col("status") != "ok").select(
        "file_name", "status", "line"
    )
    store(rejected, output_dir, f"quarantine/source={source}")
    return status_df.select(lit(source).alias("source"), "status", "line")


def load_line_files(
    spark: SparkSession, geo_dir: str, review_dir: str, output_dir: str
) -> DataFrame:
    """Load geotagged post and review files, and return line counts by source and status.

    The files are read and parsed once. Overwrites these subdirectories of `output_dir`, so reruns
    are idempotent:

    - `geo` and `review`: valid lines as typed rows;
    - `quarantine`: empty and malformed lines, with their source file name;
    - `ledger`: the returned counts.
    """
    geo = parse_geo_lines(scan_text(spark, geo_dir))
    reviews = parse_review_lines(scan_text(spark, review_dir))
    with brief_scratch(spark):
        lines = _load_source(
            geo, col("is_valid"), GEO_FIELDS, "geo", output_dir
        ).unionByName(
            _load_source(
                reviews,
                col("label").isNotNull(),
                ("sentence", "label"),
                "review",
                output_dir,
            )
        )
        line_counts = lines.groupBy("source", "status").agg(
            count("*").alias("n_lines"),
            count_distinct("line").alias("n_distinct_lines"),
            F.sum(octet_length("line")).alias("n_bytes"),
        )
        return store(line_counts, output_dir, "ledger")
