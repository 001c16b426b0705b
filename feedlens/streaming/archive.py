"""Live feed archiving, with completed hourly partitions compacted to keep reads fast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    input_file_name,
    lit,
    octet_length,
    unix_millis,
)

from feedlens.functions.periods import HOUR_MS, SECOND_MS, period_start
from feedlens.sinks.appends import BY_ARRIVAL
from feedlens.sources.geo import has_position, with_coordinates
from feedlens.streaming.job import LiveJob


def keep_archive(posts: DataFrame, job: LiveJob) -> None:
    """Append every row unchanged to the `archive` table, partitioned by UTC arrival hour.

    A partition is compacted once a later one has data or the input ends, and again if it receives
    late rows. The original files are deleted only after the compacted files are verified to
    contain the same rows.
    """
    archive = job.append_table(
        "archive", posts.schema.toDDL(), BY_ARRIVAL, compact_every=1
    )
    job.add("archive", posts.writeStream.foreachBatch(archive.append), 30 * SECOND_MS)
    job.when_finished(archive.compact)


def summarize_archive_by_hour(archive: DataFrame) -> DataFrame:
    """Return row statistics and the file count for each hour of a stored archive."""
    hour_start = period_start(unix_millis("received_at"), HOUR_MS).alias(
        "hour_start_ms"
    )
    file_stats = (
        with_coordinates(archive)
        .withColumn("file", input_file_name())
        .groupBy(hour_start, "file")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("text").isNull()).alias("n_no_text"),
            count_if(has_position()).alias("n_located"),
            coalesce(F.sum(octet_length("text")), lit(0)).alias("n_text_bytes"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    hourly_stats = file_stats.groupBy("hour_start_ms").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_rows", "n_no_text", "n_located", "n_text_bytes")
        ),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
        count("*").alias("n_files"),
    )
    distinct_counts = archive.groupBy(hour_start).agg(
        count_distinct("post_id").alias("n_posts")
    )
    summary = hourly_stats.join(distinct_counts, "hour_start_ms")
    return summary.select(
        *hourly_stats.columns[:2], "n_posts", *hourly_stats.columns[2:]
    )
