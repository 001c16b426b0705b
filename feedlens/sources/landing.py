"""Streaming file sources for landing directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, lit
from pyspark.sql.types import StructType

from feedlens.sources.tables import POST_SCHEMA

LANDING_FORMATS = ("parquet", "json", "text")
_RATE_LIMIT_OPTIONS = ("maxfilespertrigger", "maxbytespertrigger")


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: str | StructType = POST_SCHEMA,
    *,
    file_format: str = "parquet",
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files that arrive in `landing_dir` or its subdirectories, oldest first.

    Parquet and JSON files are read with `schema`. Text files produce a single `line` column.

    The streaming jobs accept any streaming DataFrame with the required columns, so a message queue
    can replace this source.
    """
    reader = spark.readStream.format(file_format).option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if file_format == "text":
        return reader.load(landing_dir).withColumnRenamed("value", "line")
    return reader.schema(schema).load(landing_dir)


def with_arrival_times(df: DataFrame) -> DataFrame:
    """Fill missing `received_at` with the batch timestamp, which is stable across restarts."""
    received_at = col("received_at") if "received_at" in df.columns else lit(None)
    return df.withColumn("received_at", coalesce(received_at, current_timestamp()))


def read_with_arrival_times(
    spark: SparkSession, landing_dir: str, schema: str, **options: str | int | None
) -> DataFrame:
    """Read a landing stream conformed to `schema`, filling `received_at` if the schema has it.

    Text lines map to `line` if the schema has it, otherwise to `text`; other columns are null.
    """
    df = read_landing_stream(spark, landing_dir, schema, **options)
    target_schema = StructType.fromDDL(schema)
    if "line" not in target_schema.names:
        df = df.withColumnRenamed("line", "text")
    return with_arrival_times(df).to(target_schema)


def is_rate_limited(stream: DataFrame) -> bool:
    """Return whether a stream splits a file backlog across batches, regardless of arrival order."""
    leaves = stream._jdf.queryExecution().analyzed().collectLeaves()
    sources = map(leaves.apply, range(leaves.size()))
    file_sources = [leaf for leaf in sources if leaf.nodeName() == "StreamingRelation"]
    option_keys = " ".join(
        leaf.dataSource().options().keys().mkString(" ") for leaf in file_sources
    )
    return any(option in option_keys.lower() for option in _RATE_LIMIT_OPTIONS)
