"""Read the Parquet tables in a data directory. Explicit schemas avoid a schema inference job."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.functions.geometry import CENTER_SCHEMA, Center

POST_SCHEMA = (
    "post_id bigint, ts timestamp, received_at timestamp, user_id bigint, lang string, "
    "text string, geo struct<x: double, y: double>"
)
FEED_LINE_SCHEMA = "line_id bigint, received_at timestamp, line string"
LINE_SCHEMA = "line_id bigint, line string"

SCHEMAS = {
    "posts": POST_SCHEMA,
    "feed_lines": FEED_LINE_SCHEMA,
    "geo_lines": LINE_SCHEMA,
    "review_lines": LINE_SCHEMA,
    "geo_centers": CENTER_SCHEMA,
    "term_weights": "term string, weight decimal(6,3)",
}

# Centers are embedded in the plan sent to every task, and each point is compared with all of them.
MAX_CENTERS = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_centers(spark: SparkSession, data_dir: str) -> list[Center]:
    """Load the cluster centers from a data or job output directory, sorted by ID."""
    rows = read_table(spark, data_dir, "geo_centers").take(MAX_CENTERS + 1)
    if len(rows) > MAX_CENTERS:
        raise ValueError(
            f"the clustering in {data_dir} has more than {MAX_CENTERS} centers"
        )
    return sorted(Center(*row) for row in rows)
