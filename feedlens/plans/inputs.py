"""Readers that load and parse the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators.classification.lexicon import Lexicon
from feedlens.sources.geo import geo_points
from feedlens.sources.reviews import labeled_reviews
from feedlens.sources.tables import read_table


def read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the well-formed geotagged posts from `geo_lines`."""
    return geo_points(read_table(spark, data_dir, "geo_lines"))


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the well-formed reviews from `review_lines`."""
    return labeled_reviews(read_table(spark, data_dir, "review_lines"))


def read_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Read the lexicon from `term_weights`."""
    return Lexicon(read_table(spark, data_dir, "term_weights"))
