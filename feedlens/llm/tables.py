"""Helpers for reading corpus tables and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from feedlens.frames import estimate_input_bytes

_SMALL_BYTES_PER_CORE = 4 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table that has too few input files to use every core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_input_bytes(df) < n_cores * _SMALL_BYTES_PER_CORE
        and len(df.inputFiles()) < n_cores
    ):
        return df.repartition(n_cores)
    return df


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_corpus_table(spark, data_dir, "documents"))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
