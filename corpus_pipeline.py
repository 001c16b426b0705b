"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the input columns, including any extra ones, and empty input produces empty
output. Texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from feedlens.frames import store
from feedlens.llm.jaccard.join import drop_near_duplicates
from feedlens.llm.language_id import filter_identified_documents
from feedlens.llm.pii.detection import mask_personal_data
from feedlens.llm.quality import filter_high_quality_documents
from feedlens.llm.queries import packing_plan
from feedlens.llm.tables import repartition_if_small, read_corpus_table
from feedlens.storage import OwnedDirectoryRegistry, brief_scratch, create_scratch_dir


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and low-quality texts. Duplicates are either all kept or all dropped."""
    return filter_high_quality_documents(repartition_if_small(docs))


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the labeled languages."""
    return filter_identified_documents(repartition_if_small(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each group of near duplicates, and one row per id."""
    return drop_near_duplicates(repartition_if_small(docs))


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` for masked rows. Keeps all rows."""
    masked = mask_personal_data(
        repartition_if_small(docs).select(struct("*").alias("row")), "row.text"
    )
    columns = {name: col("row")[name] for name in docs.columns} | {
        "text": col("masked")
    }
    if "n_chars" in columns:
        masked_length = when(size("spans") > 0, length("masked"))
        columns["n_chars"] = masked_length.otherwise(columns["n_chars"])
    return masked.select(*(column.alias(name) for name, column in columns.items()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences. A null text counts as one end token."""
    return packing_plan(repartition_if_small(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("language_id", filter_by_language),
    ("jaccard_join", remove_near_duplicates),
    ("pii", mask_identifiers),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`.

    Each stage's output is written to shared scratch space and deleted once the next stage finishes.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_dir(spark, "pipeline")
    registry = OwnedDirectoryRegistry(spark)
    previous_stage = None
    for name, stage in STAGES:
        registry.create(f"{scratch_dir}/{name}")
        with brief_scratch(spark):
            docs = store(stage(spark, docs, sf_dir), scratch_dir, name)
        if previous_stage:
            registry.discard(f"{scratch_dir}/{previous_stage}")
        previous_stage = name
    return docs
