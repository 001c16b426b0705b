"""Command-line interface for the corpus operators: `python -m feedlens.llm NAME --data DIR`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedlens.llm import queries
from feedlens.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.personal_data_spans,
        queries.packed_sequences,
        queries.url_verdicts,
        queries.toxicity_scores,
        queries.near_duplicate_documents,
        queries.document_languages,
        queries.archived_pages,
        queries.document_quality,
        queries.sentence_piece_digests,
        queries.near_duplicate_embeddings,
    )
}


def build_parser() -> argparse.ArgumentParser:
    summaries = {
        name: inspect.getdoc(query).splitlines()[0] for name, query in QUERIES.items()
    }
    parser = argparse.ArgumentParser(
        prog="feedlens.llm",
        description="Apply a corpus operator to a whole table of a data folder.",
        epilog="\n".join(
            f"{name}\n    {summary}" for name, summary in summaries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", choices=QUERIES, metavar="NAME")
    parser.add_argument("--data", required=True, metavar="PATH")
    parser.add_argument(
        "--output", metavar="PATH", help="store it in the new folder PATH/NAME"
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one spark-submit names"
    )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = QUERIES[args.name](spark, args.data)
    if args.output:
        output_path = f"{args.output}/{args.name}"
        result_df.write.parquet(output_path)
        result_df = spark.read.parquet(output_path)
    result_df.show()


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    with build_session(f"feedlens {args.name}", args.master) as spark:
        run(spark, args)
