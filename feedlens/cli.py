"""The command line: `python -m feedlens <command>`, or the same arguments to spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from feedlens.functions.periods import SECOND_MS
from feedlens.jobs import backfill, geo_clusters, line_files, spam
from feedlens.jobs.sentiment import classify_reviews
from feedlens.operators.classification import splits
from feedlens.operators.classification.svm import TextModel
from feedlens.operators.clustering import kmeans
from feedlens.plans.catalog import all_queries
from feedlens.plans.inputs import read_lexicon
from feedlens.session import build_session
from feedlens.sinks.reports import PREDICTIONS_HEADING, read_short_report, read_summary
from feedlens.sinks.versions import ModelVersions
from feedlens.sources.geo import geo_points
from feedlens.sources.landing import LANDING_FORMATS, read_with_arrival_times
from feedlens.sources.lines import LINE_FORMATS, read_lines
from feedlens.sources.reviews import labeled_reviews
from feedlens.sources.tables import SCHEMAS, read_centers
from feedlens.streaming import (
    analytics,
    archive,
    averages,
    centers,
    deliveries,
    hashtags,
    ingest,
    previews,
    regional_mood,
    sentiment,
    trends,
)
from feedlens.streaming.job import LiveJob
from feedlens.streaming.replay import replay

Arguments = argparse.Namespace


@dataclass(frozen=True)
class _StreamingCommand:
    """A live job: how it is declared, the table whose rows it reads, and how to load its model."""

    define: Callable[..., object]
    reads: str = "posts"
    load_model: Callable[[SparkSession, str], object] | None = None
    model_is_optional: bool = False


_STREAMING_COMMANDS = {
    "analytics": _StreamingCommand(analytics.publish_post_analytics),
    "feed-analytics": _StreamingCommand(
        analytics.publish_feed_analytics, "feed_lines", read_centers
    ),
    "console": _StreamingCommand(analytics.print_post_analytics),
    "archive": _StreamingCommand(archive.keep_archive),
    "previews": _StreamingCommand(previews.publish_post_previews),
    "metrics-log": _StreamingCommand(averages.publish_metrics_log),
    "revised-averages": _StreamingCommand(averages.keep_revised_averages),
    "on-time-top-tags": _StreamingCommand(trends.publish_on_time_top_tags),
    "approximate-top-tags": _StreamingCommand(trends.publish_approximate_top_tags),
    "spike-alerts": _StreamingCommand(trends.publish_spike_alerts),
    "tag-totals": _StreamingCommand(hashtags.keep_tag_totals),
    "tag-spells": _StreamingCommand(hashtags.publish_tag_spells),
    "first-deliveries": _StreamingCommand(deliveries.publish_first_deliveries),
    "ingest": _StreamingCommand(ingest.ingest_feed, "feed_lines"),
    "current-posts": _StreamingCommand(ingest.keep_current_posts, "feed_lines"),
    "region-averages": _StreamingCommand(
        averages.publish_region_averages, load_model=read_centers
    ),
    "moving-centers": _StreamingCommand(
        centers.keep_centers_current, load_model=read_centers
    ),
    "mood": _StreamingCommand(sentiment.publish_mood, load_model=read_lexicon),
    "score-posts": _StreamingCommand(
        sentiment.publish_scored_posts, load_model=TextModel.load
    ),
    "regional-mood": _StreamingCommand(
        regional_mood.publish_regional_mood, load_model=ModelVersions
    ),
    "train": _StreamingCommand(
        sentiment.keep_training, "review_lines", TextModel.load, True
    ),
}


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _format_help_section(title: str, functions: dict[str, Callable]) -> str:
    return "\n".join(
        [
            title,
            *(
                f"  {name}\n      {_get_doc_summary(f)}"
                for name, f in functions.items()
            ),
        ]
    )


def _live(spark: SparkSession, args: Arguments) -> None:
    """Run a live job on a folder in which files keep landing."""
    command = _STREAMING_COMMANDS[args.job]
    models = [command.load_model(spark, args.model)] if args.model else []
    job = LiveJob(
        spark, args.output, args.state, args.disorder_ms, args.state_partitions
    )
    schema = SCHEMAS[command.reads]
    if args.run == "replay":
        archive = spark.read.schema(schema).parquet(args.input)
        order = "received_at" if "received_at" in archive.columns else "line_id"
        replay(
            archive,
            lambda rows, _: command.define(rows, job, *models),
            job,
            order=order,
        )
        return
    stream = read_with_arrival_times(
        spark,
        args.input,
        schema,
        file_format=args.format,
        max_files_per_batch=args.max_files,
    )
    command.define(stream, job, *models)
    {"forever": job.run_forever, "catch-up": job.catch_up, "finish": job.finish}[
        args.run
    ]()


def _cluster(spark: SparkSession, args: Arguments) -> None:
    """Cluster located-post lines and list their messages by cluster."""
    lines = read_lines(spark, args.input, args.format)
    geo_clusters.cluster_locations(
        lines, args.output, args.k, args.seed, strict=args.strict
    )
    print(read_summary(spark, args.output))


def _classify(spark: SparkSession, args: Arguments) -> None:
    """Train and evaluate the sentiment classifier on labeled review lines."""
    lines = read_lines(spark, args.input, args.format)
    classify_reviews(lines, args.output, args.test_share, args.seed, strict=args.strict)
    if args.examples:
        examples = read_short_report(spark, args.output, "report")
        print(PREDICTIONS_HEADING % len(examples), *examples, sep="\n")
    print(read_summary(spark, args.output))


def _spam(spark: SparkSession, args: Arguments) -> None:
    """Learn spam from flagged located-post lines and fill in the missing flags."""
    points = geo_points(read_lines(spark, args.input, args.format), strict=args.strict)
    spam.fill_spam_flags(points, args.output, args.test_share, args.seed)
    print(read_summary(spark, args.output))


def _load(spark: SparkSession, args: Arguments) -> None:
    """Load folders of located-post and review text files into typed tables."""
    line_files.load_line_files(spark, args.geo, args.reviews, args.output).show()


def _refit(spark: SparkSession, args: Arguments) -> None:
    """Store the next version of the models that the regional-mood job uses."""
    points = geo_points(read_lines(spark, args.geo, args.format))
    reviews = labeled_reviews(read_lines(spark, args.reviews, args.format))
    version = regional_mood.refit_models(
        ModelVersions(spark, args.output), points, reviews
    )
    print(f"Stored version {version}")


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Correct a table of five-minute averages from the post archive."""
    posts = spark.read.schema(SCHEMAS["posts"]).parquet(args.input)
    backfill.backfill_averages(posts, args.output).groupBy(
        "merge_action"
    ).count().show()


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a folder of tables."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        table = f"{args.output}/{args.name}"
        result.write.parquet(table)
        result = spark.read.parquet(table)
    result.show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedlens")
    parser.add_argument(
        "--master", help="Spark master; by default the one spark-submit names"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add(
        action: Callable, *paths: str, epilog: str | None = None
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            action.__name__.lstrip("_"),
            help=_get_doc_summary(action),
            description=_get_doc_summary(action),
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for path in paths:
            command.add_argument(f"--{path}", required=True, metavar="PATH")
        command.set_defaults(action=action)
        return command

    jobs = {name: command.define for name, command in _STREAMING_COMMANDS.items()}
    live = add(
        _live, "input", "output", "state", epilog=_format_help_section("jobs:", jobs)
    )
    live.add_argument("job", choices=jobs, metavar="JOB")
    live.add_argument(
        "--run",
        choices=("forever", "catch-up", "finish", "replay"),
        default="forever",
        help="catch-up stops after what has landed; finish also closes the last windows, for good; "
        "replay takes a Parquet archive as the input",
    )
    live.add_argument(
        "--model", metavar="PATH", help="folder of the centers, word list or model"
    )
    live.add_argument("--format", choices=LANDING_FORMATS, default="parquet")
    live.add_argument("--max-files", type=int, help="most files in one micro-batch")
    live.add_argument(
        "--disorder-ms", type=int, default=SECOND_MS, help="arrival order slack"
    )
    live.add_argument(
        "--state-partitions", type=int, help="fixed for good by the first run"
    )

    cluster, classify, flag = (
        add(job, "input", "output") for job in (_cluster, _classify, _spam)
    )
    cluster.add_argument(
        "-k", type=int, default=kmeans.N_CLUSTERS, help="number of clusters"
    )
    classify.add_argument(
        "--examples", action="store_true", help="print the first predictions too"
    )
    for command in (classify, flag):
        command.add_argument("--test-share", type=float, default=splits.TEST_FRACTION)
    for command in (cluster, classify, flag):
        command.add_argument("--seed", type=int, default=splits.SPLIT_SEED)
        command.add_argument(
            "--strict", action="store_true", help="fail on a malformed line"
        )
    for command in (cluster, classify, flag, add(_refit, "geo", "reviews", "output")):
        command.add_argument(
            "--format", choices=LINE_FORMATS, help="by default, from the suffix"
        )
    add(_load, "geo", "reviews", "output")
    add(_backfill, "input", "output")

    query = add(_query, "data", epilog=_format_help_section("queries:", all_queries()))
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument(
        "--output", metavar="PATH", help="store it in the new folder PATH/NAME"
    )
    return parser


def parse_arguments(argv: Sequence[str] | None = None) -> Arguments:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "live":
        command = _STREAMING_COMMANDS[args.job]
        if args.model and not command.load_model:
            parser.error(f"{args.job} takes no --model")
        if not args.model and command.load_model and not command.model_is_optional:
            parser.error(f"{args.job} needs --model")
        if args.format == "text" and args.job in ("current-posts", "first-deliveries"):
            parser.error(f"{args.job} needs ids, which text files do not have")
    return args


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(level=logging.WARNING)
    args = parse_arguments(argv)
    with build_session(f"feedlens {args.command}", args.master) as spark:
        args.action(spark, args)
