"""Streaming sentiment and top hashtags per region, using models refitted while the job runs."""

from collections.abc import Callable
from functools import lru_cache, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, unix_millis

from feedlens import storage
from feedlens.concurrency import side_by_side
from feedlens.functions.geometry import Center
from feedlens.functions.periods import LAST_FIVE_MINUTES, SlidingWindows
from feedlens.operators.classification.svm import TextModel, fit_svm
from feedlens.operators.clustering import kmeans
from feedlens.operators.clustering.regions import assign_nearest_center, store_centers
from feedlens.operators.posts.lengths import filter_has_text
from feedlens.operators.windows import explode_windows
from feedlens.sinks.versions import ModelVersions
from feedlens.sources.geo import filter_located_posts
from feedlens.sources.tables import read_centers
from feedlens.streaming.batches import MicroBatch
from feedlens.streaming.job import LiveJob
from feedlens.streaming.tuning import large_state_conf
from feedlens.streaming.windowing import (
    aggregate_closed_windows,
    select_top_entries,
    build_post_and_tag_entries,
    collect_top_tags,
)

_VALID_FROM_COL = "_valid_from_ms"
_SCORED_POSTS_SCHEMA = (
    "received_at timestamp, text string, center_id bigint, prediction int, margin decimal(18,9), "
    "model_version int"
)
_REGIONAL_SENTIMENT_SCHEMA = (
    "window_end_ms bigint, center_id bigint, n_posts bigint, n_positive bigint, "
    "positive_share double, mean_margin double, top_tags array<string>, top_counts array<bigint>, "
    "first_model_version int, last_model_version int"
)


def _refit_regions(points: DataFrame, previous_centers: list[Center]) -> list[Center]:
    return (
        kmeans.refine_centers(points, previous_centers)
        if previous_centers
        else kmeans.fit_centers(points)
    )


def refit_models(
    versions: ModelVersions,
    points: DataFrame,
    reviews: DataFrame | None,
    valid_from_ms: int | None = None,
) -> int:
    """Fit regions and a sentiment model, save them as the next version, and return its number.

    Clustering is warm-started from the previous centers to keep each `center_id` stable. If
    `reviews` is None, the previous sentiment model is reused. The version applies to posts that
    arrive at or after `valid_from_ms`, or to all unscored posts if that is omitted. This can run
    in a separate Spark application from the live job.
    """
    spark = versions.spark
    latest_version = versions.latest()
    previous_centers = (
        read_centers(spark, versions.folder(latest_version)) if latest_version else []
    )
    version = (latest_version or 0) + 1
    with versions.writing(version) as model_dir, side_by_side(spark) as submit:
        submit(
            lambda: store_centers(
                spark, _refit_regions(points, previous_centers), model_dir
            )
        )
        if reviews is None:
            TextModel.load(spark, versions.folder(latest_version)).save(
                spark, model_dir
            )
        else:
            fit_svm(reviews, "sentence").save(spark, model_dir)
        storage.write_text(
            spark, f"{model_dir}/{_VALID_FROM_COL}", str(valid_from_ms or 0)
        )
    return version


def _make_scorer(versions: ModelVersions) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that assigns each post a region and a sentiment score.

    Each post uses the latest model version that is valid at its arrival time.
    """
    spark = versions.spark
    arrival_ms = coalesce(unix_millis("received_at"), lit(0))

    @lru_cache(maxsize=4)
    def load_version(version: int) -> tuple[int, list[Center], TextModel]:
        model_dir = versions.folder(version)
        valid_from_ms = int(storage.read_text(spark, f"{model_dir}/{_VALID_FROM_COL}"))
        return (
            valid_from_ms,
            read_centers(spark, model_dir),
            TextModel.load(spark, model_dir),
        )

    def score_posts(unscored_df: DataFrame) -> DataFrame:
        scored_dfs = []
        for version in versions.newest_first():
            valid_from_ms, centers, model = load_version(version)
            has_cutoff = valid_from_ms and version > 1
            is_before_cutoff = arrival_ms < valid_from_ms if has_cutoff else lit(False)
            scored_df = model.score(
                assign_nearest_center(unscored_df.where(~is_before_cutoff), centers),
                "text",
            )
            scored_dfs.append(scored_df.withColumn("model_version", lit(version)))
            unscored_df = unscored_df.where(is_before_cutoff)
            if unscored_df.isEmpty():
                return reduce(DataFrame.unionByName, scored_dfs)
        raise RuntimeError(
            "no models are stored for these posts; run refit_models first"
        )

    return score_posts


def publish_regional_mood(
    posts: DataFrame,
    job: LiveJob,
    versions: ModelVersions,
    windows: SlidingWindows = LAST_FIVE_MINUTES,
) -> None:
    """Publish sentiment and top tags per closed window and region to `regional_mood`.

    Each batch checks for new model versions. If a window spans a version change, its
    `first_model_version` and `last_model_version` differ.
    """
    table = job.append_table("regional_mood", _REGIONAL_SENTIMENT_SCHEMA)
    located_df = filter_located_posts(filter_has_text(posts)).select(
        "received_at", "x", "y", "text"
    )
    scored_df, cleanup_handler = job.relay(
        "regional_scores", located_df, _make_scorer(versions), _SCORED_POSTS_SCHEMA
    )
    score_cols = {name: col(name) for name in ("prediction", "margin", "model_version")}
    entries_df = explode_windows(
        build_post_and_tag_entries(scored_df, score_cols), "received_at", windows
    )
    metrics = {
        "n_posts": count("prediction"),
        "n_positive": F.sum("prediction"),
        "positive_share": try_divide(F.sum("prediction"), count("prediction")),
        "mean_margin": try_divide(F.sum("margin").cast("double"), count("prediction")),
        "first_model_version": F.min("model_version"),
        "last_model_version": F.max("model_version"),
    }
    agg_exprs = [
        count("*").alias("n_occurrences"),
        *(metrics[name].alias(name) for name in metrics),
    ]

    def publish_windows(batch: MicroBatch) -> None:
        group_cols = ["window_end_ms", "center_id"]
        top_entries_df = select_top_entries(batch.closed, group_cols)
        table.append(
            collect_top_tags(top_entries_df, group_cols, list(metrics)), batch.id
        )

    job.on_windows(
        "regional_mood",
        scored_df,
        windows.pane_end("received_at"),
        aggregate_closed_windows(job, entries_df, ["center_id", "tag"], agg_exprs),
        publish_windows,
        cleanup_handler,
        every_ms=windows.slide_ms,
        settings=large_state_conf(job.spark),
    )
