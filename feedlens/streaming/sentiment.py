"""Streaming sentiment analysis: post scoring and incremental training on reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if

from feedlens.concurrency import side_by_side
from feedlens.frames import cached, create_small_dataframe
from feedlens.functions.periods import LAST_FIVE_MINUTES, MINUTE_MS, SlidingWindows
from feedlens.operators.classification.lexicon import (
    MARGIN_TYPE,
    TOTAL_MARGIN_TYPE,
    Lexicon,
)
from feedlens.operators.classification.svm import TextModel, update_model
from feedlens.operators.posts.lengths import filter_has_text
from feedlens.operators.windows import explode_windows
from feedlens.sinks.versions import ModelVersions
from feedlens.sources.reviews import labeled_reviews
from feedlens.streaming.job import LiveJob
from feedlens.streaming.tuning import small_state_conf
from feedlens.streaming.windowing import aggregate_closed_windows

MAX_RETAINED_MODELS = 10
_SENTIMENT_SCHEMA = (
    "window_end_ms bigint, n_posts bigint, n_positive bigint, n_unmatched bigint, "
    f"total_margin {TOTAL_MARGIN_TYPE}"
)
_TRAINING_LOG_SCHEMA = (
    "model_version bigint, n_reviews bigint, n_reviews_so_far bigint, "
    "accuracy_before double, loss_before double, accuracy_after double, loss_after double"
)


def publish_mood(
    posts: DataFrame,
    job: LiveJob,
    lexicon: Lexicon,
    windows: SlidingWindows = LAST_FIVE_MINUTES,
) -> None:
    """Publish lexicon-based sentiment per closed window to `mood`.

    Each batch is scored first, and the scores are aggregated in a separate stream. The lexicon
    can therefore be any size and can grow between runs.
    """
    mood_table = job.append_table("mood", _SENTIMENT_SCHEMA)
    score_fields = f"prediction int, is_matched boolean, margin {MARGIN_TYPE}"
    scored_df, cleanup_handler = job.relay(
        "mood_scores",
        filter_has_text(posts).select("received_at", "post_id", "text"),
        lambda batch_df: lexicon.score(batch_df, "text"),
        f"received_at timestamp, post_id bigint, {score_fields}",
    )
    agg_exprs = [
        count("*").alias("n_posts"),
        F.sum("prediction").alias("n_positive"),
        count_if(~col("is_matched")).alias("n_unmatched"),
        F.sum("margin").alias("total_margin"),
    ]
    job.on_windows(
        "mood",
        scored_df,
        windows.pane_end("received_at"),
        aggregate_closed_windows(
            job, explode_windows(scored_df, "received_at", windows), [], agg_exprs
        ),
        lambda batch: mood_table.append(batch.closed, batch.id),
        cleanup_handler,
        every_ms=windows.slide_ms,
        settings=small_state_conf(),
    )


def publish_scored_posts(posts: DataFrame, job: LiveJob, model: TextModel) -> None:
    """Publish each post that has text, with its margin and prediction, to `scored_posts`.

    The first run saves `model` in the job's state directory and every run scores with that copy,
    so a restart never mixes predictions from different models in one table.
    """
    model_store = ModelVersions(job.spark, f"{job.state_dir}/scoring_model")
    if model_store.latest() is None:
        with model_store.writing(1) as model_dir:
            model.save(job.spark, model_dir)
    text_df = filter_has_text(posts).select("post_id", "received_at", "text")
    job.append(
        "scored_posts",
        TextModel.load(job.spark, model_store.folder(1)).score(text_df, "text"),
    )


def get_trained_models(job: LiveJob) -> ModelVersions:
    """Return the model versions saved by `keep_training`.

    Each run deletes all but the latest ten of the versions it wrote.
    """
    return ModelVersions(job.spark, f"{job.output_dir}/models", MAX_RETAINED_MODELS)


def _evaluate_model(
    reviews: DataFrame, model: TextModel
) -> tuple[float | None, float | None]:
    is_correct = (col("prediction") == col("label")).cast("int")
    return tuple(
        model.score(reviews, "sentence").agg(avg(is_correct), model.loss()).first()
    )


def keep_training(
    lines: DataFrame, job: LiveJob, model: TextModel | None = None
) -> None:
    """Train incrementally on each batch of review lines, writing to `models` and `training_log`.

    Training starts from `model`, or from scratch. Batch n always produces version n + 1 from
    version n, so retries are idempotent. The log records the accuracy on each batch before and
    after training on it; the former is an out-of-sample estimate.
    """
    versions = get_trained_models(job)
    log_table = job.append_table("training_log", _TRAINING_LOG_SCHEMA, hours=None)
    initial_model = model or TextModel.untrained()

    def train_on_batch(reviews: DataFrame, batch_id: int) -> None:
        old_model = (
            TextModel.load(job.spark, versions.folder(batch_id))
            if batch_id
            else initial_model
        )
        with cached(reviews), side_by_side(job.spark) as submit:
            new_model = update_model(old_model, reviews, "sentence")
            eval_before, eval_after = (
                submit(_evaluate_model, reviews, model)
                for model in (old_model, new_model)
            )
        n_reviews = new_model.n_examples - old_model.n_examples
        log_row = (
            batch_id + 1,
            n_reviews,
            new_model.n_examples,
            *eval_before.result(),
            *eval_after.result(),
        )
        log_table.append(
            create_small_dataframe(job.spark, [log_row], _TRAINING_LOG_SCHEMA), batch_id
        )
        with versions.writing(batch_id + 1) as model_dir:
            new_model.save(job.spark, model_dir)

    reviews = labeled_reviews(lines).select("sentence", "label")
    job.add("training", reviews.writeStream.foreachBatch(train_on_batch), MINUTE_MS)
