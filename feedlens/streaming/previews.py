"""Live feed previews containing the first few rows of each second."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from feedlens.functions.periods import EVERY_SECOND
from feedlens.operators.ordering import top_n_per_group
from feedlens.operators.posts.hashtags import hashtag_index
from feedlens.operators.posts.lengths import text_stats, with_lengths, filter_has_text
from feedlens.streaming.batches import MicroBatch, BatchHandler
from feedlens.streaming.carry import PendingRowStore
from feedlens.streaming.job import LiveJob

PREVIEW_ROWS = 10
_PREVIEW_POSITION_FIELDS = "window_end_ms bigint, list_position int, post_id bigint"


def select_preview_input(posts: DataFrame) -> DataFrame:
    """Select the rows and columns required by the preview handlers."""
    return filter_has_text(posts).select("received_at", "post_id", "text")


def _make_per_second_limiter(
    state_dir: str, order_cols: Sequence[str], limit: int
) -> Callable[[MicroBatch, DataFrame], DataFrame]:
    """Build a function that returns the first `limit` rows of each second a batch closes.

    The first rows of open windows are buffered in `state_dir` for the next batch.
    """
    pending_store = PendingRowStore(state_dir)

    def limit_per_second(batch: MicroBatch, df: DataFrame) -> DataFrame:
        df = df.withColumn("window_end_ms", EVERY_SECOND.pane_end("received_at"))
        top_n_df = top_n_per_group(
            pending_store.added_to(batch, df),
            ["window_end_ms"],
            order_cols,
            limit,
            "list_position",
        )
        pending_df = top_n_df.where(batch.leaves_open("window_end_ms"))
        pending_store.keep(batch, pending_df.drop("list_position"))
        return top_n_df.where(batch.closes("window_end_ms"))

    return limit_per_second


def make_post_preview_handler(job: LiveJob, limit: int = PREVIEW_ROWS) -> BatchHandler:
    """Build a handler that writes each second's first posts, with lengths, to `post_previews`."""
    table = job.append_table(
        "post_previews",
        f"{_PREVIEW_POSITION_FIELDS}, text string, n_chars int, n_words int",
    )
    order_cols = ["received_at", "post_id", "text"]
    limiter = _make_per_second_limiter(
        job.carry_dir("post_previews"), order_cols, limit
    )
    return lambda batch: table.append(
        with_lengths(limiter(batch, select_preview_input(batch.rows))), batch.id
    )


def make_hashtag_preview_handler(
    job: LiveJob, limit: int = PREVIEW_ROWS
) -> BatchHandler:
    """Build a handler that writes each second's first hashtags to `hashtag_previews`."""
    table = job.append_table(
        "hashtag_previews", f"{_PREVIEW_POSITION_FIELDS}, hashtag string"
    )
    order_cols = ["received_at", "post_id", "word_no", "hashtag"]
    limiter = _make_per_second_limiter(
        job.carry_dir("hashtag_previews"), order_cols, limit
    )

    def handle_batch(batch: MicroBatch) -> None:
        hashtags_df = hashtag_index(batch.rows, "received_at", "post_id").select(
            order_cols
        )
        table.append(limiter(batch, hashtags_df), batch.id)

    return handle_batch


def publish_post_previews(posts: DataFrame, job: LiveJob) -> None:
    """Publish the first ten posts of each second, with their lengths, to `post_previews`."""
    job.on_batch(
        "post_previews", select_preview_input(posts), make_post_preview_handler(job)
    )


def publish_hashtag_previews(posts: DataFrame, job: LiveJob) -> None:
    """Publish the first ten hashtags of each second to `hashtag_previews`."""
    job.on_batch(
        "hashtag_previews",
        select_preview_input(posts),
        make_hashtag_preview_handler(job),
    )


def print_previews(
    posts: DataFrame, print_fn: Callable[[str], None] = print, limit: int = PREVIEW_ROWS
) -> None:
    """Print the first posts of a batch, one per line, with their lengths and tags."""
    for post in text_stats(
        posts.orderBy("received_at", "post_id", "text").limit(limit)
    ).collect():
        print_fn(
            f"{post.text!r}: {post.n_chars} characters, {post.n_words} words, tags {post.tags}"
        )
