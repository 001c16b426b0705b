"""Test streaming jobs while they run and across micro-batch boundaries, restarts and failures."""

import logging
from collections import Counter, defaultdict
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_millis

from feedlens import storage
from feedlens.operators.classification.lexicon import Lexicon
from feedlens.operators.classification.svm import TextModel
from feedlens.plans import live, sql
from feedlens.plans.inputs import read_reviews
from feedlens.sinks.versions import ModelVersions
from feedlens.sources.geo import geo_points, filter_located_posts
from feedlens.sources.reviews import labeled_reviews
from feedlens.sources.tables import (
    FEED_LINE_SCHEMA,
    LINE_SCHEMA,
    POST_SCHEMA,
    read_centers,
    read_table,
)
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
    tuning,
)
from feedlens.streaming import replay as replaying
from feedlens.streaming.replay import ArchiveReplaySource, replay
from tests import brute_force
from tests.deployment import (
    TWO_CENTERS,
    Deployment,
    publish_mood_by_one_term,
    publish_two_regions,
    read_job_tables,
)
from tests.support import (
    START_MS,
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    make_lines_df,
    make_post,
    make_posts_df,
    collect_rows,
    get_sample_dir,
)

POST_BATCHES = [
    [
        make_post(1, "#a " * 5, 0, geo=(1.0, 1.0)),
        make_post(2, None, 1),
        make_post(3, "#b c", 299, geo=(9.0, 0.0)),
    ],
    [
        make_post(3, "#b c", 299.5),
        make_post(4, "#a", 400, delay=350, geo=(2.0, 0.0)),
        make_post(5, "#b", 900),
    ],
]
FEED_BATCHES = [
    [
        (1, timestamp_at(0), '{"id":1,"text":"a"}'),
        (2, timestamp_at(1), '{"id":2,"text":"b"}'),
    ],
    [
        (3, timestamp_at(2), '{"id":1,"text":"c"}'),
        (4, timestamp_at(3), '{"delete":{"id":2}}'),
        (5, timestamp_at(4), "{"),
    ],
]


@pytest.mark.parametrize(
    "define",
    [
        analytics.publish_post_analytics,
        archive.keep_archive,
        averages.publish_metrics_log,
        publish_two_regions,
        publish_mood_by_one_term,
        averages.keep_revised_averages,
        trends.publish_on_time_top_tags,
        trends.publish_approximate_top_tags,
        trends.publish_spike_alerts,
        hashtags.keep_tag_totals,
        hashtags.publish_tag_spells,
        deliveries.publish_first_deliveries,
        pytest.param(
            partial(centers.keep_centers_current, centers=TWO_CENTERS), id="centers"
        ),
        ingest.ingest_feed,
        ingest.keep_current_posts,
    ],
)
def test_batch_retry_after_crash_is_idempotent(spark, tmp_path, define):
    is_raw = define in (ingest.ingest_feed, ingest.keep_current_posts)
    schema, batches = (
        (FEED_LINE_SCHEMA, FEED_BATCHES) if is_raw else (POST_SCHEMA, POST_BATCHES)
    )
    baseline_deployment = Deployment(spark, tmp_path / "smooth", define, schema)
    expected = read_job_tables(
        baseline_deployment.run(*batches[0], *batches[1], finish=True)
    )

    crash_deployment = Deployment(spark, tmp_path / "crashing", define, schema)
    for batch in batches:
        crash_deployment.land(*batch)
        crash_deployment.job().catch_up(defer_closing=True)
    crash_deployment.forget_last_commits()
    for name, rows in read_job_tables(crash_deployment.run(finish=True)).items():
        assert rows, name
        assert_same_rows(rows, expected[name])


def test_analytics_publish_closed_windows_and_flush_open_windows_on_finish(
    spark, tmp_path
):
    paths = [str(tmp_path / name) for name in ("input", "output", "state")]
    rows = [
        make_post(1, "#a b", 0.2),
        make_post(2, "#a #c😀", 0.4),
        make_post(3, None, 1),
        make_post(4, "last", 45),
    ]
    make_posts_df(spark, rows).write.parquet(paths[0])
    job = analytics.build_post_analytics_job(spark, *paths)
    job.catch_up()
    metrics = (2, 5, 2, ["a", "c😀"], [2, 1])
    closed_windows = [
        ("second", START_MS + 1_000, *metrics),
        ("sliding", START_MS + 30_000, *metrics),
    ]
    assert_same_rows(analytics.read_window_overview(job), closed_windows)
    assert_same_rows(
        job.read("post_previews").select("post_id", "n_chars"), [(1, 4), (2, 7)]
    )
    hashtag_previews = job.read("hashtag_previews").select("list_position", "hashtag")
    assert_same_rows(hashtag_previews, [(1, "#a"), (2, "#a"), (3, "#c😀")])
    assert collect_rows(job.read("without_text").select("post_id")) == [(3,)]

    for _ in range(2):
        job.finish()
        assert analytics.read_window_overview(job).count() == 2 + 11
    with pytest.raises(RuntimeError, match="takes no more input"):
        job.catch_up()


def test_retrying_finish_publishes_windows_left_open_by_crash(
    spark, tmp_path, monkeypatch
):
    deployment = Deployment(spark, tmp_path, publish_two_regions)
    with monkeypatch.context() as patch:
        no_data_batches_disabled = tuning.batches_without_data(False)
        patch.setattr(
            tuning, "batches_without_data", lambda _: no_data_batches_disabled
        )
        job = deployment.run(make_post(1, "a", geo=(0.0, 0.0)), finish=True)
    assert job.read("region_averages").isEmpty()
    assert deployment.run(finish=True).read("region_averages").count() == 10


def test_assigned_arrival_timestamps_are_stable_after_crash(spark, tmp_path):
    deployment = Deployment(spark, tmp_path, None)
    # Synthetic feed lines; the last is deliberately truncated.
    (tmp_path / "input/feed.txt").write_text(
        '{"id":1,"text":"#a","geo":{"x":9,"y":0}}\n{"id":'
    )
    paths = [str(tmp_path / name) for name in ("input", "output", "state")]
    job = analytics.build_feed_analytics_job(spark, *paths, TWO_CENTERS, "text")
    job.catch_up(defer_closing=True)
    [timestamped_post] = collect_rows(job.read("posts"))
    deployment.forget_last_commits()
    job = analytics.build_feed_analytics_job(spark, *paths, TWO_CENTERS, "text")
    job.finish()
    assert collect_rows(job.read("posts")) == [timestamped_post]
    assert collect_rows(job.read("quarantine").select("line")) == [('{"id":',)]
    assert collect_rows(job.read("not_on_time").select("reason")) == [("no_ts",)]
    windows = Counter(
        collect_rows(job.read("windows").select("scope", "center_id", "n_posts"))
    )
    assert windows == {
        ("second", -1, 1): 1,
        ("sliding", -1, 1): 10,
        ("region", 2, 1): 10,
    }


def test_one_second_window_split_across_batches_has_one_preview(spark, tmp_path):
    deployment = Deployment(spark, tmp_path, previews.publish_post_previews)
    deployment.run(*(make_post(post_id, "x", 0.5) for post_id in range(10, 40)))
    assert deployment.carried("post_previews", 0).count() == 10
    job = deployment.run(make_post(1, "x", 0.5), make_post(2, "x", 0.6), finish=True)
    preview_df = job.read("post_previews").select("list_position", "post_id")
    assert_same_rows(preview_df, enumerate([1, *range(10, 19)], start=1))


def test_deduplication_breaks_timestamp_ties_across_batches(spark, tmp_path):
    deployment = Deployment(spark, tmp_path, deliveries.publish_first_deliveries)
    deployment.run(make_post(1, "b", 10))
    deployment.run(make_post(1, "a", 10), make_post(2, "c", 60))
    job = deployment.run(make_post(1, "", 10**7), finish=True)
    assert_same_rows(
        job.read("first_deliveries").select("post_id", "text"), [(1, "a"), (2, "c")]
    )


def test_post_buffered_across_batches_is_emitted_once(spark, tmp_path):
    deployment = Deployment(spark, tmp_path, deliveries.publish_first_deliveries)
    deployment.run(
        make_post(1, "early", 0),
        make_post(1, "again", 10),
        make_post(2, "c", 10),
        make_post(2, "c", 10),
    )
    deployment.run(make_post(3, "other", 10.2))
    deployment.run(make_post(2, "b", 10), make_post(1, "and again", 10.4))
    job = deployment.run(
        make_post(4, "out of order", 1), make_post(1, "early", 0), finish=True
    )
    expected = [(1, "early"), (2, "b"), (3, "other"), (4, "out of order")]
    assert_same_rows(job.read("first_deliveries").select("post_id", "text"), expected)


@pytest.mark.parametrize("n_slices", [1, 4, 12])
def test_archive_replay_emits_all_rows_in_ordered_even_slices(spark, n_slices):
    arrival_times = [n**3 / 1000 for n in range(240)]
    archive_df = make_posts_df(
        spark, [make_post(n, "x", arrival) for n, arrival in enumerate(arrival_times)]
    )
    source = ArchiveReplaySource(archive_df.repartition(5), n_slices=n_slices)
    n_landed = 0
    assert source.n_waiting == n_slices
    while source.n_waiting:
        source.land_next()
        landed_ids = sorted(
            post_id for (post_id,) in collect_rows(source.landed().select("post_id"))
        )
        assert landed_ids == list(range(len(landed_ids)))
        assert len(landed_ids) - n_landed == pytest.approx(240 / n_slices, abs=3)
        n_landed = len(landed_ids)
    assert n_landed == 240


def test_replay_on_object_store_stops_queries_while_landing_slices(
    spark, data_dir, monkeypatch
):
    active_query_counts = []
    land_next = ArchiveReplaySource.land_next

    def spy_land_next(source):
        active_query_counts.append(len(spark.streams.active))
        land_next(source)

    monkeypatch.setattr(storage, "moves_atomically", lambda *_: False)
    monkeypatch.setattr(ArchiveReplaySource, "land_next", spy_land_next)
    alerts = live.hashtag_spike_alerts_stream(spark, data_dir)
    assert_matches_sql(alerts, live.HASHTAG_SPIKE_ALERTS_STREAM_SQL, data_dir)
    assert active_query_counts == [0, 0, 0]


def test_job_with_trigger_interval_publishes_new_input_while_running(spark, tmp_path):
    deployment = Deployment(spark, tmp_path, previews.publish_post_previews)
    job = deployment.job()
    with job.running() as queries:
        deployment.land(make_post(1, "closed", 0), make_post(2, "open", 5))
        for _ in range(2):
            queries["post_previews"].processAllAvailable()
        assert collect_rows(job.read("post_previews").select("text")) == [("closed",)]


def test_tag_session_spans_gap_of_exactly_five_minutes_across_batches(spark, tmp_path):
    deployment = Deployment(spark, tmp_path, hashtags.publish_tag_spells)
    assert (
        deployment.run(make_post(1, "#a", 0), make_post(2, "#b", 300))
        .read("tag_spells")
        .isEmpty()
    )
    sessions = deployment.run(make_post(3, "#a", 300), make_post(4, "#c", 700)).read(
        "tag_spells"
    )
    assert_same_rows(sessions.select("tag", "n_occurrences"), [("a", 2), ("b", 1)])


def test_on_time_rankings_ignore_future_timestamps_and_evict_published_state(
    spark, tmp_path
):
    deployment = Deployment(spark, tmp_path, trends.publish_on_time_top_tags)
    future_post = make_post(2, "#future", 20, delay=-9_000)
    job = deployment.run(make_post(1, "#a", 10), future_post, make_post(3, "#a", 125))
    assert job.read("on_time_top_tags").isEmpty()
    deployment.run(
        make_post(4, "#a", 125, delay=120), make_post(5, "#a", 126, delay=121)
    )
    job = deployment.run(
        make_post(6, "#b", 1_000), make_post(7, "#a", 1_001, delay=None)
    )
    first_window = job.read("on_time_top_tags").where(
        col("window_end_ms") == START_MS + 30_000
    )
    assert collect_rows(first_window.select("tag", "n_occurrences")) == [("a", 2)]
    rejected_df = job.read("not_on_time").select("post_id", "reason")
    assert_same_rows(rejected_df, [(2, "ahead"), (5, "late"), (7, "no_ts")])
    assert set(
        collect_rows(deployment.state("on_time_top_tags").select("key.tag"))
    ) == {("b",)}


def test_rows_far_out_of_arrival_order_are_logged_and_quarantined(
    spark, tmp_path, caplog
):
    deployment = Deployment(spark, tmp_path, trends.publish_spike_alerts)
    deployment.run(make_post(1, "#a", 100))
    with caplog.at_level(logging.WARNING):
        deployment.run(make_post(2, "#a", 0))
    assert "1 rows came too far out of arrival order" in caplog.text
    out_of_order_df = spark.read.parquet(
        str(tmp_path / "output/out_of_order/spike_alerts")
    )
    assert collect_rows(out_of_order_df.select(unix_millis("received_at"), "text")) == [
        (START_MS, "#a")
    ]


@pytest.mark.parametrize(
    ("define", "output"),
    [
        (analytics.publish_post_analytics, "analytics"),
        (trends.publish_approximate_top_tags, "approximate_top_tags"),
    ],
)
def test_out_of_order_rows_with_nested_columns_are_quarantined(
    spark, tmp_path, define, output
):
    deployment = Deployment(spark, tmp_path, define)
    deployment.run(make_post(1, "#a", 100))
    deployment.run(
        make_post(2, "#a", 0), make_post(3, None, 1), make_post(4, "#a", 101)
    )
    assert (
        spark.read.parquet(str(tmp_path / "output/out_of_order" / output)).count() == 2
    )


def test_approximate_rankings_are_exact_with_enough_counters(spark, data_dir):
    exact_sql = f"""WITH {sql.POSTS},
        counts AS (
            SELECT window_end_ms, tag, n_occurrences AS n_estimate,
                sum(n_occurrences) OVER (PARTITION BY window_end_ms) AS n_total
            FROM ({sql.tag_counts(sql.by_sliding_window("uses", "received_at"))}))
        {sql.top_ten("FROM counts", by="n_estimate")}"""
    assert_matches_sql(
        live.approx_top_hashtags_stream(spark, data_dir), exact_sql, data_dir
    )


def test_approximate_rankings_meet_error_bounds_with_bounded_state(spark, tmp_path):
    n_counters, exact_counts = 19, Counter()
    define = partial(trends.publish_approximate_top_tags, counters=n_counters)
    deployment = Deployment(spark, tmp_path, define)
    for batch_id in range(4):
        # The "steady" tag is too infrequent to be retained from any single batch.
        tags = (
            ["hot"] * 40
            + ["steady"] * 2
            + [f"rare{batch_id}-{n}" for n in range(30)] * 3
        )
        exact_counts.update(tags)
        deployment.run(
            make_post(batch_id, " ".join(f"#{tag}" for tag in tags), batch_id)
        )
        assert (
            deployment.carried("approximate_top_tags", batch_id).count() == n_counters
        )
    rankings = deployment.run(finish=True).read("approximate_top_tags")
    top_tags = (
        rankings.where(col("window_end_ms") == START_MS + 30_000)
        .orderBy("tag_rank")
        .collect()
    )
    error_bound = exact_counts.total() / (n_counters + 1)
    assert len(top_tags) == 10 and top_tags[0].tag == "hot"
    for row in top_tags:
        assert row.n_total == exact_counts.total()
        assert 0 <= exact_counts[row.tag] - row.n_estimate <= error_bound
    unranked_tags = exact_counts.keys() - {row.tag for row in top_tags}
    assert (
        max(exact_counts[tag] for tag in unranked_tags)
        - min(exact_counts[row.tag] for row in top_tags)
        <= error_bound
    )


def test_ingest_partitions_posts_by_utc_hour_and_quarantines_malformed_lines(
    spark, tmp_path
):
    # Synthetic feed lines around midnight; the last is deliberately truncated.
    lines = ['{"id":1,"text":"a"}', '{"id":2,"text":"b"}', '{"id":3,"te']
    rows = [
        (line_id, timestamp_at(7_199 + line_id), line)
        for line_id, line in enumerate(lines)
    ]
    job = Deployment(spark, tmp_path, ingest.ingest_feed, FEED_LINE_SCHEMA).run(*rows)
    posts_dir = tmp_path / "output/posts"
    assert sorted(
        str(hour_dir.relative_to(posts_dir))
        for hour_dir in posts_dir.glob("arrival_date=*/*")
    ) == [
        "arrival_date=2024-05-17/arrival_hour=23",
        "arrival_date=2024-05-18/arrival_hour=0",
    ]
    assert collect_rows(job.read("quarantine").select("line_id", "line")) == [
        (2, lines[2])
    ]


def test_centers_track_running_mean_of_assigned_points(spark, data_dir):
    initial_centers = read_centers(spark, data_dir)
    located_df = filter_located_posts(read_table(spark, data_dir, "posts"))
    positions_by_window = defaultdict(list)
    for arrival_ms, *position in collect_rows(
        located_df.select(unix_millis("received_at"), "x", "y")
    ):
        positions_by_window[arrival_ms // 300_000 * 300_000 + 300_000].append(position)
    centroids = np.array(initial_centers)[:, 1:]
    assigned_points = [[] for _ in initial_centers]
    expected = []
    for window_end_ms, positions in sorted(positions_by_window.items()):
        nearest = brute_force.squared_distances(np.array(positions), centroids).argmin(
            axis=1
        )
        for index, center in enumerate(initial_centers):
            new_points = np.array(positions)[nearest == index].tolist()
            assigned_points[index] += new_points
            centroids[index] = (
                np.mean(assigned_points[index], axis=0)
                if assigned_points[index]
                else centroids[index]
            )
            counts = len(new_points), len(assigned_points[index])
            expected.append(
                (window_end_ms, center.center_id, *counts, *centroids[index].tolist())
            )
    assert_same_rows(live.kmeans_update_stream(spark, data_dir), expected)


def test_mood_is_unchanged_when_lexicon_is_too_large_to_inline(spark, data_dir):
    lexicon = Lexicon(read_table(spark, data_dir, "term_weights"), max_inline_bytes=0)
    define = partial(sentiment.publish_mood, lexicon=lexicon)
    job = replay(read_table(spark, data_dir, "posts"), define, n_slices=2)
    assert_matches_sql(job.read("mood"), live.POST_SENTIMENT_STREAM_SQL, data_dir)


def test_batches_do_not_leak_scratch_tables_or_caches(spark, data_dir, tmp_path):
    lexicon = Lexicon(read_table(spark, data_dir, "term_weights"), max_inline_bytes=0)
    scratch_dir = Path(
        storage.create_scratch_dir(spark, "test").removeprefix("file:")
    ).parent
    baseline = set(scratch_dir.iterdir()), set(
        spark.sparkContext._jsc.getPersistentRDDs()
    )
    Deployment(spark, tmp_path, partial(sentiment.publish_mood, lexicon=lexicon)).run(
        make_post(1, "a")
    )
    assert set(scratch_dir.iterdir()) == baseline[0]
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= baseline[1]


def test_streaming_scores_correlate_with_reference_model(spark):
    data_dir = get_sample_dir("sf0.001")
    reference_model = brute_force.fit_optimal_svm(
        collect_rows(read_reviews(spark, data_dir).select("sentence", "label"))
    )
    scored_rows = live.svm_score_posts_stream(spark, data_dir).collect()
    texts = read_table(spark, data_dir, "posts").select("post_id", "text").dropna()
    assert_same_rows(texts, [row[:2] for row in scored_rows])
    assert all(row.prediction == (row.margin > 0) for row in scored_rows)
    short_posts = [
        row for row in scored_rows if len(brute_force.words(row.text)) <= 100
    ]
    margins = [
        (row.margin, brute_force.margin(reference_model, row.text))
        for row in short_posts
    ]
    assert np.corrcoef(np.array(margins).T)[0, 1] >= 0.9


def test_scoring_uses_original_model_after_restart(spark, tmp_path):
    def make_scoring_definition(weight):
        return partial(
            sentiment.publish_scored_posts, model=TextModel(np.full(64, weight))
        )

    deployment = Deployment(spark, tmp_path, make_scoring_definition(1.0))
    deployment.run(make_post(1, "a b"))
    deployment.forget_last_commits()
    deployment.define = make_scoring_definition(-1.0)
    scored_df = deployment.run(make_post(2, "a b c", 1)).read("scored_posts")
    assert_same_rows(scored_df.select("post_id", "margin"), [(1, 2.0), (2, 3.0)])


def test_training_resumes_and_processes_each_file_exactly_once(spark, tmp_path):
    deployment = Deployment(spark, tmp_path, sentiment.keep_training, LINE_SCHEMA)
    deployment.run((1, "good  \t1"), (2, "bad  \t0"), (3, "unlabeled"))
    deployment.run((4, "superb  \t1"), (5, "awful  \t0"))
    deployment.forget_last_commits()
    job = deployment.run()
    training_log = job.read("training_log").drop("loss_before", "loss_after")
    assert_same_rows(training_log, [(1, 2, 2, 0.5, 1.0), (2, 2, 4, 0.5, 1.0)])
    versions = sentiment.get_trained_models(job)
    model = TextModel.load(spark, versions.folder(versions.latest()))
    scored_df = model.score(
        make_lines_df(spark, ["good", "bad", "superb", "awful"]), "line"
    )
    assert [np.sign(row.margin) for row in scored_df.collect()] == [1, -1, 1, -1]


def test_training_on_archive_generalizes_to_unseen_reviews(spark):
    training_log = sorted(
        live.svm_update_stream(spark, get_sample_dir("sf0.01")).collect()
    )
    assert (
        training_log[-1].n_reviews_so_far
        == read_reviews(spark, get_sample_dir("sf0.01")).count()
    )
    assert training_log[-1].accuracy_before > 0.7
    assert all(entry.loss_after < entry.loss_before for entry in training_log)


def test_regional_mood_switches_models_without_restart(spark, tmp_path):
    versions = ModelVersions(spark, str(tmp_path / "models"))

    def refit(geo_lines, label):
        reviews = labeled_reviews(make_lines_df(spark, [f"wicked  \t{label}"]))
        return regional_mood.refit_models(
            versions, geo_points(make_lines_df(spark, geo_lines)), reviews
        )

    assert refit(["0,0", "1,50"], label=0) == 1
    define = partial(regional_mood.publish_regional_mood, versions=versions)
    deployment = Deployment(spark, tmp_path, define)
    job = deployment.job()
    with job.running_unpaced() as wait:
        deployment.land(make_post(1, "wicked #a", 0, geo=(0.0, 1.0)))
        wait()
        # The northern cluster now has the lowest x coordinate but must keep its ID.
        assert refit(["0,0", "-1,50"], label=1) == 2
        deployment.land(
            make_post(2, "wicked #b #b", 1, geo=(0.0, 2.0)),
            make_post(3, "", 2, geo=(0.0, 49.0)),
        )
        wait()
    job.finish()
    first_window = job.read("regional_mood").where(
        col("window_end_ms") == START_MS + 30_000
    )
    expected = [(0, 2, 1, 0.5, ["b", "a"], [2, 1], 1, 2), (1, 1, 0, 0.0, [], [], 2, 2)]
    assert_same_rows(first_window.drop("window_end_ms", "mean_margin"), expected)


def test_regional_mood_counts_every_located_post_in_ten_windows(
    spark, data_dir, monkeypatch
):
    mood_df = live.regional_mood_job(spark, data_dir)
    n_located = (
        filter_located_posts(read_table(spark, data_dir, "posts"))
        .dropna(subset="text")
        .count()
    )
    totals = mood_df.agg(
        F.sum("n_posts"), F.min("first_model_version"), F.max("last_model_version")
    )
    assert collect_rows(totals) == [(10 * n_located, 1, 2)]
    monkeypatch.setattr(replaying, "MIN_SLICES", 1)
    assert sorted(collect_rows(live.regional_mood_job(spark, data_dir))) == sorted(
        collect_rows(mood_df)
    )


def test_training_batches_are_independent_of_spark_cluster_size(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(replaying, "ROWS_PER_CORE_AND_SLICE", 5)
    ids = [
        line_id
        for line_id, _ in collect_rows(read_table(spark, data_dir, "review_lines"))
    ]
    id_span = max(ids) + 1 - min(ids)
    reviews = collect_rows(read_reviews(spark, data_dir).select("line_id"))
    batch_sizes = Counter(
        sum(n >= min(ids) + id_span * k // 3 for k in (1, 2)) for (n,) in reviews
    )
    training_log = sorted(live.svm_update_stream(spark, data_dir).collect())
    assert [entry.n_reviews for entry in training_log] == [
        count for _, count in sorted(batch_sizes.items())
    ]


def test_intermediate_batches_are_deleted_after_aggregation(spark, tmp_path):
    deployment = Deployment(spark, tmp_path, publish_mood_by_one_term)
    job = deployment.job()
    with job.running_unpaced() as wait:
        for batch_id in range(4):
            deployment.land(make_post(batch_id, "#a", batch_id))
            wait()
    job.finish()
    assert [
        batch_dir.name for batch_dir in tmp_path.glob("state/relayed/*/batch=*")
    ] == ["batch=3"]
    assert collect_rows(job.read("mood").select("n_posts")) == [(4,)] * 10


def test_archive_compaction_accounts_for_all_rows_with_one_file_per_hour(
    spark, data_dir
):
    hourly_stats = live.post_archive_compaction_job(spark, data_dir)
    assert_matches_sql(hourly_stats.drop("n_files"), live.HOURLY_LEDGER_SQL, data_dir)
    assert set(collect_rows(hourly_stats.select("n_files"))) == {(1,)}
