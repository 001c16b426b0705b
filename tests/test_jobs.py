import numpy as np
import pytest
from pyspark.sql.functions import udf

from feedlens.frames import estimate_input_bytes
from feedlens.functions.geometry import Center
from feedlens.jobs import geo_clusters, line_files
from feedlens.jobs.backfill import averages_table, backfill_averages
from feedlens.jobs.line_files import load_line_files
from feedlens.jobs.sentiment import classify_reviews
from feedlens.jobs.spam import fill_spam_flags
from feedlens.plans.inputs import read_points
from feedlens.sources.geo import geo_points
from feedlens.sources.tables import read_centers, read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_lines_df,
    read_report,
    collect_rows,
    get_sample_dir,
)

# Synthetic geotagged posts in two clusters, plus a header row.
TWO_CLUSTER_LINES = [
    "10,0,1,1,east",
    "x,y",
    "0,0,1,1,0,west, really",
    "12,0,1,1,1,far",
    "0,2,1,1,up",
]


def test_clustering_job_writes_outputs_and_overwrites_them_on_rerun(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not the job's")
    geo_clusters.cluster_locations(
        make_lines_df(spark, TWO_CLUSTER_LINES * 3), str(tmp_path)
    )
    result = geo_clusters.cluster_locations(
        make_lines_df(spark, TWO_CLUSTER_LINES), str(tmp_path), k=2
    )
    assert_same_rows(
        result,
        [
            (3, 0.0, 0.0, " really", 0, 0.0, 1.0, 1, 4.0),
            (5, 0.0, 2.0, "up", 0, 0.0, 1.0, 2, 4.0),
            (1, 10.0, 0.0, "east", 1, 11.0, 0.0, 3, 4.0),
            (4, 12.0, 0.0, "far", 1, 11.0, 0.0, 4, 4.0),
        ],
    )
    assert read_report(tmp_path / "listing") == [
        "Tweet really is in cluster 0",
        "Tweetup is in cluster 0",
        "Tweeteast is in cluster 1",
        "Tweetfar is in cluster 1",
    ]
    expected_summary = ["Cluster centers:", " [0.0,1.0]", " [11.0,0.0]", "Cost: 4.0"]
    assert read_report(tmp_path / "summary") == expected_summary
    assert read_centers(spark, str(tmp_path)) == [(0, 0.0, 1.0), (1, 11.0, 0.0)]
    assert collect_rows(spark.read.parquet(str(tmp_path / "quarantine"))) == [
        (2, "x,y")
    ]
    assert (tmp_path / "notes.txt").exists()


def test_best_and_refined_centers_are_stored(spark, data_dir, tmp_path):
    runs = geo_clusters.store_best_of_restarts(
        read_points(spark, data_dir), str(tmp_path / "best")
    )
    best_centers = runs.where("is_best").select("cluster_id", "center_x", "center_y")
    assert_same_rows(best_centers, read_centers(spark, str(tmp_path / "best")))

    initial_centers = [Center(7, 9.0, 9.0), Center(3, -1.0, 0.0), Center(5, 500.0, 0.0)]
    points = geo_points(make_lines_df(spark, TWO_CLUSTER_LINES))
    geo_clusters.store_refined_centers(
        points, initial_centers, str(tmp_path / "refined")
    )
    expected_centers = [(3, 0.0, 1.0), (5, 500.0, 0.0), (7, 11.0, 0.0)]
    assert read_centers(spark, str(tmp_path / "refined")) == expected_centers


def test_sentiment_job_matches_reference_auc_and_writes_reports(spark, tmp_path):
    classify_reviews(make_lines_df(spark, ["stale  \t1", "stale"]), str(tmp_path))
    lines = read_table(spark, get_sample_dir("sf0.01"), "review_lines")
    rows = sorted(classify_reviews(lines, str(tmp_path)).collect())
    holdout_rows, evaluated_rows = (
        [row for row in rows if row[flag]] for flag in ("is_test", "is_evaluated")
    )
    for subset, auc in (
        (holdout_rows, rows[0].auc_holdout),
        (evaluated_rows, rows[0].auc),
    ):
        labels, predictions = zip(
            *((row.label, row.prediction) for row in subset), strict=True
        )
        assert auc == pytest.approx(brute_force.auc(labels, predictions))
    reference_model = brute_force.fit_optimal_svm(
        [(row.sentence, row.label) for row in rows if not row.is_test]
    )
    reference_predictions = [
        int(brute_force.margin(reference_model, row.sentence) > 0)
        for row in holdout_rows
    ]
    reference_auc = brute_force.auc(
        [row.label for row in holdout_rows], reference_predictions
    )
    assert rows[0].auc_holdout == pytest.approx(reference_auc, abs=0.02)

    expected_report = [
        f"{r.sentence} --> {r.prediction}.0 -->  {r.label}.0"
        for r in evaluated_rows[:100]
    ]
    assert read_report(tmp_path / "report") == expected_report
    assert read_report(tmp_path / "summary")[0] == f"Area under ROC = {rows[0].auc}"
    assert spark.read.parquet(str(tmp_path / "predictions")).count() == len(rows)
    assert spark.read.parquet(
        str(tmp_path / "quarantine")
    ).count() == lines.count() - len(rows)


def test_spam_job_imputes_only_missing_flags_and_reports_holdout_auc(spark, tmp_path):
    points = read_points(spark, get_sample_dir("sf0.01"))
    rows = fill_spam_flags(points, str(tmp_path)).collect()
    assert len(rows) == points.dropna(subset="message").count()
    assert len(rows) == spark.read.parquet(str(tmp_path / "messages")).count()
    for row in rows:
        assert (row.is_test is None) == (row.spam is None)
        assert row.filled_spam == (
            int(row.margin > 0) if row.spam is None else row.spam
        )
    holdout_rows = [row for row in rows if row.is_test]
    labels, margins = np.array([(row.spam, row.margin) for row in holdout_rows]).T
    assert rows[0].auc == pytest.approx(brute_force.auc(labels, margins))
    reference_model = brute_force.fit_optimal_svm(
        [(row.message, row.spam) for row in rows if row.is_test is False]
    )
    reference_margins = [
        brute_force.margin(reference_model, row.message) for row in holdout_rows
    ]
    assert rows[0].auc == pytest.approx(
        brute_force.auc(labels, reference_margins), abs=0.02
    )


def test_each_input_line_is_loaded_or_quarantined_exactly_once(spark, tmp_path):
    # Synthetic files with some deliberately malformed lines.
    files = {
        "geo/a.txt": '1,2,3,4,"é \r\n\r\nbroken\r\n',
        "geo/b.txt": "broken\n5,6",
        "review/a.txt": "fine\u0085  \t1\r\nbare\t1",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    paths = [str(tmp_path / name) for name in ("geo", "review", "output")]
    load_line_files(spark, *paths)
    assert_same_rows(
        load_line_files(spark, *paths),
        [
            ("geo", "ok", 2, 2, 17),
            ("geo", "empty", 1, 1, 0),
            ("geo", "bad", 2, 1, 12),
            ("review", "ok", 1, 1, 10),
            ("review", "bad", 1, 1, 6),
        ],
    )
    geo_df, reviews_df, quarantine_df = (
        spark.read.parquet(f"{paths[2]}/{name}")
        for name in ("geo", "review", "quarantine")
    )
    assert_same_rows(geo_df.select("x", "message"), [(1.0, '"é '), (5.0, None)])
    assert_same_rows(reviews_df, [("a.txt", "fine\u0085", 1)])
    assert_same_rows(
        quarantine_df,
        [
            ("a.txt", "empty", "", "geo"),
            ("a.txt", "bad", "broken", "geo"),
            ("b.txt", "bad", "broken", "geo"),
            ("a.txt", "bad", "bare\t1", "review"),
        ],
    )


def test_backfill_writes_corrected_averages_and_is_idempotent(
    spark, data_dir, tmp_path
):
    posts = read_table(spark, data_dir, "posts")
    table = averages_table(spark, str(tmp_path))
    actions = backfill_averages(posts, str(tmp_path))
    corrected_rows = collect_rows(
        actions.where("merge_action != 'delete'").drop("merge_action")
    )
    assert_same_rows(table.read(), corrected_rows)
    version = table.latest_version()
    rerun_actions = backfill_averages(posts, str(tmp_path))
    assert collect_rows(rerun_actions.select("merge_action").distinct()) == [("keep",)]
    assert table.latest_version() == version
    assert_same_rows(table.read(), corrected_rows)


def with_read_counter(lines, accumulator):
    def count_read(line):
        accumulator.add(1)
        return line

    return lines.withColumn("line", udf(count_read).asNondeterministic()("line"))


@pytest.mark.parametrize(
    ("job", "lines"),
    [
        (geo_clusters.cluster_locations, TWO_CLUSTER_LINES),
        (classify_reviews, ["a  \t1", "b  \t0", "c"]),
    ],
)
def test_job_reads_each_line_once(spark, tmp_path, job, lines):
    read_count = spark.sparkContext.accumulator(0)
    job(
        with_read_counter(make_lines_df(spark, lines), read_count), str(tmp_path)
    ).collect()
    assert read_count.value == len(lines)


def test_loading_reads_each_file_once(spark, tmp_path, monkeypatch):
    read_count = spark.sparkContext.accumulator(0)
    scan_text = line_files.scan_text
    monkeypatch.setattr(
        line_files,
        "scan_text",
        lambda *args: with_read_counter(scan_text(*args), read_count),
    )
    (tmp_path / "lines.txt").write_text("\n".join(TWO_CLUSTER_LINES))
    load_line_files(
        spark, *[str(tmp_path / "lines.txt")] * 2, str(tmp_path / "out")
    ).collect()
    assert read_count.value == 2 * len(TWO_CLUSTER_LINES)


def test_listing_partition_count_scales_with_input_size(
    spark, data_dir, tmp_path, monkeypatch
):
    points = read_points(spark, data_dir)
    monkeypatch.setattr(
        geo_clusters, "BYTES_PER_RANGE", estimate_input_bytes(points) // 40
    )
    geo_clusters.write_cluster_listing(
        points, read_centers(spark, data_dir), str(tmp_path)
    )
    assert len(list(tmp_path.glob("listing/part-*"))) >= 40
