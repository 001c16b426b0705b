import json

import pytest

from feedlens import cli
from tests.support import START_MS, assert_same_rows, timestamp_at, read_report


def run(spark, *arguments):
    args = cli.parse_arguments([str(argument) for argument in arguments])
    args.action(spark, args)


def test_cluster_reads_directory_of_text_files(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.txt").write_bytes(b"9,9,1,1,late\r\n0,0,1,1,early")
    run(spark, "cluster", "--input", tmp_path / "in", "--output", tmp_path / "out")
    expected_lines = ["Tweetearly is in cluster 0", "Tweetlate is in cluster 1"]
    assert read_report(tmp_path / "out/listing") == expected_lines
    assert (
        capsys.readouterr().out
        == "Cluster centers:\n [0.0,0.0]\n [9.0,9.0]\nCost: 0.0\n"
    )


def test_classify_reads_parquet_line_table(spark, data_dir, tmp_path, capsys):
    run(
        spark,
        "classify",
        "--input",
        f"{data_dir}/review_lines.parquet",
        "--output",
        tmp_path,
    )
    assert capsys.readouterr().out.startswith("Area under ROC = 0.")


def test_classify_prints_examples_with_header(spark, tmp_path, capsys):
    (tmp_path / "in.txt").write_text("good  \t1\n" * 20)
    run(
        spark,
        "classify",
        "--input",
        tmp_path / "in.txt",
        "--output",
        tmp_path,
        "--examples",
    )
    assert capsys.readouterr().out.splitlines()[:3] == [
        "The results of 20 examples printed in the following format",
        "Review --> Predicted Review --> Actual Review",
        "good --> 1.0 -->  1.0",
    ]


def test_console_timestamps_raw_text_and_prints_posts_and_windows(
    spark, tmp_path, capsys
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/posts.txt").write_text("#a b\n#a #c d\n")
    path_args = [
        "--input",
        tmp_path / "in",
        "--output",
        tmp_path / "out",
        "--state",
        tmp_path / "s",
    ]
    run(spark, "live", "console", *path_args, "--format=text", "--run=finish")
    stdout = capsys.readouterr().out
    assert "'#a b': 4 characters, 2 words, tags ['a']" in stdout
    assert (
        "characters in a tweet: 5\nAverage number of words in a tweet: 2\n(2,a)\n(1,c)"
        in stdout
    )
    assert stdout.count("(sliding)") == 10


def test_downstream_jobs_read_ingested_posts(spark, data_dir, tmp_path):
    # Synthetic feed message.
    message = {
        "id": 1,
        "timestamp_ms": START_MS,
        "text": "#a b",
        "geo": {"x": 1.5, "y": 2},
    }
    line = {
        "line_id": 1,
        "received_at": timestamp_at(40).isoformat(),
        "line": json.dumps(message),
    }
    (tmp_path / "in").mkdir()
    (tmp_path / "in/feed.json").write_text(json.dumps(line))

    def run_to_completion(job, *options):
        path_args = ["--output", tmp_path, "--state", tmp_path / f"_{job}"]
        run(spark, "live", job, *path_args, *options, "--run=finish")

    run_to_completion("ingest", "--input", tmp_path / "in", "--format=json")
    run_to_completion(
        "region-averages", "--input", tmp_path / "posts", "--model", data_dir
    )
    run_to_completion("on-time-top-tags", "--input", tmp_path / "posts")
    averages = spark.read.parquet(str(tmp_path / "region_averages"))
    window_ends = [START_MS + 30_000 * n for n in range(1, 12)]
    assert_same_rows(
        averages.select("window_end_ms", "avg_chars"),
        [(end, 4) for end in window_ends[1:]],
    )
    rankings = spark.read.parquet(str(tmp_path / "on_time_top_tags"))
    assert_same_rows(
        rankings.select("window_end_ms", "tag"),
        [(end, "a") for end in window_ends[:-1]],
    )


def test_live_job_reads_all_json_files_one_per_micro_batch(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for post_id in range(2):
        message = {
            "post_id": post_id,
            "received_at": timestamp_at(0).isoformat(),
            "text": "#a",
        }
        (tmp_path / f"in/{post_id}.json").write_text(json.dumps(message))
    path_args = [
        "--input",
        tmp_path / "in",
        "--output",
        tmp_path / "out",
        "--state",
        tmp_path / "s",
    ]
    run(
        spark,
        "live",
        "tag-spells",
        *path_args,
        "--format=json",
        "--max-files=1",
        "--run=finish",
    )
    [tag_session] = spark.read.parquet(str(tmp_path / "out/tag_spells")).collect()
    assert tag_session.n_occurrences == 2


def test_query_writes_result(spark, data_dir, tmp_path):
    run(spark, "query", "post_length_summary", "--data", data_dir, "--output", tmp_path)
    assert spark.read.parquet(str(tmp_path / "post_length_summary")).count() > 1


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [(["mood"], "needs --model"), (["previews", "--model=m"], "takes no --model")],
)
def test_live_jobs_validate_model_argument(arguments, complaint, capsys):
    with pytest.raises(SystemExit):
        cli.parse_arguments(
            ["live", *arguments, "--input=i", "--output=o", "--state=s"]
        )
    assert complaint in capsys.readouterr().err
