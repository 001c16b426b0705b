"""Tests for scratch directories, reports and incrementally written tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from feedlens import storage
from feedlens.concurrency import side_by_side
from feedlens.frames import materialize, create_small_dataframe
from feedlens.session import scoped_settings
from feedlens.sinks import appends
from feedlens.sinks.appends import BY_WINDOW, AppendTable
from feedlens.sinks.reports import format_template, write_report
from feedlens.sinks.tables import KeyedTable
from feedlens.sinks.versions import ModelVersions
from tests.support import assert_same_rows, read_report

SCHEMA = "key string, value int"
HOURLY_SCHEMA = "window_end_ms bigint, value int"


def make_changes_df(spark, *rows):
    """Build a DataFrame of (key, value) changes, where a null value marks a delete."""
    return create_small_dataframe(spark, rows, SCHEMA).withColumn(
        "is_deleted", col("value").isNull()
    )


def list_versions(base_dir):
    return sorted(path.name for path in base_dir.glob("version=*"))


def list_input_partitions(table):
    return {"/".join(file.split("/")[-3:-1]) for file in table.read().inputFiles()}


def test_scratch_dir_is_under_session_checkpoint_dir(spark):
    [file] = materialize(spark.range(3, numPartitions=1), "test").inputFiles()
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert root.removeprefix("file:") in file


def test_brief_scratch_removes_only_dirs_created_in_scope(spark):
    def make_scratch_dir():
        return Path(storage.create_scratch_dir(spark, "test").removeprefix("file:"))

    outer_dir = make_scratch_dir()
    with storage.brief_scratch(spark):
        scoped_dir = make_scratch_dir()
        assert scoped_dir.exists()
    assert [path.exists() for path in (outer_dir, scoped_dir, make_scratch_dir())] == [
        True,
        False,
        True,
    ]


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.create_scratch_dir(cluster_session, "test")


def test_settings_are_restored_after_error(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with pytest.raises(KeyError), scoped_settings(spark, settings):
        raise KeyError
    assert [spark.conf.get(key, None) for key in settings] == ["8", None]


def test_nested_concurrent_action_propagates_exception(spark):
    with pytest.raises(ZeroDivisionError), side_by_side(spark) as submit:
        submit(submit, divmod, 1, 0)


def test_multi_file_report_preserves_row_order(spark, tmp_path):
    df = (
        spark.range(500)
        .repartition(6)
        .withColumn("report_line", format_template("no. %s!", "id"))
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_report(df.orderBy("id"), str(tmp_path), "numbers")
    assert len(list(tmp_path.glob("numbers/part-*"))) > 1
    assert read_report(tmp_path / "numbers") == [
        f"no. {number}!" for number in range(500)
    ]


def make_hourly_df(spark, value, *hours):
    rows = [(hour * 3_600_000, value) for hour in hours]
    return create_small_dataframe(spark, rows, HOURLY_SCHEMA).coalesce(1)


def list_batch_dirs(table):
    paths = Path(table.path).glob("window_date=*/*/*")
    return sorted(
        f"{path.parent.name.partition('=')[2]}/{path.name[6:]}" for path in paths
    )


@pytest.mark.parametrize("hours", [None, BY_WINDOW])
def test_batch_append_is_idempotent(spark, tmp_path, hours):
    table = AppendTable(spark, str(tmp_path / "table"), HOURLY_SCHEMA, hours)
    assert table.read().isEmpty()
    for batch_id in (0, 1):
        table.append(make_hourly_df(spark, batch_id, 0), batch_id)
    original_files = set(table.read().inputFiles())
    AppendTable(spark, table.path, HOURLY_SCHEMA, hours).append(
        make_hourly_df(spark, 1, 0), 1
    )
    assert_same_rows(table.read(), [(0, 0), (0, 1)])
    assert set(table.read().inputFiles()) == original_files


def test_closed_hourly_partitions_are_compacted_to_one_dir_each(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), HOURLY_SCHEMA, BY_WINDOW, compact_every=7)
    hours = [8 + batch_id // 6 for batch_id in range(21)]
    for batch_id, hour in enumerate(hours):
        table.append(make_hourly_df(spark, batch_id, hour), batch_id)
    compacted_dirs = ["8/upto-5", "9/upto-11", "10/upto-17"]
    open_dirs = ["11/18", "11/19", "11/20"]
    assert list_batch_dirs(table) == sorted(compacted_dirs + open_dirs)
    expected = [(hour * 3_600_000, batch_id) for batch_id, hour in enumerate(hours)]
    assert_same_rows(
        spark.read.parquet(table.path).select(table.schema.names), expected
    )
    assert not (tmp_path / "_replaced").exists()


def test_compaction_merges_late_rows_and_retains_files_from_previous_runs(
    spark, tmp_path
):
    previous_table = AppendTable(
        spark, str(tmp_path), HOURLY_SCHEMA, BY_WINDOW, compact_every=1
    )
    previous_table.append(make_hourly_df(spark, 0, 0), 0)
    previous_table.append(make_hourly_df(spark, 1, 0, 1), 1)
    table = AppendTable(spark, str(tmp_path), HOURLY_SCHEMA, BY_WINDOW, compact_every=1)
    table.append(make_hourly_df(spark, 2, 0), 2)
    assert list_batch_dirs(table) == ["0/upto-2", "1/1"]
    assert_same_rows(table.read(), [(0, 0), (0, 1), (0, 2), (3_600_000, 1)])
    assert len(list(tmp_path.glob("_replaced/*/*/batch=upto-1-*/*.parquet"))) == 1


@pytest.mark.parametrize(
    ("owner", "step"), [(storage, "mark_complete"), (AppendTable, "_retire")]
)
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch, owner, step
):
    table = AppendTable(spark, str(tmp_path), HOURLY_SCHEMA, BY_WINDOW)
    for batch_id in (0, 1):
        table.append(make_hourly_df(spark, batch_id, 0), batch_id)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(owner, step, lambda *_: 1 / 0)
        table.compact()
    reopened_table = AppendTable(spark, str(tmp_path), HOURLY_SCHEMA, BY_WINDOW)
    assert_same_rows(reopened_table.read(), [(0, 0), (0, 1)])
    reopened_table.compact()
    assert list_batch_dirs(reopened_table) == ["0/upto-1"]
    assert_same_rows(reopened_table.read(), [(0, 0), (0, 1)])


def test_compaction_retains_source_batches_when_validation_fails(
    spark, tmp_path, monkeypatch
):
    table = AppendTable(spark, str(tmp_path), HOURLY_SCHEMA, BY_WINDOW)
    for batch_id in (0, 1):
        table.append(make_hourly_df(spark, batch_id, 0), batch_id)
    write = table._write
    monkeypatch.setattr(
        table, "_write", lambda df, dest: write(df.replace(1, 7, "value"), dest)
    )
    with pytest.raises(RuntimeError, match="changed its rows"):
        table.compact()
    assert list_batch_dirs(table) == ["0/0", "0/1"]


def test_large_partition_of_identical_rows_is_compacted_in_parallel(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(appends, "ROWS_PER_FILE", 50)
    table = AppendTable(spark, str(tmp_path), HOURLY_SCHEMA, BY_WINDOW)
    table.append(make_hourly_df(spark, 0, *[0] * 200).repartition(8), 0)
    table.compact()
    assert 2 <= len(table.read().inputFiles()) <= 4 and table.read().count() == 200


def test_merge_applies_upserts_and_deletes_exactly_once(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert table.read().isEmpty()
    table.merge(make_changes_df(spark, ("a", 1), ("b", 1), ("c", 1)), 0)
    table.merge(
        make_changes_df(spark, ("a", 2), ("b", None), ("d", 2), ("never there", None)),
        1,
    )
    table.merge(make_changes_df(spark, ("a", 99)), 1)
    assert_same_rows(table.read(), [("a", 2), ("c", 1), ("d", 2)])
    with pytest.raises(ValueError, match="is at version 1"):
        table.merge(make_changes_df(spark, ("a", 99)), 0)


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.merge(make_changes_df(spark, ("a", 1)))
    failing_df = spark.range(2).selectExpr(
        "'a' AS key", "int(raise_error('lost')) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        table.merge(failing_df)
    assert_same_rows(table.read(), [("a", 1)])
    table.merge(make_changes_df(spark, ("a", 2)))
    assert_same_rows(table.read(), [("a", 2)])


def test_compaction_preserves_rows_and_deletes_only_current_run_versions(
    spark, tmp_path
):
    KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]).merge(
        make_changes_df(spark, ("old", 0), ("a", 0))
    )
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=2)
    for value in range(1, 6):
        table.merge(make_changes_df(spark, ("a", None), ("b", value)))
    assert_same_rows(table.read(), [("old", 0), ("b", 5)])
    assert list_input_partitions(table) == {"version=3/since=0", "version=5/since=4"}
    assert list_versions(tmp_path) == [f"version={version}" for version in (0, 3, 4, 5)]


def test_compaction_skips_old_partitions_and_retains_tombstones_for_their_keys(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_every=2)
    rows = [("a", 0), ("b", 0), ("c", 0), ("c", None), ("a", None), ("d", 0)]
    for version, row in zip((0, 1, 5, 6, 8, 9), rows, strict=True):
        table.merge(make_changes_df(spark, row), version)
    assert list_input_partitions(table) == {"version=6/since=0", "version=9/since=8"}
    assert_same_rows(table.read(), [("b", 0), ("d", 0)])
    (tmp_path / "version=9/since=8/_SUCCESS").unlink()
    assert_same_rows(table.read(), [("b", 0), ("d", 0)])


def test_aggregating_merge_retains_tombstones_after_compaction(spark, tmp_path):
    agg_exprs = [F.sum("value").alias("value"), F.max("is_deleted").alias("is_deleted")]
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], compact_every=2, combine=agg_exprs
    )
    for rows in [("a", 1), ("b", None)], [("a", 2)], [("a", 4), ("b", 1)]:
        table.merge(make_changes_df(spark, *rows))
    assert_same_rows(table.read(), [("a", 7)])


def test_model_retention_deletes_only_current_run_versions(spark, tmp_path):
    for run_versions in [1], [2, 3, 4, 5]:
        model_store = ModelVersions(spark, str(tmp_path), keep=2)
        for version in run_versions:
            with model_store.writing(version):
                pass
    assert list_versions(tmp_path) == ["version=1", "version=4", "version=5"]


def test_latest_model_version_ignores_incomplete_writes(spark, tmp_path):
    model_store = ModelVersions(spark, str(tmp_path))
    assert model_store.latest() is None
    with model_store.writing(1):
        pass
    with pytest.raises(KeyError), model_store.writing(2) as version_dir:
        storage.write_text(spark, f"{version_dir}/half", "written")
        raise KeyError
    assert model_store.latest() == 1
