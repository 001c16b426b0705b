"""Spark configuration for streaming queries, tuned to the kind of state they hold.

Settings are applied per query, never session-wide.
"""

from pyspark.sql import SparkSession

from feedlens import storage

_STREAMING = "org.apache.spark.sql.execution.streaming"
_PARTITIONS = "spark.sql.shuffle.partitions"
MIN_CLUSTER_PARTITIONS = 200


def _get_unset_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


def small_state_conf() -> dict[str, str]:
    """Return the config for queries that keep only a few aggregates per window.

    Map-side aggregation means little data reaches the state store regardless of input size,
    while each state partition writes one file per batch.
    """
    return {_PARTITIONS: "4"}


def get_default_state_partitions(spark: SparkSession) -> int:
    """Return the default number of state partitions, which is fixed once a checkpoint exists.

    Use the session's shuffle partitions if set. Otherwise use its default parallelism, with a
    minimum of 200 on a cluster, since executors may not have registered when the job first starts.
    """
    sc = spark.sparkContext
    min_partitions = (
        1 if sc.master.partition("[")[0] == "local" else MIN_CLUSTER_PARTITIONS
    )
    return int(
        spark.conf.get(_PARTITIONS, None) or max(sc.defaultParallelism, min_partitions)
    )


def large_state_conf(spark: SparkSession) -> dict[str, str]:
    """Return the config for per-tag or per-post state: off-heap RocksDB, changelog checkpoints."""
    return _get_unset_defaults(
        spark,
        {
            "spark.sql.streaming.stateStore.providerClass": (
                f"{_STREAMING}.state.RocksDBStateStoreProvider"
            ),
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        },
    )


def session_window_conf(spark: SparkSession) -> dict[str, str]:
    """Return the config for session windows, merged before the shuffle to avoid hot-key skew."""
    local_merge_conf = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    return large_state_conf(spark) | local_merge_conf


def base_query_conf(spark: SparkSession, partitions: int) -> dict[str, str]:
    """Return the config shared by all queries.

    With multiple watermarks, the minimum applies. Caches and plans are too short-lived to benefit
    from compression, detailed explain output or constraint propagation.
    """
    required_conf = {
        _PARTITIONS: str(partitions),
        "spark.sql.streaming.multipleWatermarkPolicy": "min",
    }
    low_overhead_conf = {
        "spark.sql.inMemoryColumnarStorage.compressed": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.constraintPropagation.enabled": "false",
    }
    return required_conf | _get_unset_defaults(spark, low_overhead_conf)


def batches_without_data(enabled: bool) -> dict[str, str]:
    """Return the config for no-data micro-batches, which emit windows the watermark has passed."""
    return {"spark.sql.streaming.noDataMicroBatches.enabled": str(enabled).lower()}


def checkpoint_file_conf(spark: SparkSession, state_dir: str) -> dict[str, str]:
    """Return the config for renaming checkpoint files directly on a local filesystem.

    The default checkpoint file manager forks a shell for each rename.
    """
    if not storage.is_local_filesystem(spark, state_dir):
        return {}
    manager_class = f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    return _get_unset_defaults(
        spark, {"spark.sql.streaming.checkpointFileManagerClass": manager_class}
    )
