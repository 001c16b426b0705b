"""Hadoop FileSystem utilities and shared scratch directory management."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_COMPLETION_MARKER = "_SUCCESS"

# Scratch directories created in the innermost `brief_scratch` block.
_temp_folders: ContextVar[list[str]] = ContextVar("brief_folders")


def _resolve_filesystem(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` has the `_SUCCESS` marker of a completed write."""
    return exists(spark, f"{folder}/{_COMPLETION_MARKER}")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write the `_SUCCESS` marker if missing, since some clusters configure Spark to omit it."""
    if not is_complete(spark, folder):
        write_text(spark, f"{folder}/{_COMPLETION_MARKER}", "")


def _get_scheme(spark: SparkSession, path: str) -> str:
    fs, _ = _resolve_filesystem(spark, path)
    return fs.getUri().getScheme()


def is_local_filesystem(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is on the local file system rather than HDFS or an object store."""
    return _get_scheme(spark, path) == "file"


def moves_atomically(spark: SparkSession, path: str) -> bool:
    """Return whether directory renames to `path` are atomic. Object stores copy file by file."""
    return _get_scheme(spark, path) in ("file", "hdfs")


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[int]:
    """Return the integer values of the `<column>=<n>` partitions in `folder`, sorted ascending."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
    prefix = f"{column}="
    return sorted(
        int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
    )


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the relative paths under `folder` that match a glob such as "date=*/hour=*"."""
    escaped = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    fs, glob_path = _resolve_filesystem(spark, f"{escaped}/{pattern}")
    paths = (status.getPath().toString() for status in fs.globStatus(glob_path) or ())
    return ["/".join(path.split("/")[-pattern.count("/") - 1 :]) for path in paths]


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, destination: str) -> None:
    fs, source_path = _resolve_filesystem(spark, source)
    if not fs.rename(source_path, _resolve_filesystem(spark, destination)[1]):
        raise OSError(f"could not move {source} to {destination}")


def move_folder(spark: SparkSession, source: str, destination: str) -> None:
    """Move a directory of files, or resume a partial move on an object store."""
    if not exists(spark, destination):
        make_folder(spark, destination.rpartition("/")[0])
        move(spark, source, destination)
        return
    for name in find(spark, source, "*"):
        if not exists(spark, f"{destination}/{name}"):
            move(spark, f"{source}/{name}", f"{destination}/{name}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small control file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small control file."""
    write_bytes(spark, path, text.encode())


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a control file, unless it already exists."""
    if not exists(spark, path):
        temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        write_text(spark, temp_path, text)
        move(spark, temp_path, path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="feedlens-")
    fs, hadoop_path = _resolve_filesystem(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_app_scratch_dir(spark: SparkSession, label: str) -> str:
    """Make a new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    folder = (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/feedlens-{label}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory scoped to the current `brief_scratch` block or the application."""
    folder = create_app_scratch_dir(spark, label)
    _temp_folders.get([]).append(folder)
    return folder


@contextmanager
def brief_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created inside the block.

    Intended for repeated work in a long-running application, such as a micro-batch.
    """
    folders: list[str] = []
    token = _temp_folders.set(folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for folder in folders:
            fs, hadoop_path = _resolve_filesystem(spark, folder)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


class OwnedDirectoryRegistry:
    """Tracks the directories created by this run so that only those can be deleted."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._created: set[str] = set()

    def create(self, folder: str) -> None:
        if not exists(self._spark, folder):
            make_folder(self._spark, folder)
            self._created.add(folder)

    def adopt(self, folder: str) -> None:
        """Register a directory that this run has just written outside the registry."""
        self._created.add(folder)

    def __contains__(self, folder: str) -> bool:
        return folder in self._created

    def discard(self, folder: str) -> None:
        """Delete `folder` only if this run created it."""
        if folder in self:
            fs, hadoop_path = _resolve_filesystem(self._spark, folder)
            fs.delete(hadoop_path, True)
            self._created.remove(folder)
