"""A Parquet table that supports batched upserts and deletes.

Spark retries a micro-batch that fails partway. Changes are stored under their batch ID, so writes
are idempotent.
"""

from collections.abc import Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from feedlens import storage
from feedlens.operators.ordering import top_n_per_group

DELETED_COL = "is_deleted"


class _Part(NamedTuple):
    """The latest change per key across the versions from `since` to `version`, inclusive."""

    since: int
    version: int

    @property
    def span(self) -> int:
        return self.version - self.since + 1


class KeyedTable:
    """A merge-on-read table in plain Parquet, with one row per key, supporting upserts and deletes.

    A merge writes only the changed rows as a new version, and readers take the latest row per key.
    Once `compact_every` parts of similar span accumulate, they are compacted into one. This keeps
    read and write amplification low however long a job runs. A part becomes visible only once it
    is fully written, so readers never see a partial merge.

    With `combine`, changes to a key are aggregated instead of overwritten. It must list an
    aggregate for every non-key column and for `is_deleted`, each of which must support
    re-aggregating its own results.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        compact_every: int = 16,
        combine: Sequence[Column] = (),
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._key = key
        self._compact_every = compact_every
        self._combine = combine
        self._owned = storage.OwnedDirectoryRegistry(spark)
        self._superseded: list[str] = []

    def merge(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert the rows of `changes`, or delete those whose `is_deleted` is true.

        Keys must be unique within `changes`. Streams pass their batch ID as `version`; replaying
        the latest version leaves the table unchanged.
        """
        latest_version = self.latest_version()
        version = latest_version + 1 if version is None else version
        if version < latest_version:
            raise ValueError(
                f"{self._path} is at version {latest_version} and cannot take {version}"
            )
        if version == latest_version:
            # A stateful stream commits its state only when the batch is fully consumed.
            changes.write.format("noop").mode("append").save()
            return
        if DELETED_COL not in changes.columns:
            changes = changes.withColumn(DELETED_COL, lit(False))
        self._write(changes, _Part(version, version))
        self._compact()

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        parts = self._current_parts()
        if not parts:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return (
            self._last_changes(parts)
            .where(~col(DELETED_COL))
            .select(self._schema.names)
        )

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((part.version for part in self._current_parts()), default=-1)

    def _version_folder(self, version: int) -> str:
        return f"{self._path}/version={version}"

    def _folder(self, part: _Part) -> str:
        return f"{self._version_folder(part.version)}/since={part.since}"

    def _write(self, df: DataFrame, part: _Part) -> None:
        self._owned.create(self._version_folder(part.version))
        typed_cols = (col(field.name).cast(field.dataType) for field in self._schema)
        df.select(*typed_cols, DELETED_COL).write.parquet(
            self._folder(part), "overwrite"
        )
        storage.mark_complete(self._spark, self._folder(part))

    def _current_parts(self) -> list[_Part]:
        """Return the minimal set of complete parts that covers all versions, newest first."""
        parts: list[_Part] = []
        for version in reversed(
            storage.list_partition_values(self._spark, self._path, "version")
        ):
            if parts and version >= parts[-1].since:
                continue
            start_versions = storage.list_partition_values(
                self._spark, self._version_folder(version), "since"
            )
            candidates = (_Part(since, version) for since in start_versions)
            parts += [
                p
                for p in candidates
                if storage.is_complete(self._spark, self._folder(p))
            ][:1]
        return parts

    def _last_changes(self, parts: Sequence[_Part]) -> DataFrame:
        read_schema = (
            StructType(list(self._schema))
            .add(DELETED_COL, "boolean")
            .add("version", "long")
        )
        reader = self._spark.read.schema(read_schema).option("basePath", self._path)
        df = reader.parquet(*map(self._folder, parts))
        if len(parts) == 1:
            return df
        if self._combine:
            return df.groupBy(*self._key).agg(*self._combine)
        return top_n_per_group(df, self._key, [desc("version")], 1, "_recency")

    def _foldable(self, parts: Sequence[_Part]) -> list[_Part]:
        """Return the newest consecutive parts of similar span, if there are enough to compact."""
        span_limit = parts[0].span * self._compact_every
        candidates = list(takewhile(lambda part: part.span < span_limit, parts))
        return candidates if len(candidates) >= self._compact_every else []

    def _compact(self) -> None:
        superseded_dirs = []
        while parts_to_compact := self._foldable(parts := self._current_parts()):
            df = self._last_changes(parts_to_compact)
            # Keep tombstones if an older part may hold the key or later changes combine with them.
            if parts_to_compact == parts and not self._combine:
                df = df.where(~col(DELETED_COL))
            self._write(
                df, _Part(parts_to_compact[-1].since, parts_to_compact[0].version)
            )
            superseded_dirs += [
                self._version_folder(part.version) for part in parts_to_compact[1:]
            ]
        if superseded_dirs:
            # Defer deletion by one compaction so that in-flight reads can finish.
            for version_dir in self._superseded:
                self._owned.discard(version_dir)
            self._superseded = superseded_dirs
