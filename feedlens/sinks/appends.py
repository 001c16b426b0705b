"""An append-only Parquet table with small-file compaction per hourly partition."""

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    lit,
    pmod,
    timestamp_millis,
    xxhash64,
)
from pyspark.sql.types import StructType

from feedlens import storage
from feedlens.functions.columns import nested_literal
from feedlens.functions.periods import utc_date, utc_hour

COMPACT_EVERY = 60
# An hourly partition is compacted if it has more than 1 + n_rows / MIN_ROWS_PER_FILE files.
# Each compacted file holds about ROWS_PER_FILE rows.
MIN_ROWS_PER_FILE = 100_000
ROWS_PER_FILE = 1_000_000
_MERGED = "upto-"
_STAGING_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


@dataclass(frozen=True)
class HourlyPartitioning:
    """UTC partitions `<name>_date=/<name>_hour=`, from a timestamp or a column ending in `_ms`."""

    name: str
    column: str

    def folders(self) -> dict[str, Column]:
        ts = (
            timestamp_millis(self.column)
            if self.column.endswith("_ms")
            else self.column
        )
        ts = coalesce(ts, timestamp_millis(lit(0)))
        return {f"{self.name}_date": utc_date(ts), f"{self.name}_hour": utc_hour(ts)}


BY_ARRIVAL = HourlyPartitioning("arrival", "received_at")
BY_WINDOW = HourlyPartitioning("window", "window_end_ms")
BY_SLOT = HourlyPartitioning("slot", "slot_end_ms")


class _Part(NamedTuple):
    """A directory in an hourly partition: one batch or, if compacted, all batches up to it."""

    hour: str
    batch_id: int
    is_merged: bool

    @classmethod
    def parse(cls, path: str) -> Self:
        hour, _, name = path.rpartition("batch=")
        return cls(hour, int(name.removeprefix(_MERGED)), name.startswith(_MERGED))

    @property
    def name(self) -> str:
        return f"{_MERGED * self.is_merged}{self.batch_id}"

    @property
    def path(self) -> str:
        return f"{self.hour}batch={self.name}"


class _FileStats(NamedTuple):
    n_rows: int
    checksum: int
    n_files: int


class AppendTable:
    """An append-only table, partitioned by `hours` and then by batch.

    Files are staged and then moved into place, and a batch retried after a failure only completes
    that move. The table can therefore be read as a stream, unless it is compacted.

    Every `compact_every` batches, all hourly partitions but the latest are compacted. Superseded
    files are deleted if this run wrote them, and otherwise moved to the `_replaced` directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        hours: HourlyPartitioning | None = None,
        compact_every: int | None = COMPACT_EVERY,
    ) -> None:
        self._spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema).toNullable()
        self._casts = [
            f"CAST(`{f.name}` AS {f.dataType.simpleString()})" for f in self.schema
        ]
        self._folders = hours.folders() if hours else {}
        self._any_hour = "".join(f"{name}=*/" for name in self._folders)
        self._compact_every = compact_every
        self._owned = storage.OwnedDirectoryRegistry(spark)
        self._changed_hours: set[str] | None = None

    def append(self, df: DataFrame, batch_id: int) -> None:
        staging_dir = f"{self.path}/_appending"
        marker_path = f"{staging_dir}/_batch-{batch_id}"
        is_new_batch = not storage.exists(self._spark, marker_path)
        if is_new_batch:
            # A numeric literal would be inlined by codegen and force a recompile for every batch.
            self._write(
                df.selectExpr(*self._casts, f"'{batch_id}' AS batch"), staging_dir
            )
            storage.write_text(self._spark, marker_path, "")
        for part in self._parts(staging_dir):
            self._publish(staging_dir, part, is_own=is_new_batch)
            if self._changed_hours is not None:
                self._changed_hours.add(part.hour)
        if self._compact_every and (batch_id + 1) % self._compact_every == 0:
            self.compact(latest_too=not self._folders)

    def read(self) -> DataFrame:
        """Read each current row exactly once, even if a compaction is incomplete."""
        return self._read(self.path, self._current(self._parts(self.path)))

    def forget(self, last_batch_id: int) -> None:
        """Delete the batches written by this run, up to and including `last_batch_id`."""
        for part in self._parts(self.path):
            if part.batch_id <= last_batch_id:
                self._owned.discard(f"{self.path}/{part.path}")

    def compact(self, latest_too: bool = True) -> None:
        """Compact the hourly partitions that have too many files, leaving the others unchanged."""
        if self._changed_hours is None:
            self._changed_hours = {part.hour for part in self._parts(self.path)}
        hours = sorted(
            self._changed_hours, key=lambda hour: (hour.split("/")[0], len(hour), hour)
        )
        hours = hours if latest_too else hours[:-1]
        parts = [part for hour in hours for part in self._parts(self.path, hour)]
        if parts:
            parts += self._merge(self._current(parts))
            for part in set(parts) - set(self._current(parts)):
                self._retire(part)
        self._changed_hours -= set(hours)

    def _hour(self) -> Column:
        """Build each row's partition path, in the format of `_Part.hour`."""
        segments = [
            (lit(f"{name}="), value, lit("/")) for name, value in self._folders.items()
        ]
        return concat(
            *(expr.cast("string") for segment in segments for expr in segment)
        )

    def _parts(self, root: str, hour: str | None = None) -> list[_Part]:
        paths = storage.find(self._spark, root, f"{hour or self._any_hour}batch=*")
        return sorted(map(_Part.parse, paths))

    def _current(self, parts: Sequence[_Part]) -> list[_Part]:
        """Return each partition's latest complete compacted part and the batches after it."""
        compacted = {
            part.hour: part
            for part in sorted(parts)
            if part.is_merged
            and storage.is_complete(self._spark, f"{self.path}/{part.path}")
        }
        uncompacted = (
            p for p in parts if not p.is_merged and p >= compacted.get(p.hour, p)
        )
        return [*compacted.values(), *uncompacted]

    def _read(self, root: str, parts: Sequence[_Part]) -> DataFrame:
        if not parts:
            return self._spark.createDataFrame([], self.schema).limit(0)
        return self._spark.read.schema(self.schema).parquet(
            *(f"{root}/{p.path}" for p in parts)
        )

    def _write(self, df: DataFrame, output_dir: str) -> None:
        writer = df.withColumns(self._folders).write.options(**_STAGING_OPTIONS)
        writer.parquet(output_dir, "overwrite", [*self._folders, "batch"])

    def _publish(self, staging_dir: str, part: _Part, is_own: bool) -> None:
        storage.move_folder(
            self._spark, f"{staging_dir}/{part.path}", f"{self.path}/{part.path}"
        )
        if is_own:
            self._owned.adopt(f"{self.path}/{part.path}")

    def _retire(self, part: _Part) -> None:
        part_dir = f"{self.path}/{part.path}"
        if part_dir in self._owned:
            self._owned.discard(part_dir)
        else:
            archive_dir = f"{self.path}/_replaced/{part.path}-{uuid.uuid4().hex}"
            storage.move_folder(self._spark, part_dir, archive_dir)

    def _tallies(self, df: DataFrame) -> dict[str, _FileStats]:
        row_hash = xxhash64(*self.schema.names).cast("decimal(28,0)")
        file_stats = df.groupBy(self._hour().alias("hour"), "_metadata.file_path").agg(
            count("*").alias("n_rows"), F.sum(row_hash).alias("checksum")
        )
        hour_stats = file_stats.groupBy("hour").agg(
            F.sum("n_rows"), F.sum("checksum"), count("*")
        )
        return {hour: _FileStats(*stats) for hour, *stats in hour_stats.collect()}

    def _merge(self, parts: Sequence[_Part]) -> list[_Part]:
        """Compact fragmented partitions, verifying row counts and checksums before publishing."""
        source_stats = self._tallies(self._read(self.path, parts))
        n_target_files = {
            hour: math.ceil(stats.n_rows / ROWS_PER_FILE)
            for hour, stats in source_stats.items()
            if stats.n_files > 1 + stats.n_rows / MIN_ROWS_PER_FILE
        }
        uncompacted = (
            part
            for part in sorted(parts)
            if part.hour in n_target_files and not part.is_merged
        )
        compacted = {part.hour: part._replace(is_merged=True) for part in uncompacted}
        if not compacted:
            return []
        hour = self._hour()
        staging_dir = f"{self.path}/_merging"
        part_names = nested_literal(
            {hour: part.name for hour, part in compacted.items()}, "map<string, string>"
        )
        position_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
        file_index = pmod(
            position_hash, nested_literal(n_target_files, "map<string, int>")[hour]
        )
        df = self._read(self.path, [part for part in parts if part.hour in compacted])
        df = df.withColumns({"batch": part_names[hour], "_file": file_index})
        repartitioned = df.repartition(2 * sum(n_target_files.values()), hour, "_file")
        self._write(repartitioned.drop("_file"), staging_dir)

        staged_stats = self._tallies(self._read(staging_dir, list(compacted.values())))
        for part in compacted.values():
            if staged_stats.get(part.hour, ())[:2] != source_stats[part.hour][:2]:
                raise RuntimeError(f"merging {self.path}/{part.hour} changed its rows")
            if storage.exists(self._spark, f"{self.path}/{part.path}"):
                self._retire(part)
            self._publish(staging_dir, part, is_own=True)
            storage.mark_complete(self._spark, f"{self.path}/{part.path}")
        return list(compacted.values())
