"""Versioned model storage that never exposes a partially written model to readers."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from feedlens import storage


class ModelVersions:
    """Model versions stored in `<path>/version=<n>`, each visible once its write completes.

    With `keep`, versions written by this instance are deleted once that many newer ones exist.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None) -> None:
        self.spark = spark
        self._path = path
        self._keep = keep
        self._owned = storage.OwnedDirectoryRegistry(spark)

    def folder(self, version: int) -> str:
        return f"{self._path}/version={version}"

    def newest_first(self) -> Iterator[int]:
        """Iterate over the committed versions, newest first."""
        versions = reversed(
            storage.list_partition_values(self.spark, self._path, "version")
        )
        return (v for v in versions if storage.is_complete(self.spark, self.folder(v)))

    def latest(self) -> int | None:
        """Return the latest committed version, or None if there is none."""
        return next(self.newest_first(), None)

    @contextmanager
    def writing(self, version: int) -> Iterator[str]:
        """Yield the output directory, and commit the version if the block succeeds."""
        self._owned.create(self.folder(version))
        yield self.folder(version)
        storage.mark_complete(self.spark, self.folder(version))
        if self._keep:
            self._owned.discard(self.folder(version - self._keep))
