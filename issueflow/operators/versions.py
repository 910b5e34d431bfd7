"""Versioned Parquet tables: each write goes to a new version folder, never in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class VersionedTable:
    """A table stored as ``<root>/v=<n>`` folders; readers see the newest complete version.

    Writing a new version while the previous one is being read is safe, and an
    interrupted write leaves the previous version current.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def folders(self) -> list[str]:
        """Names of the folders directly below the root."""
        path, fs = self._fs()
        return [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []

    def versions(self) -> list[int]:
        """Committed versions in ascending order."""
        path, fs = self._fs()
        named = [name for name in self.folders() if name.startswith("v=")]
        return sorted(int(name[2:]) for name in named if fs.exists(path.suffix(f"/{name}/_SUCCESS")))

    def version_path(self, version: int) -> str:
        return f"{self.root}/v={version:06d}"

    def read(self, *versions: int) -> DataFrame:
        """The rows of the given versions together."""
        return self.spark.read.parquet(*[self.version_path(v) for v in versions])

    def current(self) -> DataFrame | None:
        """The newest committed version, or None when nothing was written yet."""
        versions = self.versions()
        return self.read(versions[-1]) if versions else None

    def latest_before(self, version: int) -> DataFrame | None:
        """The newest committed version strictly below ``version``, or None."""
        earlier = [v for v in self.versions() if v < version]
        return self.read(earlier[-1]) if earlier else None

    def write_version(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as a given version (replacing a partial earlier attempt) and read it back."""
        path = self.version_path(version)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and return it read back from storage."""
        versions = self.versions()
        nxt = (versions[-1] + 1) if versions else 1
        path = self.version_path(nxt)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)
