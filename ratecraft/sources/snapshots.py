"""Stored tables that are replaced as a whole, so that readers never see half a change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DONE = "_SUCCESS"


class Snapshot:
    """A Parquet table below ``path`` with numbered versions, of which the last complete one counts.

    A new version is written beside the others. It counts from the moment that Spark marks
    it as complete, so a job that fails halfway changes nothing and can run again. Earlier
    versions stay for those who still read them. One job may write at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def versions(self, complete: bool = True) -> list[int]:
        """Numbers of the versions, oldest first."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return []
        found = [f.getPath() for f in files.listStatus(folder) if f.getPath().getName().startswith("version-")]
        return sorted(int(p.getName().removeprefix("version-")) for p in found
                      if not complete or files.exists(self.spark._jvm.org.apache.hadoop.fs.Path(p, DONE)))

    def read(self, version: int | None = None) -> DataFrame:
        """The table as of ``version`` (default: now)."""
        found = self.versions()
        if not found:
            raise FileNotFoundError(f"no complete version of {self.path}")
        return self.spark.read.parquet(f"{self.path}/version-{found[-1] if version is None else version}")

    def replace(self, df: DataFrame) -> DataFrame:
        """Put ``df``, which may read the present version, in place of it and return it read back."""
        version = max(self.versions(complete=False), default=0) + 1
        df.write.option("compression", "zstd").parquet(f"{self.path}/version-{version}")
        return self.read(version)
