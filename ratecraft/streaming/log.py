"""A table that a stream appends to, batch by batch, each batch once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.sources.snapshots import Snapshot


class BatchLog:
    """Results of a stream's batches, below ``path``.

    After a failure Spark repeats the last batch under the same number. A batch that is
    there already is not written again, and one that was left unfinished does not count, so
    every batch is in the table once.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def append(self, rows: DataFrame, batch: int) -> None:
        stored = Snapshot(rows.sparkSession, f"{self.path}/batch-{batch}")
        if not stored.versions():
            stored.replace(rows)

    def read(self) -> DataFrame:
        """All rows so far, with the number of their ``batch``."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
        found = []
        for name in names:
            if versions := Snapshot(self.spark, f"{self.path}/{name}").versions():
                found.append(f"{self.path}/{name}/version-{versions[-1]}")
        if not found:
            return self.spark.createDataFrame([], f"{self.schema}, batch int")
        number = F.regexp_extract(F.col("_metadata.file_path"), r"/batch-(\d+)/version-", 1).cast("int")
        return self.spark.read.schema(self.schema).parquet(*found).select("*", number.alias("batch"))
