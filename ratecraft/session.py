"""Spark session settings and the shared folder where jobs write intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ratecraft",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution and skew-join splitting switched on.

    ``conf`` entries override the defaults; on a cluster leave ``master`` unset and let
    the launcher decide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Every executor must be able to read it, so intermediate tables written below it
    survive the loss of the executor that wrote them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return root.rstrip("/")


def free_shuffles(spark: SparkSession) -> None:
    """Let executors delete the shuffle files of jobs that are over.

    They are kept until the driver collects its garbage, which an idle driver hardly ever
    does. Steps that shuffle much of the data one after the other would fill the disks.
    """
    spark.sparkContext._jvm.System.gc()


class Workspace:
    """A fresh folder under the shared checkpoint folder for the tables of one run.

    Writing a table and reading it back cuts the lineage, so a lost executor costs a
    re-read of Parquet files rather than a recomputation of every upstream stage.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.path = f"{(root or checkpoint_root(spark)).rstrip('/')}/ratecraft-{uuid.uuid4().hex}"

    def table_path(self, name: str) -> str:
        """A new path for a table; tables written before keep theirs, and stay readable."""
        return f"{self.path}/{name}-{uuid.uuid4().hex[:8]}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a Parquet table of its own and return the table read back."""
        path = self.table_path(name)
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)

    def release(self) -> None:
        """Delete all tables of this workspace; DataFrames that read them stop working."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
