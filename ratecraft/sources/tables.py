"""Readers for the tables of a data folder, each with a fixed schema (no inference).

A data folder holds one Parquet table per name: ``<folder>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "ratings": "user_id bigint, item_id bigint, rating double, epoch_s bigint",
    "titles": "item_id bigint, title string, genres string",
    "genre_vocab": "position int, flag_name string, pattern string, token string",
    "rating_lines": "source_file string, line_no bigint, value string, received_at timestamp",
    "title_lines": "source_file string, line_no bigint, value string, received_at timestamp",
    "archives": "archive_name string, payload binary, uploaded_at timestamp",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def file_versions(spark: SparkSession, data_dir: str) -> tuple[tuple[str, int, int], ...]:
    """Path, size and time of change of every file of the tables in ``data_dir``."""
    found = []
    for name in SCHEMAS:
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if files.exists(path):
            found += [(f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in files.listStatus(path)]
    return tuple(sorted(found))
