"""The text tables these operators read, each with a fixed schema, and shared scratch tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.session import Workspace

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``data_dir``."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later stages start from these files, so a lost executor costs a re-read only, and
    what was computed once keeps its values however often it is read.
    """
    spark = df.sparkSession
    path = Workspace(spark).table_path(name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def byte_values() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones themselves, others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def held_out() -> Column:
    """True for the third of the documents that no model may learn from, by doc_id alone."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def sampled(df: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of ``df`` for each value of ``label``, always the same ones."""
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    if not counts:
        return df
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_label / n))])
    chance = F.pmod(F.xxhash64(F.lit(label), "doc_id"), F.lit(1_000_000)) / 1_000_000
    return df.filter(chance < F.try_element_at(share, F.col(label)))
