"""Prepare the documents of a data folder for training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps; the last
one returns where their tokens lie in the training sequences. :func:`run` writes the result
of every stage below the shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import inputs, language, line_duplicates, mixing, near_duplicates, packing

#: Texts whose language is less certain than this are rejected.
LANGUAGE_SCORE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are in one of the known languages."""
    named = language.identify_languages(docs, language.train_languages(docs))
    clear = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LANGUAGE_SCORE)
    return named.filter(clear).select(*docs.columns)


def new_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that repeat earlier ones, and documents of which nothing is left."""
    cut = line_duplicates.without_repeated_lines(docs)
    return cut.filter(F.length(F.trim("text")) > 0).withColumn("n_chars", F.length("text").cast("bigint"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    others = near_duplicates.duplicate_groups(docs).filter("doc_id <> group_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents from each source, some of them repeatedly, up to its share of words."""
    return mixing.mixed_documents(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("line duplicates", new_lines),
    ("near duplicates", one_of_each_group),
    ("source mix", weighted_sources),
    ("packing", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = inputs.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = inputs.stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
