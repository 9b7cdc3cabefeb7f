"""Link documents whose 64-bit SimHash fingerprints differ in few bits.

Each run of words votes on every bit of the fingerprint, so texts that share most of their
runs get nearly the same one. To find all close fingerprints without comparing every two,
the 64 bits are cut into more blocks than bits may differ: a close pair is then equal in
several whole blocks, whichever bits differ. Fingerprints are joined on every choice of so
many blocks, and the pairs found that way are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import inputs
from ratecraft.llm.near_duplicates import linked_groups
from ratecraft.session import Workspace

BITS = 64
WORDS = 4
SEED = 42
#: Fingerprints that differ in so many bits or fewer are linked.
DISTANCE = 4
#: Chance fingerprints that may share a key before keys get longer.
CHANCE = 8
#: Keys with more fingerprints are compared by the fingerprints half way between them.
CROWD = 1024
#: Runs of words whose votes are counted at a time.
VOTES = 1 << 16


def simhash(text: bytes | None, words: int = WORDS, seed: int = SEED) -> int:
    """The fingerprint of a UTF-8 text, as an unsigned number; 0 without words.

    A to Z count as lower case. A bit is set if more than half of all runs of ``words``
    words, repeats included, have it in their XXH64 hash. A shorter text is a single run.
    """
    found = (text or b"").lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(found) - words + 1)
    digest = xxhash.xxh64_digest
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, VOTES):
        begin, end = begins[i:min(i + VOTES, n)].tolist(), ends[i + len(found) - n:][:VOTES].tolist()
        hashes = b"".join([digest(line[a:b], seed) for a, b in zip(begin, end)])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """The fingerprint of each row of ``docs`` (doc_id, text): doc_id and fingerprint (64 bits in a bigint)."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t.as_buffer().to_pybytes() if t.is_valid else None, words)
                              for t in batch["text"].cast(pa.binary())], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        sign, "doc_id bigint, fingerprint bigint")


def block_masks(blocks: int, distance: int = DISTANCE) -> list[int]:
    """Every choice of ``blocks - distance`` of so many blocks of the 64 bits, as signed masks.

    Two fingerprints that differ in ``distance`` bits or fewer are equal under at least one.
    """
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    bits = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [m - (m >> 63 << 64) for m in map(sum, combinations(bits, blocks - distance))]


def blocks_for(n: int, distance: int = DISTANCE) -> int:
    """The fewest blocks with which ``n`` unrelated fingerprints share a key with CHANCE others at most."""
    blocks = distance + 1
    while n > CHANCE << BITS * (blocks - distance) // blocks:
        blocks += 1
    return blocks


def within(a: str, b: str, distance: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance


def half_way(marks: DataFrame, distance: int) -> DataFrame:
    """Links among ``marks`` (fingerprint) that connect all that differ in ``distance`` bits or fewer.

    Two fingerprints are that close exactly if some value differs in at most half as many
    bits from each, rounded up for one of them. So each goes to all values near it, and is
    linked to the smallest fingerprint there: the work grows with their number, even if all
    are variants of one text.
    """
    near, far = distance // 2, distance - distance // 2
    flips = [sum(1 << i for i in c) for k in range(far + 1) for c in combinations(range(BITS), k)]
    few = sum(1 for f in flips if f.bit_count() <= near)
    steps = F.array(*[F.lit(f - (f >> 63 << 64)) for f in flips])
    spots = marks.select("fingerprint", F.posexplode(steps).alias("step", "flip")).select(
        "fingerprint", (F.col("step") < few).alias("near"), F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("spot"))
    # Only values that are near one of them can be half way.
    first = spots.filter("near").groupBy("spot").agg(F.min("fingerprint").alias("b"))
    return spots.join(first, "spot").filter("fingerprint <> b").select(F.col("fingerprint").alias("a"), "b").distinct()


def close_pairs(marks: DataFrame, distance: int = DISTANCE, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) between distinct ``marks`` (fingerprint) that connect all that are close.

    Every two that differ in ``distance`` bits or fewer are linked, directly or, if they lie
    among more than ``crowd`` with the same blocks, by way of others as close.
    """
    scratch = Workspace(marks.sparkSession)
    masks = block_masks(blocks_for(marks.count(), distance), distance)
    keys = marks.select("fingerprint", F.posexplode(F.array(*[F.lit(m) for m in masks])).alias("choice", "mask")).select(
        "fingerprint", "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"))
    shared = keys.groupBy("choice", "key").agg(F.count("*").alias("n")).filter("n > 1")
    keys = scratch.write(keys.join(shared, ["choice", "key"]), "keys")
    a, b = (keys.filter(F.col("n") <= crowd).select("choice", "key", F.col("fingerprint").alias(x)) for x in "ab")
    met = a.join(b, ["choice", "key"]).filter((F.col("a") < F.col("b")) & within("a", "b", distance)).select("a", "b")
    crowded = keys.filter(F.col("n") > crowd).select("fingerprint").distinct()
    links = met if crowded.isEmpty() else met.union(half_way(crowded, distance))
    found = inputs.stored(links.distinct(), "close")
    scratch.release()
    return found


def fingerprint_groups(docs: DataFrame, distance: int = DISTANCE, words: int = WORDS) -> DataFrame:
    """Fingerprint and group of each row of ``docs`` (doc_id, text): doc_id, fingerprint, component_id.

    Rows are in one group if links between close fingerprints lead from one to the other;
    component_id is the smallest doc_id there. Null and empty texts have fingerprint 0 and
    are linked like any others. Every row stays, also repeated ones and those without
    doc_id; a group of only such rows has no component_id. Other columns are ignored.
    """
    signed = inputs.stored(fingerprints(docs, words), "fingerprints")
    marks = inputs.stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "marks")
    roots = linked_groups(close_pairs(marks.select("fingerprint"), distance)).toDF("fingerprint", "root")
    rooted = marks.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return signed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have nearly the same fingerprint?"""
    found = fingerprint_groups(inputs.read(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
