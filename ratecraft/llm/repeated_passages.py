"""Remove every passage of 200 bytes that also occurs anywhere else in the corpus.

Sorting all suffixes of a corpus would find these passages, but so does far less work. Of
every 200 bytes, the run of 100 bytes with the lowest hash is their anchor. Equal passages
have equal anchors, so only texts with an anchor that occurs twice are looked at again.

The passages that start one after the other around the same anchor form a stretch. If a
stretch occurs twice as a whole, so do all its passages. What is left are anchors in
differing stretches, where a copy begins, ends or was edited: there the hashes of single
passages are compared, and of equal stretches only one sends its own. The hashes are dealt
out by range, and each range answers with one bit per passage: seen elsewhere, or not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import inputs
from ratecraft.llm.near_duplicates import mixed
from ratecraft.session import Workspace, free_shuffles

PASSAGE = 200
ANCHOR = 100
#: Bytes of text in a block, and passages in a range; both bound what a task holds.
BLOCK_BYTES = 4 << 20
RANGE_PASSAGES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = np.random.default_rng(9).integers(1, 2**63, 256, np.uint64)


class Hashes:
    """64-bit hashes of any run of bytes of ``raw``."""

    def __init__(self, raw: np.ndarray):
        powers = np.full(len(raw) + 1, _BASE, np.uint64)
        back = np.full(len(raw) + 1, _INVERSE, np.uint64)
        powers[0] = back[0] = 1
        self.back = np.cumprod(back, dtype=np.uint64)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[raw] * np.cumprod(powers, dtype=np.uint64)[:-1])])

    def between(self, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each of ``begins`` up to its end; its length counts too."""
        return mixed((self.sums[ends] - self.sums[begins]) * self.back[begins] + (ends - begins).astype(np.uint64))

    def all(self, length: int) -> np.ndarray:
        """Hash of the ``length`` bytes that start at each place."""
        if len(self.sums) <= length:
            return np.zeros(0, np.uint64)
        return mixed((self.sums[length:] - self.sums[:-length]) * self.back[:-length] + np.uint64(length))


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of each ``width`` neighbours."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:len(values) - (width - size)], values[width - size:]) if width > size else values


def stretches(hashes: Hashes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The stretches of a text: anchor, hash, and the places where their first and after their last passage starts."""
    width = PASSAGE - ANCHOR + 1
    runs = hashes.all(ANCHOR)
    if len(runs) < width:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    lowest = sliding(runs, width, np.minimum)
    # The first of equally low runs is the anchor, so it is left behind once a passage has started there.
    new = (lowest[1:] != lowest[:-1]) | (runs[:len(lowest) - 1] == lowest[:-1])
    begins = np.concatenate([[0], np.flatnonzero(new) + 1])
    ends = np.append(begins[1:], len(lowest))
    return lowest[begins], hashes.between(begins, ends - 1 + PASSAGE), begins, ends


def to_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def repeated_stretches(docs: DataFrame, scratch: Workspace) -> DataFrame:
    """Per document with anchors that occur twice or more anywhere: doc_id, settled and open.

    ``settled`` has the hashes of stretches that occur twice, and ``open`` those whose passages
    must be compared one by one: stretches that occur once, and one copy of each other
    stretch with the same anchor.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                found = []
                for text in part["text"].to_pylist():
                    anchors, hashes, _, _ = stretches(Hashes(to_bytes(text)))
                    unique, first, counts = np.unique(hashes, return_index=True, return_counts=True)
                    found.append((anchors[first], unique, np.minimum(counts, 2)))
                ids = np.repeat(np.arange(part.num_rows), [len(f[0]) for f in found])
                anchors, hashes, counts = (np.concatenate(c) for c in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(ids)), pa.array(anchors.view(np.int64)), pa.array(hashes.view(np.int64)),
                     pa.array(counts.astype(np.int32))], ["doc_id", "anchor", "stretch", "n"])

    placed = scratch.write(docs.select("doc_id", "text").mapInArrow(
        find, "doc_id bigint, anchor bigint, stretch bigint, n int"), "stretches")
    twice = placed.groupBy("anchor").agg(F.sum("n").alias("all"), (F.min("stretch") < F.max("stretch")).alias("differ"))
    shared = scratch.write(placed.join(twice.filter("all > 1"), "anchor").select("doc_id", "stretch", "n", "differ"), "shared")
    copies = shared.groupBy("stretch").agg(F.sum("n").alias("copies"), F.min("doc_id").alias("first"))
    once, sender = F.col("copies") == 1, F.col("first") == F.col("doc_id")
    return shared.join(copies, "stretch").groupBy("doc_id").agg(
        F.collect_list(F.when(~once, F.col("stretch"))).alias("settled"),
        F.collect_list(F.when(F.col("differ") & (once | sender), F.col("stretch"))).alias("open"))


def places(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All places from each of ``begins`` up to its end."""
    sizes = ends - begins
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def block_passages(texts: list[bytes], settled: list[bytes], open_: list[bytes]) -> tuple[
        np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Of all texts of a block: hash, text and place of each passage to compare, and each text's settled places."""
    hashes, owners, starts, known = [], [], [], []
    for i, (text, whole, compared) in enumerate(zip(texts, settled, open_)):
        found = Hashes(np.frombuffer(text, np.uint8))
        _, names, begins, ends = stretches(found)
        own = np.isin(names, np.frombuffer(whole, np.uint64))
        known.append(places(begins[own], ends[own]))
        asked = np.isin(names, np.frombuffer(compared, np.uint64))
        at = places(begins[asked], ends[asked])
        hashes.append(found.between(at, at + PASSAGE))
        owners.append(np.full(len(at), i))
        starts.append(at)
    return np.concatenate(hashes), np.concatenate(owners), np.concatenate(starts), known


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut the repeated passages out of each row of ``docs`` (doc_id, text).

    Returns doc_id, n_bytes, begins and ends (the removed stretches, in bytes of the UTF-8
    text) and kept (the remaining bytes). All copies of a passage go, the first one too,
    and passages may overlap. Texts below 200 bytes and null texts (empty) lose nothing,
    nor do rows without a doc_id. doc_id must be unique. An empty table gives an empty
    result.
    """
    scratch = Workspace(docs.sparkSession)
    named = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    suspects = named.join(repeated_stretches(named, scratch), "doc_id")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, settled, open_, size = [], [], [], [], 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([ids[0]], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
                 pa.array([texts], pa.list_(pa.binary())), pa.array([settled], pa.list_(pa.binary())),
                 pa.array([open_], pa.list_(pa.binary())), pa.array([size], pa.int64())],
                ["block", "ids", "texts", "settled", "open", "size"])

        for batch in batches:
            for doc_id, text, whole, compared in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "settled", "open"))):
                ids.append(doc_id)
                texts.append(text.encode("utf-8", "replace"))
                settled.append(np.array(whole, np.int64).tobytes())
                open_.append(np.array(compared, np.int64).tobytes())
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    yield block()
                    ids, texts, settled, open_, size = [], [], [], [], 0
        if ids:
            yield block()

    blocks = inputs.stored(suspects.mapInArrow(
        gather, "block bigint, ids array<bigint>, texts array<binary>, settled array<binary>, open array<binary>, size bigint"),
        "blocks")
    scratch.release()
    free_shuffles(docs.sparkSession)
    ranges = 1 + (blocks.agg(F.sum("size")).first()[0] or 0) // RANGE_PASSAGES

    def range_cuts(sorted_hashes: np.ndarray) -> np.ndarray:
        return np.searchsorted(((sorted_hashes >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32),
                               np.arange(ranges + 1))

    def passages(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        return block_passages(row["texts"], row["settled"], row["open"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes, counts = np.unique(passages(row)[0], return_counts=True)
                cuts = range_cuts(hashes)
                rows = [(row["block"], r, hashes[a:b].tobytes(), np.packbits(counts[a:b] > 1).tobytes())
                        for r, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["block", "range", "hashes", "twice"])

    def answer(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(h, np.uint64) for h in table["hashes"].to_pylist()]
        found, counts = np.unique(np.concatenate(parts), return_counts=True)
        shared = found[counts > 1]
        bits = []
        for part, twice in zip(parts, table["twice"].to_pylist()):
            own = np.unpackbits(np.frombuffer(twice, np.uint8), count=len(part)).astype(bool)
            bits.append(np.packbits(own | np.isin(part, shared, assume_unique=True)).tobytes())
        return pa.table({"block": table["block"], "range": table["range"], "twice": pa.array(bits, pa.binary())})

    asked = blocks.select("block", "texts", "settled", "open").mapInArrow(
        ask, "block bigint, range bigint, hashes binary, twice binary")
    answers = (asked.groupBy("range").applyInArrow(answer, "block bigint, range bigint, twice binary")
               .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("range", "twice"))).alias("answers")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes, owners, starts, known = passages(row)
                unique, back = np.unique(hashes, return_inverse=True)
                sizes = np.diff(range_cuts(unique))
                bits = {a["range"]: a["twice"] for a in row["answers"] or []}
                twice = np.concatenate([np.zeros(0, bool), *[np.unpackbits(
                    np.frombuffer(bits[r], np.uint8), count=n).astype(bool) for r, n in enumerate(sizes) if n]])
                rows = []
                for i, (doc_id, text) in enumerate(zip(row["ids"], row["texts"])):
                    repeated = np.union1d(known[i], starts[(owners == i) & twice[back]])
                    depth = np.zeros(len(text) + 1, np.int64)
                    depth[repeated] += 1
                    depth[repeated + PASSAGE] -= 1
                    gone = np.cumsum(depth)[:-1] > 0
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
                    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                    rows.append((doc_id, edges[::2].tolist(), edges[1::2].tolist(), kept))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()))],
                    ["doc_id", "begins", "ends", "kept"])

    changed = blocks.join(answers, "block", "left").select("ids", "texts", "settled", "open", "answers").mapInArrow(
        cut, "doc_id bigint, begins array<bigint>, ends array<bigint>, kept binary")
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<bigint>")
    return docs.select("doc_id", "text").join(changed, "doc_id", "left").select(
        "doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), F.coalesce("begins", none).alias("begins"),
        F.coalesce("ends", none).alias("ends"), F.coalesce("kept", text.cast("binary")).alias("kept"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document also occurs elsewhere, and what is left without it?"""
    removed = F.aggregate(F.zip_with("begins", "ends", lambda a, b: b - a), F.lit(0).cast("bigint"), lambda n, x: n + x)
    return remove_repeats(inputs.read(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("begins").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
