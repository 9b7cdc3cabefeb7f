"""Group documents that are nearly the same, with weighted minwise signatures from darts.

A document is a weighted set: its runs of five words, each weighing as often as it occurs.
Darts are thrown at every run at random heights, the same darts wherever the run occurs. A
dart hits if it lands within the run's weight, and belongs to one coordinate of the
signature. Each coordinate keeps its lowest hit, and two documents agree in a coordinate
with a chance equal to their weighted Jaccard similarity. Only as many darts are thrown as
the signature needs, however large the document is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import inputs

WORDS = 5
SIMILARITY = 0.8
COORDINATES = 256
#: Documents that agree in all coordinates of a band are compared.
BAND = 6
BANDS = 25
#: About so many documents on each side are compared at a time.
BLOCK = 1024

_MIX = [np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15)]
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE = np.random.default_rng(5).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that near inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit number for each word of ``text``, in order, upper and lower case alike."""
    raw = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    letter = np.concatenate([[False], ~_SPACE[raw], [False]])
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    begin, end = edges[::2], edges[1::2]
    if len(begin) == 0:
        return np.zeros(0, np.uint64)
    # Each byte counts by its distance from the start of its word.
    starts = np.zeros(len(raw), np.int64)
    starts[begin] = begin
    place = np.arange(len(raw)) - np.maximum.accumulate(starts)
    values = mixed(_BYTE[raw] + place.astype(np.uint64) * _MIX[2])
    values[_SPACE[raw]] = 0
    return np.add.reduceat(values, begin)


def word_runs(text: str | None, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs of ``words`` words, as hashes, and how often each occurs.

    A shorter text is a single run; a null text or one without words has none.
    """
    hashes = word_hashes(text or "")
    if len(hashes) == 0:
        return hashes, np.zeros(0)
    n = min(words, len(hashes))
    runs = np.full(len(hashes) - n + 1, n, np.uint64)
    for i in range(n):
        runs = mixed(runs + hashes[i:len(hashes) - n + 1 + i])
    found, counts = np.unique(runs, return_counts=True)
    return found, counts.astype(float)


def dart_signature(elements: np.ndarray, weights: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """The lowest dart of each of ``size`` coordinates of a weighted set, as 64-bit numbers.

    Darts fall evenly over every element's strip of width 1 for each started unit of
    weight, from the bottom up. The strips are searched up to the height below which the
    whole set should catch enough darts, and twice as high while a coordinate is empty.
    """
    strips = np.ceil(weights).astype(np.int64)
    owner = np.repeat(np.arange(len(elements)), strips)
    strip = np.arange(len(owner)) - np.repeat(np.cumsum(strips) - strips, strips)
    seeds = mixed(elements[owner] + strip.astype(np.uint64) * _MIX[2])
    width = np.minimum(weights[owner] - strip, 1.0)
    top = size * (np.log(size) + 2) / weights.sum()
    while True:
        darts, heights = [], []
        alive, height, room, thrown = seeds, np.zeros(len(seeds)), width, 0
        each = int(np.ceil(top))
        while len(alive):
            throws = np.arange(thrown + 1, thrown + each + 1, dtype=np.uint64) * _MIX[0]
            dart = mixed(alive[:, None] + throws)
            up = height[:, None] - np.log(((dart >> np.uint64(11)).astype(float) + 0.5) / 2**53).cumsum(axis=1)
            hit = up < top
            if room.min() < 1:
                hit &= (mixed(dart) >> np.uint64(40)).astype(float) / 2**24 < room[:, None]
            darts.append(dart[hit])
            heights.append(up[hit])
            low = up[:, -1] < top
            alive, height, room, thrown = alive[low], up[low, -1], room[low], thrown + each
        dart, height = np.concatenate(darts), np.concatenate(heights)
        coordinate = (mixed(dart ^ _MIX[1]) % np.uint64(size)).astype(np.int64)
        if len(np.unique(coordinate)) == size:
            order = np.argsort(-height, kind="stable")
            signature = np.zeros(size, np.uint64)
            signature[coordinate[order]] = dart[order]
            return signature
        top *= 2


def signatures(docs: DataFrame) -> DataFrame:
    """For each document with words: doc_id, a key of its content, band keys, and one byte per coordinate."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                runs, counts = word_runs(text)
                if len(runs) == 0 or doc_id is None:
                    continue
                content = int(mixed(runs + counts.astype(np.uint64) * _MIX[2]).sum().view(np.int64))
                signature = dart_signature(runs, counts)
                bands = np.arange(BANDS, dtype=np.uint64)
                for i in range(BAND):
                    bands = mixed(bands + signature[i:BAND * BANDS:BAND])
                rows.append((doc_id, content, bands.view(np.int64).tolist(), signature.astype(np.uint8).tobytes()))
            columns = list(zip(*rows)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()))],
                ["doc_id", "content", "bands", "bytes"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id bigint, content bigint, bands array<bigint>, bytes binary")


def agreement(similarity: float) -> float:
    """The share of equal signature bytes at ``similarity``; one byte in 256 is equal by chance."""
    return similarity + (1 - similarity) / 256


def similar(pairs: DataFrame, similarity: float) -> DataFrame:
    """The rows of ``pairs`` (a, b, ours, theirs) whose signatures agree often enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ours, theirs = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, COORDINATES)
                            for c in ("ours", "theirs"))
            yield batch.select(["a", "b"]).filter(pa.array((ours == theirs).mean(axis=1) >= agreement(similarity)))

    return pairs.select("a", "b", "ours", "theirs").mapInArrow(compare, "a bigint, b bigint")


def links_across(members: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between groups that share a bucket, from all pairs of their members there.

    ``members`` has key (the bucket), doc_id, root (its group so far), led (whether that is
    the group of the bucket's first document) and bytes. Members of a bucket are dealt into
    blocks and every two blocks meet in a cell of their own, so a large bucket is spread
    over all tasks. Blocks of the first document's group do not meet each other.
    """
    sizes = members.groupBy("key").agg(
        *[F.ceil(F.count_if(c) / BLOCK).alias(name) for name, c in (("others", ~F.col("led")), ("firsts", F.col("led")))])
    spot = F.xxhash64("doc_id")
    block = F.when(F.col("led"), F.col("others") + F.pmod(spot, "firsts")).otherwise(F.pmod(spot, "others"))
    last = F.col("others") - 1 + F.when(F.col("led"), 0).otherwise(F.col("firsts"))
    cells = (members.join(sizes.filter("others > 0"), "key").withColumn("block", block)
             .withColumn("met", F.explode(F.sequence(F.lit(0), last)))
             .select(F.xxhash64("key", F.least("block", "met"), F.greatest("block", "met")).alias("cell"),
                     (F.col("block") <= F.col("met")).alias("low"), (F.col("block") >= F.col("met")).alias("high"),
                     "root", "bytes"))

    def linked(cell: pa.Table) -> Iterator[np.ndarray]:
        root, low, high = (cell[c].to_numpy() for c in ("root", "low", "high"))
        marks = np.frombuffer(b"".join(cell["bytes"].to_pylist()), np.uint8).reshape(-1, COORDINATES)
        others, theirs = root[high], marks[high]
        for group, ours in zip(root[low], marks[low]):
            alike = (theirs == ours).sum(axis=1, dtype=np.uint16) >= agreement(similarity) * COORDINATES
            found = np.unique(others[alike & (others != group)])
            yield np.stack([np.full(len(found), group), found])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come cell by cell; the last cell of a batch may go on in the next one.
        def cells_of() -> Iterator[pa.Table]:
            rest = None
            for batch in batches:
                table = pa.Table.from_batches([batch])
                table = table if rest is None else pa.concat_tables([rest, table])
                cell = table["cell"].to_numpy()
                edges = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1)]
                yield from (table.slice(a, b - a) for a, b in zip(edges, edges[1:]))
                rest = table.slice(edges[-1])
            if rest is not None:
                yield rest

        for cell in cells_of():
            a, b = np.unique(np.concatenate([*linked(cell), np.zeros((2, 0), np.int64)], axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a bigint, b bigint")


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest id that each id of ``links`` (a, b) is connected to: id, root.

    Every id repeatedly points its neighbours to the smallest one it knows, first the
    larger neighbours, then the smaller ones, until nothing changes. The links stay
    distributed, and there are never more of them than at the start.
    """
    def pointed(edges: DataFrame, larger_only: bool) -> DataFrame:
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        joined = edges.join(low.select("a", F.least("a", "low").alias("low")), "a")
        if larger_only:
            return joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        return (joined.select(F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")),
                                                F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
                .select("x.*").filter("a <> b").distinct())

    edges, before = inputs.stored(links.select("a", "b").filter("a <> b").distinct(), "links"), None
    while True:
        now = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = inputs.stored(pointed(pointed(both, True), False), "links")


def duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The group of each row of ``docs`` (doc_id, text): doc_id and group_id.

    Two documents are linked if they share a band and their signatures put their similarity
    at ``similarity`` or more; a group is what links connect, named by its smallest doc_id.
    Copies are counted as one document until the end. In each band the members are first
    compared to the smallest doc_id, which settles buckets of variants of one text. Where
    several groups are left in a bucket, all pairs of members from different ones follow.

    A document without words, or without an id, is a group of its own (null without an
    id). An empty table gives an empty result.
    """
    signed = inputs.stored(signatures(docs), "signatures")
    firsts = signed.groupBy("content").agg(F.min("doc_id").alias("first"))
    copies = inputs.stored(signed.select("doc_id", "content").join(firsts, "content")
                           .filter("doc_id > first").select("doc_id", "first"), "copies")
    single = inputs.stored(signed.join(copies, "doc_id", "left_anti").select("doc_id", "bands", "bytes"), "single")

    keys = single.select("doc_id", F.explode("bands").alias("key"))
    leaders = keys.groupBy("key").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).filter("n > 1")
    members = inputs.stored(keys.join(leaders, "key"), "members")
    ours = single.select(F.col("doc_id").alias("a"), F.col("bytes").alias("ours"))
    theirs = single.select(F.col("doc_id").alias("b"), F.col("bytes").alias("theirs"))
    pairs = members.filter("doc_id > leader").select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct()
    links = inputs.stored(similar(pairs.join(ours, "a").join(theirs, "b"), similarity), "led")

    roots = linked_groups(links)
    more = members.filter("n > 2").join(roots.toDF("doc_id", "root"), "doc_id", "left").join(
        roots.toDF("leader", "leader_root"), "leader", "left").select(
        "key", "doc_id", F.coalesce("root", "doc_id").alias("root"), F.coalesce("leader_root", "leader").alias("first"))
    more = inputs.stored(more.withColumn("led", F.col("root") == F.col("first")).drop("first"), "grouped")
    open_buckets = more.filter("NOT led").select("key").distinct()
    across = links_across(inputs.stored(more.join(open_buckets, "key", "left_semi").join(
        single.select("doc_id", "bytes"), "doc_id"), "open"), similarity)
    groups = linked_groups(links.unionByName(across).unionByName(copies.toDF("a", "b")))
    return docs.select("doc_id").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", F.coalesce("root", "doc_id").alias("group_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies or near copies of each other?"""
    return duplicate_groups(inputs.read(spark, data_dir, "documents"))
