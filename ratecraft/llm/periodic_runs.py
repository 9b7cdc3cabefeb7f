"""Find stretches of text that repeat with a fixed period, by recompression.

The words of a batch of texts are compressed round by round: blocks of one repeated symbol
become single symbols, then pairs of neighbours do. Equal stretches are compressed alike
but for their ends, so two places can be followed through the rounds to see how far they
agree, in steps that double in length. A run of period q, four or more times as long, holds
two places q apart on every grid of 3q words. Comparing only such places, forwards and
backwards, gives the exact ends of every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least so many words, and so many times its period.
WORDS = 6
PERIODS = 4
#: About so many words are compressed together, and so many places compared.
BATCH = 1 << 18

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


@dataclass
class Round:
    """Symbols of one round, and how the next one puts them together.

    ``parent`` is the next round's symbol that holds each one; ``begin`` and ``end`` are the
    first and the last symbol that each of those holds. ``blocks``: they hold repeats of one.
    """
    symbols: np.ndarray
    parent: np.ndarray | None = None
    begin: np.ndarray | None = None
    end: np.ndarray | None = None
    blocks: bool = False


def compressed(symbols: np.ndarray) -> list[Round]:
    """All rounds of ``symbols``, until no two of them that are not negative are neighbours.

    Negative symbols stand between texts; each is unique and stays as it is.
    """
    rounds, number = [Round(symbols)], 0
    while True:
        now = rounds[-1].symbols
        text = now >= 0
        if not (text[1:] & text[:-1]).any():
            return rounds
        equal = now[1:] == now[:-1]
        if equal.any():
            joined, blocks = equal, True
        else:
            # Halves of the alphabet, dealt anew in each round; a left symbol takes in the right one after it.
            number += 1
            left = ((now * 0x9E3779B1 + number * 0x85EBCA77) * 0xC2B2AE3D >> 29 & 1).astype(bool)
            joined, blocks = left[:-1] & ~left[1:] & text[1:] & text[:-1], False
        begin = np.flatnonzero(np.concatenate([[True], ~joined]))
        end = np.concatenate([begin[1:], [len(now)]]) - 1
        other = end - begin if blocks else np.where(end > begin, now[end] + 1, 0)
        names = pd.factorize(now[begin] * (int(other.max()) + 1) + other)[0]
        rounds[-1].parent = np.repeat(np.arange(len(begin)), end - begin + 1)
        rounds[-1].begin, rounds[-1].end, rounds[-1].blocks = begin, end, blocks
        rounds.append(Round(np.where(text[begin], names, now[begin])))


def agreement(rounds: list[Round], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many symbols are equal from places ``a`` and ``b`` on, forwards (``step`` 1) or backwards (-1).

    ``a`` and ``b`` are different places of one text, or just outside it.
    """
    a0, a, b = a, a.copy(), b.copy()

    def passed(level: Round, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Equal symbols from x and y on that lie within what holds them."""
        if not level.blocks:
            return np.full(len(x), step)
        far = level.end if step > 0 else level.begin
        return step * np.minimum(abs(far[level.parent[x]] - x), abs(far[level.parent[y]] - y)) + step

    top = np.full(len(a), len(rounds) - 1)
    on = np.arange(len(a))
    for k, level in enumerate(rounds[:-1]):
        edge = level.begin if step > 0 else level.end
        x, y = a[on], b[on]
        same = level.symbols[x] == level.symbols[y]
        inside = same & ((edge[level.parent[x]] != x) | (edge[level.parent[y]] != y))
        move = passed(level, x[inside], y[inside])
        x[inside] += move
        y[inside] += move
        same[inside] = level.symbols[x[inside]] == level.symbols[y[inside]]
        a[on], b[on] = np.where(same, level.parent[x], x), np.where(same, level.parent[y], y)
        top[on[~same]] = k
        on = on[same]
        if not len(on):
            break
    for k in range(int(top.max(initial=0)) - 1, -1, -1):
        level, on = rounds[k], np.flatnonzero(top > k)
        edge = level.begin if step > 0 else level.end
        x, y = edge[a[on]], edge[b[on]]
        same = level.symbols[x] == level.symbols[y]
        move = passed(level, x[same], y[same])
        x[same] += move
        y[same] += move
        a[on], b[on] = x, y
    return abs(a - a0)


def grid(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places to compare in texts of ``sizes`` words, some at a time: text, place and period."""
    most = sizes // PERIODS
    text = np.repeat(np.arange(len(sizes)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    gap = (PERIODS - 1) * period
    places = (sizes[text] - 1 - period) // gap + 1
    before = np.cumsum(places) - places
    cuts = np.searchsorted(before, np.arange(0, int(places.sum()) + BATCH, BATCH))
    for low, high in zip(cuts, cuts[1:]):
        n = places[low:high]
        at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(text[low:high], n), at * np.repeat(gap[low:high], n), np.repeat(period[low:high], n)


def runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs in texts of ``sizes`` words, whose numbers lie in ``words``: rows of text, start, length, period.

    Rows come in order of text, start and period. ``start`` counts from the text's first word.
    """
    first = np.cumsum(sizes + 1) - sizes
    symbols = np.full(len(words) + len(sizes) + 1, -1)
    symbols[np.arange(len(words)) + np.repeat(np.arange(len(sizes)), sizes) + 1] = words
    symbols[symbols < 0] = -1 - np.arange(len(sizes) + 1)
    rounds = compressed(symbols)
    found = [np.zeros((0, 4), np.int64)]
    for text, place, period in grid(sizes):
        a = first[text] + place
        hit = np.flatnonzero(symbols[a] == symbols[a + period])
        text, place, period, a = text[hit], place[hit], period[hit], a[hit]
        back = agreement(rounds, a - 1, a - 1 + period, -1)
        length = back + period + agreement(rounds, a, a + period, 1)
        long = length >= np.maximum(WORDS, PERIODS * period)
        found.append(np.stack([text, place - back, length, period], axis=1)[long])
    every = np.unique(np.concatenate(found), axis=0)
    # Multiples of a period have the same ends; the smallest comes first.
    new = np.ones(len(every), bool)
    new[1:] = (every[1:, :3] != every[:-1, :3]).any(axis=1)
    every = every[new]
    return every[np.lexsort((every[:, 3], every[:, 1], every[:, 0]))]


def split_words(texts: pa.Array) -> pa.ListArray:
    """The words between ASCII white space of each text; a null text has none."""
    parts = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    word = parts.flatten()
    full = pc.not_equal(pc.binary_length(word), 0)
    count = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False))])
    offsets = parts.offsets.to_numpy() - parts.offsets[0].as_py()
    return pa.ListArray.from_arrays(pa.array(count[offsets], pa.int32()), word.filter(full))


def collapsed(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """For each text: its number of words, its runs, and its words without the repeats in runs."""
    lists = split_words(texts)
    offsets, word = lists.offsets.to_numpy().astype(np.int64), lists.values
    sizes = np.diff(offsets)
    found = runs(word.dictionary_encode().indices.to_numpy().astype(np.int64), sizes)
    text, start, length, period = found.T
    inside = np.zeros(len(word) + 1, np.int64)
    np.add.at(inside, offsets[text] + start + period, 1)
    np.add.at(inside, offsets[text] + start + length, -1)
    kept = np.cumsum(inside)[:-1] == 0
    left = np.concatenate([[0], np.cumsum(kept)])[offsets]
    rest = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), word.filter(pa.array(kept))),
                          pa.scalar(" ", word.type))
    ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(sizes)))])
    rows = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], fields=list(RUN))
    return pa.array(sizes), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows), rest.cast(pa.string())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of each row of ``docs`` (doc_id, text), and the text without their repeats.

    Columns: doc_id, n_words, runs (start, length and period in words, in order of start and
    period) and collapsed (what is left when each run keeps only its first period, joined by
    spaces). A run has the same words at a distance of its smallest period, goes on as far
    as that holds, and has at least WORDS words and PERIODS periods.

    Each row gives one row, whatever else it holds: null and empty texts have no words and
    no runs. A text is never divided, so a task needs about 200 bytes for each word of the
    longest one.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(size // (6 * BATCH), prepend=-1))
            for low, high in zip(cuts, [*cuts[1:], batch.num_rows]):
                part = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays([part["doc_id"], *collapsed(part["text"])],
                                                 ["doc_id", "n_words", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        collapse, "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
                  "collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): n_runs, the longest run, and digests of all runs and of the rest.

    ``exponent_milli`` is how often the longest run repeats its period, in thousandths.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))), "")
    return collapse_runs(docs).withColumn("top", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("top.start")).alias("start"), "top.length",
        (-F.col("top.period")).alias("period"), F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
