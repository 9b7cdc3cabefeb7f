"""Pack tokenized documents into as few training sequences of fixed length as possible.

How well lengths fit together depends only on how many pieces there are of each length.
That histogram has at most as many rows as a sequence has tokens, whatever the size of
the corpus, so the driver plans on it; the documents themselves stay distributed and look
up their place in the plan.

The plan follows linear grouping. Large lengths are cut into groups of equal cardinality
and rounded up to the longest of their group, which leaves few sizes. A linear program
over the ways to fill a sequence with those sizes says how often to use each way. Real
lengths then take the places of the rounded ones, and small pieces go where they leave
the least room.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import inputs
from ratecraft.llm.mixing import running_totals

SEQUENCE_LENGTH = 2048
END_ID = 0
GROUPS = 12
#: Pieces up to this part of a sequence are small.
SMALL_PART = 4
#: Words whose ids a worker remembers.
REMEMBERED_WORDS = 1_000_000
#: Letters before this one have no accents of their own.
LATIN_END = "\u0250"
#: How byte-level vocabularies write each byte.
LETTERS = {byte: letter for letter, byte in inputs.byte_values().items()}

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


# -- tokens -------------------------------------------------------------------------------
class WordIds(dict):
    """Token ids of words as little-endian bytes, looked up once per distinct word.

    Of more than REMEMBERED_WORDS words, those not met again for long are forgotten.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.earlier: dict[str, bytes] = {}
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = re.compile("|".join(re.escape(t.content) for t in added) or r"(?!)", re.IGNORECASE)

    def __missing__(self, word: str) -> bytes:
        if word[-1:] in (".", ",") and word[:-1].lower().isalpha():
            # Letters and the mark after them are always separate tokens.
            return self[word[:-1]] + self[word[-1]]
        if len(self) >= REMEMBERED_WORDS // 2:
            self.earlier = dict(self)
            self.clear()
        ids = self.earlier.pop(word, None)
        if ids is None:
            ids = self.ids(word)
        self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if text.isalpha() and max(text) < LATIN_END and text == text.lower():
            # What the tokenizer does before it looks for tokens leaves such a word whole.
            found = [t.id for t in self.model.tokenize(text.encode().decode("latin-1").translate(LETTERS))]
        else:
            found = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(found)}I", *found)

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``: the tokenizer joins nothing across a space or a line break.

        A text that names one of the tokenizer's own tokens, which may hold spaces, is encoded whole.
        """
        if not text:
            return b""
        if self.added.search(text):
            return self.ids(text)
        words = (text.lower() if text.isascii() else text).replace("\n", " ").split(" ")
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def worker_words(tokenizer_json: str) -> WordIds:
    """One dictionary per worker, so that its words stay known from task to task."""
    return WordIds(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and cut what is longer than ``capacity``.

    Every document ends with id 0, so a null or empty text is one piece of length 1.
    Returns one row per piece: doc_id, piece (from 0), start (tokens before it), length,
    and the CRC-32 of its ids as little-endian unsigned 32-bit numbers.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = worker_words(tokenizer_json)
        for whole in batches:
            for begin in range(0, whole.num_rows, 500):
                batch = whole.slice(begin, 500)
                rows = []
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                    ids = words.encode(text) + END_ID.to_bytes(4, "little")
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at:at + 4 * capacity]
                        rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


# -- plan ---------------------------------------------------------------------------------
def best_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """How often to use which pattern so that all ``demand`` fits into the fewest sequences.

    Solves the linear program by column generation: a pattern joins when, at the current
    worth of each size, its content is worth more than a sequence.
    """
    k = len(sizes)
    basis = np.diag((capacity // sizes).astype(float))
    used = demand / np.diag(basis)
    for _ in range(40 * k):
        worth = np.linalg.solve(basis.T, np.ones(k))
        best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes.min()), capacity + 1):
            value = np.where(sizes <= room, best[room - np.minimum(sizes, room)] + worth, -1.0)
            i = int(value.argmax())
            best[room], last[room] = (value[i], i) if value[i] > best[room - 1] else (best[room - 1], -1)
        if best[capacity] <= 1 + 1e-7:
            break
        pattern, room = np.zeros(k), capacity
        while room > 0:
            if last[room] < 0:
                room -= 1
            else:
                pattern[last[room]] += 1
                room -= sizes[last[room]]
        step = np.linalg.solve(basis, pattern)
        ratio = np.where(step > 1e-9, used / np.maximum(step, 1e-9), np.inf)
        leave = int(ratio.argmin())
        used = np.maximum(used - ratio[leave] * step, 0)
        used[leave], basis[:, leave] = ratio[leave], pattern
    return [(basis[:, i].round().astype(int), used[i]) for i in range(k)]


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_LENGTH,
                   groups: int = GROUPS) -> list[tuple[int, list[int]]]:
    """Runs of equal sequences, as (how many, lengths in each), that hold all pieces.

    ``counts`` says how many pieces there are of each length from 1 to ``capacity``.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    done = [(left.pop(capacity), [capacity])] if capacity in left else []
    large = sorted((length for length in left if length > capacity // SMALL_PART), reverse=True)
    runs: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)  # by the room that is left

    if large:
        total, before, members = sum(left[x] for x in large), 0, defaultdict(list)
        for length in large:
            members[before * groups // total].append(length)
            before += left[length]
        group = list(members.values())
        patterns = best_patterns(np.array([g[0] for g in group]),
                                 np.array([float(sum(left[x] for x in g)) for g in group]), capacity)
        for pattern, used in patterns:
            slots = [g for g, n in enumerate(pattern) for _ in range(n)]
            times = int(used + 1e-6)
            while times > 0:
                # Real lengths take the slots, the longest of each group first, as long as
                # none runs out. They leave more room than the rounded ones, so the last
                # slot goes to the longest of all that still fits.
                lengths: list[int] = []
                for i, g in enumerate(slots):
                    room = capacity - sum(lengths)
                    among = group[g] if i < len(slots) - 1 else large
                    have = next((x for x in among if x <= room and left[x] > lengths.count(x)), None)
                    if have:
                        lengths.append(have)
                if not lengths:
                    break
                n = min(times, *(left[x] // lengths.count(x) for x in lengths))
                for x in lengths:
                    left[x] -= n
                times -= n
                runs[capacity - sum(lengths)].append((n, lengths))

    for length in sorted(left, reverse=True):
        n, room = left[length], length
        while n > 0:
            while room < capacity and not runs.get(room):
                room += 1
            if room >= capacity:
                each = min(capacity // length, n)
                runs[capacity - each * length].append((n // each, [length] * each))
                n, room = n % each, length
                continue
            times, lengths = runs[room].pop()
            put = min(times, n)
            if put < times:
                runs[room].append((times - put, lengths))
            runs[room - length].append((put, [*lengths, length]))
            n -= put
            room = length if room - length >= length else room
    return done + [run for room in sorted(runs) for run in runs[room]]


def plan_places(runs: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first, last, sequence of the first, offset).

    ``first`` and ``last`` number the pieces of that length from 1.
    """
    places, given, sequence = [], defaultdict(int), 0
    for times, lengths in runs:
        offset = 0
        for length in lengths:
            places.append((length, given[length] + 1, given[length] + times, sequence, offset))
            given[length] += times
            offset += length
        sequence += times
    return places


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, groups: int = GROUPS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces`` (see :func:`token_pieces`).

    Repeated rows are packed like any others. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    shorter, total = {}, 0
    for length in sorted(lengths):
        shorter[length], total = total, total + lengths[length]
    places = [(length, shorter[length] + first, shorter[length] + last, sequence, offset)
              for length, first, last, sequence, offset in plan_places(plan_sequences(lengths, capacity, groups))]
    table = spark.createDataFrame(places, "of bigint, first bigint, last bigint, sequence bigint, offset bigint")
    ordered = running_totals(pieces, [F.col(c) for c in ("length", "doc_id", "piece", "start", "ids_crc32")],
                             {"place": F.lit(1)})
    here = (F.col("length") == F.col("of")) & F.col("place").between(F.col("first"), F.col("last"))
    # The plan is bounded by the length of a sequence, not by the number of pieces.
    return ordered.join(F.broadcast(table), here).select(
        *pieces.columns, (F.col("sequence") + F.col("place") - F.col("first")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenize and pack ``docs``; one row per piece with its sequence and offset."""
    return pack_pieces(inputs.stored(token_pieces(docs, tokenizer_file, capacity), "pieces"), capacity)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which training sequence holds which tokens of which document."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(inputs.read(spark, data_dir, "documents"), tokenizer_file)
