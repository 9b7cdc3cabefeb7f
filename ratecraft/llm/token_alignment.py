"""Align the tokens that two tokenizers make of the same text.

Tokens are byte ranges of one text. For each token's start, a merge finds the token of the
other tokenizer that covers it; together, both directions give every two tokens that
overlap. Where tokens of both end at the same byte, the text falls into groups of tokens
that say the same. How often two token ids overlap in the whole corpus then tells which
pairs go together best.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import inputs
from ratecraft.session import Workspace

#: Neither tokenizer joins what a single space divides, so words are encoded once and remembered.
SPACE = re.compile(r"(?<=\S) (?=\S)")
#: About so many bytes of text are aligned at a time, and so many words remembered.
SLICE = 1 << 20
WORDS = 1 << 19

ALIGNED = ("slice bigint, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
           "links binary, pairs array<struct<a: int, b: int, n: bigint>>")


class WordTokens:
    """Ids and byte lengths of the tokens of words, by a byte-level (A) and a piece (B) tokenizer.

    A word is what follows a space, which belongs to it. ``ids``, ``sizes`` and ``first`` hold
    both sides: the tokens of word w lie from first[side][w] to first[side][w + 1]. ``same``
    tells whether both sides' tokens spell the word.
    """

    def __init__(self, byte_model: str, piece_model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.bytes = Tokenizer.from_str(byte_model)
        self.bytes.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        letters, size = inputs.byte_values(), self.pieces.get_piece_size()
        names = [self.pieces.id_to_piece(i) for i in range(size)]
        self.spelt = (
            [bytes(letters.get(c, 63) for c in self.bytes.id_to_token(i) or "") for i in range(self.bytes.get_vocab_size())],
            [bytes([int(n[3:5], 16)]) if self.pieces.is_byte(i) else n.replace("▁", " ").encode()
             for i, n in enumerate(names)])
        self.lengths = [np.array([len(t) for t in side]) for side in self.spelt]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = [np.zeros(0, np.int64)] * 2
        self.first = [np.zeros(1, np.int64)] * 2
        self.same = np.zeros(0, bool)

    def codes(self, texts: list[list[str]]) -> np.ndarray:
        """The number of every word of ``texts``, in order; new ones are encoded first."""
        if len(self.known) > WORDS:
            self.forget()
        known, before = self.known, len(self.known)
        codes = np.array([known.setdefault(w, len(known)) for words in texts for w in words], np.int64)
        new = list(known)[before:]
        if new:
            sides = ([e.ids for e in self.bytes.encode_batch_fast([" " + w for w in new], add_special_tokens=False)],
                     self.pieces.encode(new, num_threads=1))
            same = np.ones(len(new), bool)
            for k, (side, spelt) in enumerate(zip(sides, self.spelt)):
                same &= [b"".join([spelt[i] for i in ids]) == b" " + w.encode() for ids, w in zip(side, new)]
                ends = np.cumsum([len(ids) for ids in side]) + self.first[k][-1]
                self.first[k] = np.concatenate([self.first[k], ends])
                self.ids[k] = np.concatenate([self.ids[k], np.array([i for ids in side for i in ids], np.int64)])
            self.same = np.concatenate([self.same, same])
        return codes

    def tokens(self, codes: np.ndarray, side: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all tokens of the words ``codes``, and how many each word has."""
        begin = self.first[side][codes]
        n = self.first[side][codes + 1] - begin
        return self.ids[side][np.arange(n.sum()) + np.repeat(begin - np.cumsum(n) + n, n)], n


@lru_cache(maxsize=1)
def worker_words(byte_model: str, piece_model: bytes) -> WordTokens:
    """One per worker, so that its words stay known from task to task."""
    return WordTokens(byte_model, piece_model)


def covering(starts: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
    """For each token of ``starts`` (doc, start), the row of ``others`` that covers its first byte."""
    others = others.assign(row=np.arange(len(others)))
    return pd.merge_asof(starts, others, on="start", by="doc")["row"].to_numpy()


def group_texts(ids: list[np.ndarray], last: list[np.ndarray], docs: list[np.ndarray], n_docs: int) -> pa.Array:
    """For each document, its groups as ``a1,a2|b1;a3|b2``: ids of both sides, a group at a time.

    ``last`` marks the last token of a group on each side, and ``docs`` has each token's document.
    """
    group = [np.cumsum(x) - x for x in last]
    n = [np.bincount(g, minlength=int(last[0].sum())) for g in group]
    place = [np.arange(len(ids[0])) + (np.cumsum(n[1]) - n[1])[group[0]], np.arange(len(ids[1])) + np.cumsum(n[0])[group[1]]]
    total = len(ids[0]) + len(ids[1])
    spelt, doc = np.zeros(total, np.int64), np.zeros(total, np.int64)
    kinds = 1 + max((int(x.max(initial=0)) for x in ids))
    # An id is followed by a comma within its side, a bar or semicolon after the side, and nothing at the end.
    final = np.append(docs[1][1:] != docs[1][:-1], True)[:len(docs[1])]
    spelt[place[0]] = ids[0] + kinds * last[0]
    spelt[place[1]] = ids[1] + kinds * np.where(final, 3, 2 * last[1])
    doc[place[0]], doc[place[1]] = docs
    words = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(kinds)])
    parts = words.take(pa.array(spelt))
    ends = np.frombuffer(parts.buffers()[1], np.int32)[:total + 1]
    cuts = np.ascontiguousarray(ends[np.searchsorted(doc, np.arange(n_docs + 1))], np.int32)
    return pa.StringArray.from_buffers(n_docs, pa.py_buffer(cuts), parts.buffers()[2])


def align(words: WordTokens, doc_ids: list[int | None], texts: list[str | None], number: int) -> pa.RecordBatch:
    """Rows of ALIGNED for some texts; the first has the ``pairs`` that all ``links`` count from."""
    split = [SPACE.split(t) if t else [] for t in texts]
    codes, n_docs = words.codes(split), len(texts)
    doc = np.repeat(np.arange(n_docs), [len(s) for s in split])
    # A text that one side cannot spell has no tokens.
    fine = np.bincount(doc, ~words.same[codes], n_docs)[doc] == 0
    codes, doc = codes[fine], doc[fine]

    ids, docs, frames, ends = [], [], [], []
    for side in (0, 1):
        tokens, n = words.tokens(codes, side)
        end = np.cumsum(words.lengths[side][tokens])
        ids.append(tokens)
        docs.append(np.repeat(doc, n))
        ends.append(end)
        frames.append(pd.DataFrame({"doc": docs[side], "start": end - words.lengths[side][tokens]}))
    ours, theirs = np.arange(len(ids[0])), np.arange(len(ids[1]))
    over_a, over_b = covering(frames[0], frames[1]), covering(frames[1], frames[0])
    # Tokens that start together are found from both sides.
    later = frames[1]["start"].to_numpy() != frames[0]["start"].to_numpy()[over_b]
    a, b = np.concatenate([ours, over_b[later]]), np.concatenate([over_a, theirs[later]])
    order = np.argsort(docs[0][a], kind="stable")
    a, b = a[order], b[order]

    size = int(ends[0][-1]) + 1 if len(ends[0]) else 1
    both = np.zeros((2, size), bool)
    both[0, ends[0]] = both[1, ends[1]] = True
    last = [both.all(axis=0)[end] for end in ends]

    link, pairs = pd.factorize(ids[0][a] * len(words.spelt[1]) + ids[1][b])
    counts = np.bincount(link, minlength=len(pairs))
    rows = pa.StructArray.from_arrays(
        [pa.array(c, t) for c, t in zip((*np.divmod(pairs, len(words.spelt[1])), counts), (pa.int32(), pa.int32(), pa.int64()))],
        ["a", "b", "n"])
    starts = np.searchsorted(docs[0][a], np.arange(n_docs + 1))
    width = 2 if len(pairs) <= 1 << 16 else 4
    per_doc = [np.bincount(x, minlength=n_docs) for x in (*docs, docs[0][last[0]])]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(n_docs, number)), pa.array(doc_ids, pa.int64()), *map(pa.array, per_doc), pa.array(np.diff(starts)),
         group_texts(ids, last, docs, n_docs),
         pa.BinaryArray.from_buffers(pa.binary(), n_docs, [None, pa.py_buffer((starts * width).astype(np.int32)),
                                                           pa.py_buffer(link.astype(f"<u{width}"))]),
         pa.ListArray.from_arrays(pa.array([0, *[len(pairs)] * n_docs], pa.int32()), rows)],
        ["slice", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links", "pairs"])


def aligned_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How the tokens of each row of ``docs`` (doc_id, text) line up.

    ``byte_file`` is a byte-level tokenizer in JSON (A), which reads the text after a space;
    ``piece_file`` is a sentence-piece model (B), which puts that space there itself. n_a and
    n_b count tokens, n_groups the groups between common ends, and n_links the overlapping
    pairs. ``groups`` has all ids, as ``a1,a2|b1;a3|b2,b3``. ``links`` names the pair of ids
    of each link by its place in ``pairs``, which the first row of each ``slice`` holds for
    all, with the number of links there; places are little-endian numbers of 2 bytes, or 4
    in a slice with too many pairs for that.

    Each row gives one row. A null or empty text has no tokens, nor has one that a tokenizer
    cannot give back byte by byte. Strings of special tokens are plain text. A text is never
    divided, so a task needs about 100 bytes for each byte of the longest one.
    """
    with open(byte_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        models = f.read(), g.read()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, number = worker_words(*models), TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in batch["text"]])
            cuts = np.flatnonzero(np.diff(sizes // SLICE, prepend=-1))
            for low, high in zip(cuts, [*cuts[1:], batch.num_rows]):
                part = batch.slice(low, high - low)
                yield align(words, part["doc_id"].to_pylist(), part["text"].to_pylist(), number)
                number += 1

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(aligned, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For each pair of ids that overlap anywhere: a, b, count (links), and best (no a has more links with b)."""
    counts = aligned.select(F.explode("pairs").alias("p")).groupBy("p.a", "p.b").agg(F.sum("p.n").alias("count"))
    # One row for each id of the vocabulary, however large the corpus.
    most = F.broadcast(counts.groupBy("b").agg(F.max("count").alias("most")))
    return counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def link_strengths(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """For each row of ``aligned``: its columns but links and pairs, n_best (best links) and count_sum.

    The links of a slice are looked up together, so a pair that is in every text is fetched
    once for a slice.
    """
    asked = aligned.select(F.col("slice").alias("asked_by"), F.posexplode("pairs").alias("place", "p"))
    told = asked.select("asked_by", "place", "p.a", "p.b").join(counts, ["a", "b"]).select("asked_by", "place", "count", "best")
    kept = [c for c in aligned.columns if c not in ("slice", "links", "pairs")]
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in aligned.select(*kept).schema)

    def strengths(rows: pa.Table, pairs: pa.Table) -> pa.Table:
        place = pairs["place"].to_numpy()
        values = np.zeros((2, len(place)), np.int64)
        values[:, place] = pairs["best"].to_numpy(), pairs["count"].to_numpy()
        offsets = np.concatenate([[0], np.cumsum(rows["n_links"].to_numpy())])
        links = b"".join(rows["links"].to_pylist())
        links = np.frombuffer(links, f"<u{len(links) // max(1, offsets[-1]) or 2}")
        sums = np.zeros((2, len(links) + 1), np.int64)
        np.cumsum(values[:, links], axis=1, out=sums[:, 1:])
        best, count = sums[:, offsets[1:]] - sums[:, offsets[:-1]]
        return rows.select(kept).append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(count))

    return aligned.select("slice", "links", *kept).groupBy("slice").cogroup(told.groupBy("asked_by")).applyInArrow(
        strengths, f"{types}, n_best bigint, count_sum bigint")


def alignment_digests(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Counts of tokens, groups and links for each row of ``docs``, how common its links are, and a digest of its groups."""
    scratch = Workspace(docs.sparkSession)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = scratch.write(aligned_tokens(docs, byte_file, piece_file).withColumn("groups", digest)
                            .withColumnRenamed("groups", "groups_sha256"), "aligned")
    found = inputs.stored(link_strengths(aligned, pair_counts(aligned)), "alignment")
    scratch.release()
    return found


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How do two tokenizers divide each document, and do their tokens pair as they mostly do?"""
    folder = os.environ["TOKENIZER_DIR"]
    found = alignment_digests(inputs.read(spark, data_dir, "documents"),
                              os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
