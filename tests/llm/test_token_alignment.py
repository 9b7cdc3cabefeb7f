"""Aligned tokens against both tokenizers on whole texts and a comparison of every two tokens.

All texts are made up.
"""

import hashlib
import os
import random
from collections import Counter

import pytest

from ratecraft.llm import inputs, token_alignment

SCHEMA = "doc_id bigint, text string, a string, pairs int"


def made_texts():
    rng = random.Random(6)
    parts = ["the", "Überraschung", "naïve", "<|endoftext|>", "</s>", "don't", "12345", "x" * 30, "日本語", "🙂", "...", "a\x1cb",
             "é", "﻿", "ﬁ", "\x00", " ", "İ."]
    gaps = [" ", " ", " ", " ", "  ", "\n", " \n", "\t", ""]
    texts = ["".join(rng.choice(parts) + rng.choice(gaps) for _ in range(rng.randint(1, 40))) for _ in range(80)]
    return [None, "", " ", "\n", "▁", "a▁b is lost", " leading", "trailing  ", *texts, "the " * 3000]


def plain_alignment(texts, files):
    """Per text: n_a, n_b, n_groups, links as pairs of ids, and the groups as text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    a_side, b_side = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a_side.encode_special_tokens = True
    letters = {v: k for k, v in inputs.byte_values().items()}
    assert len(letters) == 256
    out = []
    for text in texts:
        whole = f" {text}".encode()
        a = [(i, len(a_side.id_to_token(i))) for i in a_side.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, 1 if b_side.is_byte(i) else len(b_side.id_to_piece(i).replace("▁", " ").encode()))
             for i in (b_side.encode(text) if text else [])]
        spelt = b"".join(bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i)
                         else b_side.id_to_piece(i).replace("▁", " ").encode() for i, _ in b)
        if not text or spelt != whole:
            out.append((0, 0, 0, [], ""))
            continue
        spans = []
        for side in (a, b):
            at = 0
            spans.append([(i, at, at := at + n) for i, n in side])
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e] if len(a) < 500 else [
            (i, j) for (i, _), (j, _) in zip(a, b)]
        ends = sorted({e for _, _, e in spans[0]} & {e for _, _, e in spans[1]})
        groups = ";".join("|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in spans)
                          for low, high in zip([0, *ends], ends))
        out.append((len(a), len(b), len(ends), links, groups))
    return out


@pytest.mark.parametrize("size", [64, 1 << 22])
def test_alignment_equals_a_comparison_of_all_tokens(spark, monkeypatch, size):
    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    monkeypatch.setattr(token_alignment, "SLICE", size)
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "a", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    want = plain_alignment(texts, files)
    got = {r["doc_id"]: r for r in token_alignment.aligned_tokens(docs, *files).collect()}
    assert {i: (r["n_a"], r["n_b"], r["n_groups"], r["n_links"], r["groups"]) for i, r in got.items()} == {
        i: (a, b, n, len(links), groups) for i, (a, b, n, links, groups) in enumerate(want)}

    count = Counter(p for w in want for p in w[3])
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    digests = token_alignment.alignment_digests(docs, *files).collect()
    assert {r["doc_id"]: (r["n_best"], r["count_sum"], r["groups_sha256"]) for r in digests} == {
        i: (sum(count[p] == most[p[1]] for p in links), sum(count[p] for p in links),
            hashlib.sha256(groups.encode()).hexdigest() if groups else "") for i, (*_, links, groups) in enumerate(want)}
    assert len(digests) == len(texts)


def test_an_empty_table_gives_an_empty_result(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([], SCHEMA)
    assert token_alignment.alignment_digests(
        docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")).count() == 0
