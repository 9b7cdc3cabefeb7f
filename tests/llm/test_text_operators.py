"""Operators on texts against plain-Python versions of what they return.

All texts are made up for the tests.
"""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratecraft.llm import (language, line_duplicates, line_quality, mixing, near_duplicates, packing, quality,
                           quotations, repeated_passages)

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, word string, score string"


def made_texts():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]

    def prose(n):
        return "".join(rng.choice(words) + rng.choice([" ", " ", " ", ". ", "\n"]) for _ in range(n))

    long = prose(300)
    cut = long.split(" ")
    cut[100:102] = ["changed"]
    texts = [prose(rng.randint(1, 150)) for _ in range(30)]
    return [*texts, long, long, " ".join(cut), prose(40) + long[200:700] + prose(40), prose(60) + "\n" + texts[1],
            None, "", " \n\t ", "one", "x" * 450, "la " * 120, prose(9000)]


@pytest.fixture(scope="module")
def texts():
    return made_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "ab"[i % 2], [None, "s1", "s2"][i % 3], None, "w", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("false")


def test_mix_meets_targets(docs, texts, empty):
    rows = mixing.mix_sources(docs).collect()
    size = {i: len(re.findall(WORD, t or "")) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["size"] for r in rows} == size
    total, targets = sum(size.values()), {}
    for r in rows:
        targets[r["source"]] = (r["target"], r["source_size"])
        assert r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]
    assert sum(t for t, _ in targets.values()) == pytest.approx(total)
    assert all(t <= 3 * s + 1e-6 for t, s in targets.values())
    for source, (target, _) in targets.items():
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - target) <= max(r["size"] for r in own) / 2 + 1
    mixed = Counter(r["doc_id"] for r in mixing.mixed_documents(docs).collect())
    assert mixed == Counter({r["doc_id"]: r["copies"] for r in rows if r["copies"]})
    assert mixing.mix_sources(empty).count() == 0


def test_near_copies_share_a_group(docs, texts, empty):
    group = {r["doc_id"]: r["group_id"] for r in near_duplicates.duplicate_groups(docs).collect()}
    assert group[30] == group[31] == group[32] == 30
    others = [i for i in range(len(texts)) if i not in (31, 32)]
    assert all(group[i] == i for i in others)
    assert near_duplicates.duplicate_groups(empty).count() == 0


def test_near_copies_meet_in_buckets_led_by_another_text(spark, monkeypatch):
    # Made-up signatures: all documents share every band; 40 and 41 are alike, and so are 50 and 51.
    rng = np.random.default_rng(3)
    marks = {i: rng.integers(0, 256, 256, np.uint8) for i in range(60)}
    marks[41], marks[51] = marks[40].copy(), marks[50].copy()
    marks[41][:20] += 1
    marks[51][:20] += 1
    rows = [(i, i, list(range(25)), bytearray(m.tobytes())) for i, m in marks.items()]
    signed = spark.createDataFrame(rows, "doc_id bigint, content bigint, bands array<bigint>, bytes binary")
    monkeypatch.setattr(near_duplicates, "signatures", lambda docs: signed)
    for block in (1024, 7):
        monkeypatch.setattr(near_duplicates, "BLOCK", block)
        group = {r["doc_id"]: r["group_id"] for r in near_duplicates.duplicate_groups(signed).collect()}
        assert group == {i: {41: 40, 51: 50}.get(i, i) for i in range(60)}


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(0)
    elements, weights = rng.integers(1, 2**62, 900, np.uint64), rng.uniform(0.2, 3, 900)
    a = near_duplicates.dart_signature(elements[:800], weights[:800], 1024)
    b = near_duplicates.dart_signature(elements[200:], weights[200:], 1024)
    assert (a == b).mean() == pytest.approx(weights[200:800].sum() / weights.sum(), abs=0.06)


def test_lines_that_repeat_earlier_ones_go(docs, texts, empty):
    removed = {(r["doc_id"], r["line"]) for r in line_duplicates.repeated_lines(docs).collect()}
    lines = {}
    for i, text in enumerate(texts):
        for n, line in enumerate((text or "").split("\n")):
            if words := frozenset(re.findall(WORD, line.lower())):
                lines[i, n] = words
    for place, words in lines.items():
        match = [p for p, w in lines.items() if p < place and 5 * len(w & words) >= 4 * len(w | words)]
        assert bool(match) == (place in removed)
    left = {r["doc_id"]: r["text"] for r in line_duplicates.without_repeated_lines(docs).collect()}
    for i, text in enumerate(texts):
        kept = None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if (i, n) not in removed)
        assert left[i] == kept
    assert line_duplicates.repeated_lines(empty).count() == 0


def test_short_lines_repeat_too(spark):
    texts = ["read more\none two three four", "Read  more\n\n日本語の行\nread less", "日本語の行\none two three four five"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    left = {r["doc_id"]: r["text"] for r in line_duplicates.without_repeated_lines(table).collect()}
    assert left == {0: texts[0], 1: "\n日本語の行\nread less", 2: ""}


def test_variants_of_a_line_go_without_comparing_them_all(spark, monkeypatch):
    # Made-up notices: each differs from the others in one word of 20, some in their first or last one.
    base = [f"w{i}" for i in range(20)]
    texts = [" ".join(base[:i % 20] + [f"x{i}"] + base[i % 20 + 1:]) for i in range(300)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    compared, sizes = line_duplicates.compared, []

    def counted(pairs, lines, scratch):
        sizes.append(pairs.count())
        return compared(pairs, lines, scratch)

    monkeypatch.setattr(line_duplicates, "compared", counted)
    left = {r["doc_id"] for r in line_duplicates.without_repeated_lines(table).filter("text <> ''").collect()}
    assert left == {0}
    assert sum(sizes) < 20 * len(texts)


def test_line_matches_link_documents(spark):
    # Each line swaps one word of the line before, so only neighbours match.
    words = [f"w{i}" for i in range(14)]
    texts = [" ".join(words[i:i + 10]) for i in range(4)]
    texts = [*texts, texts[3], "nothing in common", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: (r["class_id"], r["n_links"], r["removed"], r["repeats_of"])
           for r in line_duplicates.line_classes(table).collect()}
    assert got == {0: (0, 1, None, None), 1: (0, 2, [0], [0]), 2: (0, 3, [0], [1]), 3: (0, 2, [0], [2]),
                   4: (0, 2, [0], [2]), 5: (5, 0, None, None), 6: (6, 0, None, None)}


def test_text_measures(docs, texts, empty):
    rows = {r["doc_id"]: r for r in line_quality.judge_documents(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(WORD, text or "")
        runs = Counter(tuple(words[j:j + 8]) for j in range(len(words) - 7))
        repeated = {j + k for j in range(len(words) - 7) if runs[tuple(words[j:j + 8])] > 1 for k in range(8)}
        assert (rows[i]["n_words"], rows[i]["n_repeat_words"]) == (len(words), len(repeated))
        assert rows[i]["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
    assert line_quality.judge_documents(empty).count() == 0


def test_boilerplate_depletes_a_document(spark):
    line = "please accept all cookies of this fine site before you read on"
    rows = [(i, f"{line}\n" + " ".join(f"w{i}x{j}" for j in range(30 if i else 5)), "host") for i in range(30)]
    kept = {r["doc_id"]: r["kept"] for r in line_quality.judge_documents(
        spark.createDataFrame([(i, t.replace("w0x0", "a b c"), s) for i, t, s in rows],
                              "doc_id bigint, text string, source string")).collect()}
    assert not kept[0] and all(kept[i] for i in range(1, 30))


@pytest.mark.parametrize("size", [8, 400])
def test_boilerplate_does_not_depend_on_the_size_of_the_host(spark, size):
    shared = " ".join(f"menu{j}" for j in range(25))
    rows = [(i, (shared if i < 7 else f"own{i}") + "\n" + " ".join(f"w{i}x{j}" for j in range(20)), "host")
            for i in range(size)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    judged = line_quality.judge_documents(table).collect()
    assert {r["doc_id"]: r["kept"] for r in judged} == {i: i >= 7 for i in range(size)}
    assert {r["doc_id"]: r["content"] for r in judged} == {i: t.split("\n")[1] if i < 7 else t for i, t, _ in rows}


def test_repeated_passages(docs, texts, empty):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + 200] for b in raw for i in range(len(b) - 199))
    for r in repeated_passages.remove_repeats(docs).collect():
        text = raw[r["doc_id"]]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        assert bytes(r["kept"]) == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert sum(r["ends"]) - sum(r["begins"]) == gone.sum()
    assert repeated_passages.remove_repeats(empty).count() == 0


def test_packing(docs, texts, empty):
    import os
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    places = defaultdict(list)
    for r in packing.pack_documents(docs, path).collect():
        ids = [*tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 0]
        part = ids[r["start"]:r["start"] + r["length"]]
        assert r["start"] == 2048 * r["piece"] and len(part) == min(2048, len(ids) - r["start"])
        assert r["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for sequence in places.values():
        end = 0
        for offset, length in sorted(sequence):
            assert offset == end
            end += length
        assert end <= 2048
    assert packing.pack_documents(empty, path).count() == 0


def test_language_network_learns_and_marks_the_undetermined(docs, empty):
    rng = random.Random(1)
    train = [("".join(rng.choices(letters, k=200)), lang) for lang, letters in (("p", "abcd "), ("q", "cdef "))
             for _ in range(200)]
    network = language.fit_network(*zip(*train), epochs=3)
    found = network.predict(["".join(rng.choices("abcd ", k=900)), None, "", "123 !", "".join(rng.choices("cdef ", k=30))])
    assert [x for x, _ in found] == ["p", "und", "und", "und", "q"]
    assert all(0 <= score <= 1 for _, score in found)
    named = language.identify_languages(docs, network)
    assert named.columns == [c for c in docs.columns if c != "score"] + ["lang_pred", "score"]
    assert named.count() == docs.count()
    assert language.identify_languages(empty, language.train_languages(empty)).count() == 0


def test_quality_model_separates_held_out_texts(docs, empty):
    rng = random.Random(2)

    def text(good):
        return " ".join("".join(rng.choices("abcde", k=5)) + ("" if good or rng.random() < 0.5 else "$$") for _ in range(60))

    train, test = ([(text(y), y) for y in (True, False) for _ in range(60)] for _ in range(2))
    model = quality.fit_quality([quality.text_ngrams(t) for t, _ in train], np.array([y for _, y in train]))
    assert np.mean([(model.score(quality.text_ngrams(t)) >= 0.5) == y for t, y in test]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(docs, model).collect())
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    assert quality.score_quality(docs, quality.train_quality(docs, labels.filter("false"))).first()["score"] == 0.5
    assert quality.score_quality(empty, model).count() == 0


def test_reply_threads(spark):
    rows = [(1, 0, "a", "How are you?\nAll well here."), (1, 1, "b", "> How are you?\n> All well here.\nFine."),
            (1, 2, "c", "Something else."), (1, 3, "a", ">> How are you?\n> Fine.\nGlad to hear."),
            (1, 4, "b", "> something  ELSE.\nWhat?"), (None, 0, None, None), (None, 1, "b", "> nobody said this\n")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {(r["conv_id"], r["turn"]): (r["thread"], r["depth"], r["reply_to"], r["text"])
           for r in quotations.reply_threads(table).collect()}
    assert got == {(1, 0): (0, 0, None, "How are you?\nAll well here."), (1, 1): (0, 1, 0, "Fine."),
                   (1, 2): (2, 0, None, "Something else."), (1, 3): (0, 2, 1, "Glad to hear."),
                   (1, 4): (2, 1, 2, "What?"), (None, 0): (0, 0, None, ""), (None, 1): (1, 0, None, "")}
    assert quotations.reply_threads(table.filter("false")).count() == 0


def test_every_message_is_in_a_thread(spark):
    # Made-up messages: shared turns, exact repeats, no turn, no conversation.
    rows = [(1, 0, "a", "First question"), (1, 0, "b", "Second question"), (1, 1, "c", "> Second question\nYes."),
            (1, 1, "c", "> Second question\nYes."), (1, 1, "d", "> First question\nNo."), (1, None, "a", "> Yes.\nLost"),
            (1, None, "a", "Yes."), (None, 0, "a", "x"), (None, 0, "b", "x"), (None, 0, None, "a"), (None, 0, "a", None)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = quotations.reply_threads(table).collect()
    assert Counter((r["conv_id"], r["turn"], r["role"]) for r in got) == Counter(r[:3] for r in rows)
    by_message = {(r["conv_id"], r["turn"], r["message"]): r for r in got}
    answers = {r["role"]: by_message[1, r["reply_to"], r["reply_to_message"]]["role"] for r in got if r["depth"]}
    assert answers == {"c": "b", "d": "a"}
    assert sorted(r["copy"] for r in got if r["role"] == "c") == [1, 2]
    assert all((r["thread"], r["thread_message"]) == (r["turn"], r["message"]) for r in got if not r["depth"])
