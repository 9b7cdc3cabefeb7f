"""Removal of repeated passages equals a brute-force count of all passages. All texts are made up for the test."""

import random

from ratecraft.llm.repeated_passages import PASSAGE, remove_repeats


def brute_force(texts):
    seen = {}
    for text in texts.values():
        for i in range(len(text) - PASSAGE + 1):
            seen[text[i:i + PASSAGE]] = seen.get(text[i:i + PASSAGE], 0) + 1
    kept = {}
    for key, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - PASSAGE + 1):
            if seen[text[i:i + PASSAGE]] > 1:
                gone[i:i + PASSAGE] = b"\1" * PASSAGE
        kept[key] = bytes(c for c, g in zip(text, gone) if not g)
    return kept


def test_copies_cuts_edits_and_periods(spark):
    rng = random.Random(31)

    def letters(n):
        return "".join(rng.choices("abcdefgh é", k=n))

    source = letters(1500)
    texts = [source, source, source[300:900], letters(250) + source[777:980] + letters(90), letters(40) + source[500:698] + "!",
             "ab" * 400, "x" * 199, "x" * 200, "y" * 201, letters(199), letters(3000), None, ""]
    for _ in range(40):
        at, n = rng.randrange(1300), rng.randrange(150, 900)
        copy = list(source[at:at + n])
        for _ in range(rng.randrange(3)):
            copy[rng.randrange(len(copy))] = "#"
        texts.append(letters(rng.randrange(120)) + "".join(copy) + letters(rng.randrange(120)))
    block = letters(230)
    texts.append(block + letters(20) + block)
    rows = list(enumerate(texts))
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    want = brute_force({i: (t or "").encode() for i, t in rows})
    got = {r["doc_id"]: bytes(r["kept"]) for r in remove_repeats(table).collect()}
    assert got == want
