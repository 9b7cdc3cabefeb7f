"""Periodic runs against a search of every period. All texts are made up."""

import hashlib
import random

from ratecraft.llm import periodic_runs

SCHEMA = "doc_id bigint, text string, runs string, n_words int"


def plain_runs(words):
    """(start, length, period) of each run, trying every period at every place."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > i and end + q - i >= max(6, 4 * q):
                found.setdefault((i, end + q - i), q)
            i = max(end, i + 1)
    return sorted(((i, n, q) for (i, n), q in found.items()), key=lambda r: (r[0], r[2]))


def made_texts():
    rng, texts = random.Random(8), [None, "", " \n ", "one", "ha " * 5, "ha " * 6, "é ß\x1cx \t" * 9, "x" * 5000]
    for _ in range(300):
        words = [rng.choice("abcdeé") * rng.randint(1, 2) for _ in range(rng.randint(1, 70))]
        for _ in range(rng.randint(0, 2)):
            a = rng.randrange(len(words))
            words[a:a] = words[a:a + rng.randint(1, 6)] * rng.randint(2, 8)
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    phrase = [str(i) for i in range(700)]
    return [*texts, " ".join(phrase * 7 + ["end"] + phrase[:9] * 50)]


def ascii_words(text):
    return [w.decode() for w in (text or "").encode().split()]


def test_runs_equal_a_search_of_every_period(spark, monkeypatch):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "r", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r["doc_id"]: r for r in periodic_runs.collapse_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = ascii_words(text)
        want = plain_runs(words)
        again = {k for start, n, q in want for k in range(start + q, start + n)}
        assert [tuple(r) for r in got[i]["runs"]] == want, text
        assert got[i]["n_words"] == len(words)
        assert got[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in again)


def test_digests_name_the_longest_run(spark):
    texts = ["x " + "a b " * 5 + "y " + "c " * 10, "nothing repeats here", None]
    docs = spark.createDataFrame([(i, t, "r", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: tuple(r)[1:] for r in periodic_runs.run_digests(docs).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got[0] == (2, 1, 10, 2, 5000, sha("1,10,2\n12,10,1\n"), sha("x a b y c"))
    assert got[1] == (0, None, None, None, None, sha(""), sha("nothing repeats here"))
    assert got[2] == (0, None, None, None, None, sha(""), sha(""))
    assert periodic_runs.collapse_runs(docs.filter("false")).count() == 0
