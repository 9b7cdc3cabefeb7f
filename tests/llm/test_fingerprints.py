"""Fingerprint groups against a comparison of every two documents. All texts are made up."""

import random
import re

import pytest
import xxhash

from ratecraft.llm import fingerprints

SCHEMA = "doc_id bigint, text string, fingerprint string, root string"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(marks, distance):
    """The smallest key that each of ``marks`` (key, number) leads to."""
    root = {k: k for k, _ in marks}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for i, (a, x) in enumerate(marks):
        for b, y in marks[:i]:
            if (x ^ y).bit_count() <= distance:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: find(k) for k in root}


def made_texts():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(200)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 90))) for _ in range(40)]
    for _ in range(60):
        copy = rng.choice(texts).split()
        copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(rng.choice([" ", "\n", " \t"]).join(copy))
    return [*texts, None, "", " \n", "One two", "one  TWO", "É one", "é one", "a\x1cb c", "la " * 300, "x" * 9000]


def test_groups_equal_a_comparison_of_all(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "f", "r") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r["doc_id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in fingerprints.fingerprint_groups(docs).collect()}
    marks = [(i, plain_fingerprint(t)) for i, t in enumerate(texts)]
    groups = plain_groups(marks, 4)
    assert got == {i: (mark, groups[i]) for i, mark in marks}
    assert len(set(groups.values())) < len(texts) - 15


@pytest.mark.parametrize("distance", [3, 4])
@pytest.mark.parametrize("crowd", [2, 1024])
def test_crowded_keys_lose_no_link(spark, crowd, distance):
    rng = random.Random(distance)
    bases = [rng.getrandbits(64) for _ in range(3)]
    marks = {b ^ sum(1 << i for i in rng.sample(range(64), rng.randint(0, 5))) for b in bases for _ in range(25)} | {0}
    signed = [m - (m >> 63 << 64) for m in marks]
    pairs = fingerprints.close_pairs(spark.createDataFrame([(m,) for m in signed], "fingerprint bigint"), distance, crowd)
    links = [(r["a"], r["b"]) for r in pairs.collect()]
    assert all(((a ^ b) % 2**64).bit_count() <= distance for a, b in links)
    want = plain_groups([(m, m % 2**64) for m in signed], distance)
    got = {m: m for m in signed}
    for _ in signed:
        for a, b in links:
            got[a] = got[b] = min(got[a], got[b])
    assert got == want


def test_rows_without_id_and_repeated_rows_stay(spark):
    rows = [(None, "a b c", "", ""), (5, "a b c", "", ""), (5, "a b c", "", ""), (None, "only this one", "", "")]
    got = [r["component_id"] for r in fingerprints.fingerprint_groups(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got, key=str) == [5, 5, 5, None]
    assert fingerprints.fingerprint_groups(spark.createDataFrame([], SCHEMA)).count() == 0
