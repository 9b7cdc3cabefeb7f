"""Token ids of packed documents on texts of random letters, made up for the test."""

import os
import random

import numpy as np
import pytest

from ratecraft.llm import packing


@pytest.fixture(scope="module")
def words():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return packing.WordIds(f.read())


def encoded(words, text):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return np.frombuffer(words.encode(text), "<u4").tolist(), whole.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["a<|endoftext|>b", "<|EndOfText|> x", "ŞİRKETİ. ŞİRKETİ, x", "ΟΔΟΣ. ΟΔΟΣ", "x'S. it's", "é. ́."])
def test_known_traps(words, text):
    got, want = encoded(words, text)
    assert got == want


def test_random_letters(words):
    rng = random.Random(3)
    ranges = [(32, 127)] * 4 + [(160, 880), (880, 1400), (0x300, 0x370), (0x1E00, 0x2100), (0x3040, 0x3100), (0x1F600, 0x1F640), (9, 14)]
    text = ["".join(chr(rng.randrange(*rng.choice(ranges))) if rng.random() < 0.8 else rng.choice(" .,") for _ in range(60))
            for _ in range(3000)]
    for one in (" ".join(text[i:i + 50]) for i in range(0, len(text), 50)):
        got, want = encoded(words, one)
        assert got == want
