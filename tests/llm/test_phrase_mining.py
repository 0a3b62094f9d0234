"""Phrases against a plain count in Python, on texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from matchtally.llm import phrase_mining
from matchtally.llm.phrase_mining import collocations, count_tiles

DOCS = "doc_id long, lang string, text string, words string, n long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows: list[tuple], least: int, reported: int) -> list[tuple]:
    seen, totals = defaultdict(Counter), Counter()
    for _, lang, text, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                seen[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in seen.items():
        phrases = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inner = {p[i:i + size] for p, a in phrases.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                 if a >= counts[p[i:i + size]]}
        scored = []
        for p, a in phrases.items():
            if p not in inner:
                score, k = min((1000 * a * totals[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for place, (score, a, phrase, l, r) in enumerate(sorted(scored)[:reported], 1):
            out.append((lang, place, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    words = [*"abcdefgh", "É", "É", "x y", "Übung", "\u0000"]
    joins = [" ", " ", " ", " ", "\t", "  ", ". ", ",", "\n", "\x0b", "?!"]

    def text(size):
        return "".join(draw.choice(words).swapcase() + draw.choice(joins) for _ in range(size)) + "Once upon a time there " * 2

    rows = [(i, draw.choice(["en", "de", None, "und"]), text(60), "x", 1) for i in range(150)]
    return [*rows, (1, "en", text(30_000), "x", 1), (None, "en", None, None, None), (2, "fr", "", None, None), (3, "fr", " .,\t", None, None), rows[0], rows[0]]


@pytest.mark.parametrize("block_words", [1 << 20, 500])
def test_phrases_equal_a_plain_count(spark, rows, monkeypatch, block_words):
    monkeypatch.setattr(phrase_mining, "BLOCK_WORDS", block_words)
    found = collocations(spark.createDataFrame(rows, DOCS), least=20, reported=300)
    assert sorted(map(tuple, found.collect())) == expected(rows, 20, 300)


def test_no_texts_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], DOCS)).collect() == []
    assert collocations(spark.createDataFrame([(1, "en", "one two", "x", 1)], DOCS)).collect() == []


def test_crowded_and_thin_tiles_count_alike():
    draw = np.random.default_rng(3)
    left, right = (np.minimum(draw.geometric(0.004, 200_000), 4999).astype(np.int32) for _ in range(2))
    left[:50], right[:50] = draw.integers(0, 5000, (2, 50))
    keys, counts, pair_of = count_tiles(left, right, 5000)
    assert dict(zip(keys.tolist(), counts.tolist())) == Counter((left.astype(np.int64) * 5000 + right).tolist())
    assert (keys[pair_of] == left.astype(np.int64) * 5000 + right).all()
