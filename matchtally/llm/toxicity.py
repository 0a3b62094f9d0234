"""Toxic texts, found by a support vector machine over gapped letter subsequences.

The kernel compares two words by the four-letter subsequences they share; the
space before a word counts as its first letter. A subsequence may skip letters,
each skipped place costing the factor ``DECAY``, so ``idi*ot`` or ``idxiot``
still resembles ``idiot``. Two sentences compare as the mean over their words
does. Comparing every sentence with every training sentence would be far too
slow; instead the machine is trained on Nystroem features, the kernel values with
``LANDMARKS`` words. As the kernel is a sum over subsequences, the trained machine
then folds into one table of subsequence weights, and a text of any length is
scored by look-ups alone.

The machine learns from whole labelled texts, once as they are and once with every
word disguised, so that marks between letters tell nothing by themselves. Its table
also gives each single word a value. A text's score is calibrated on how far
and how often its words exceed the value that all but ``RARE`` of the words of clean
texts stay below, so one odd word does not condemn a long text.

At most ``SAMPLE`` labelled texts of each class train the model, drawn by a hash
of the id. Null and empty texts score as texts without any suspicious word. If
the labels hold only one class, every score is 0.
"""

from __future__ import annotations

import random
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtally.llm.common import ids_and_text, read, slices, texts
from matchtally.llm.linear import decision, fit_logistic, fit_svm, probability

SAMPLE, LANDMARKS, RARE, PRIOR, COST = 2_500, 1_000, 0.002, 20, 0.03
LETTERS, SPAN, DECAY = 32, 7, 0.8
STEPS = [(a, b, c) for a in range(1, 5) for b in range(1, 5) for c in range(1, 5) if a + b + c < SPAN]
LOOKALIKES = dict(zip("0134578@$", "oieastbas"))
SPACED = re.compile(r"(?<!\w)[^\W_](?:[-.*_ ][^\W_](?![^\W_])){3,}")


def _letter(code: int) -> int:
    """1 to 26 for letters, accents and digits that stand for letters ignored; 27 to 31 for the rest; 0 for space."""
    char = chr(code)
    if char.isspace():
        return 0
    char = unicodedata.normalize("NFD", LOOKALIKES.get(char, char))[0]
    return ord(char) - 96 if "a" <= char <= "z" else 28 + code % 4 if char.isalpha() else 27


CODES = np.array([_letter(c) for c in range(0x3000)], np.uint8)


def letters(text: str) -> np.ndarray:
    """The letter classes of a text; single letters set apart by spaces or marks are joined first."""
    text = SPACED.sub(lambda m: re.sub(r"[-.*_ ]", "", m[0]), text.lower())
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return np.where(codes < len(CODES), CODES[np.minimum(codes, len(CODES) - 1)], 28 + codes % 4).astype(np.int32)


def flattened(items: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters of all texts in one row, each place's word number (-1 outside words), and each word's text.

    A word begins with the space before it.
    """
    codes = [np.append(np.int32(0), letters(x)) for x in items]
    flat = np.concatenate([*codes, np.zeros(1, np.int32)])
    begins = (flat[:-1] == 0) & (flat[1:] != 0)
    flat = flat[:-1]
    number = np.where((flat == 0) & ~begins, -1, np.cumsum(begins) - 1)
    return flat, number, np.repeat(np.arange(len(items)), [len(c) for c in codes])[begins]


def subsequences(codes: np.ndarray, number: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(places, subsequence codes, weight) for every gap pattern that stays within a word."""
    same = {s: np.flatnonzero((number[:-s] == number[s:]) & (number[s:] >= 0)) for s in range(3, SPAN) if s < len(codes)}
    pairs = {s: codes[:-s] * LETTERS + codes[s:] for s in range(1, 5) if s < len(codes)}
    for a, b, c in STEPS:
        at = same.get(a + b + c)
        if at is not None and len(at):
            yield at, pairs[a][at] * LETTERS ** 2 + pairs[c][at + a + b], DECAY ** (a + b + c + 1)


def norms(number: np.ndarray, words: int) -> np.ndarray:
    """The norm of each word if all its subsequences differ, at least that of a word of five letters."""
    length = np.maximum(6, np.bincount(number[number >= 0], minlength=words))
    return sum(np.maximum(0, length - a - b - c) * DECAY ** (2 * (a + b + c + 1)) for a, b, c in STEPS) ** 0.5


@dataclass
class ToxicityModel:
    """A weight for every subsequence, the value that few clean words exceed, the spread of values, and the calibration."""

    table: np.ndarray
    usual: float = 0.0
    spread: float = 1.0
    calibration: np.ndarray | None = None

    def word_values(self, items: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The machine's value of every word, and the word's text."""
        flat, number, owner = flattened(items)
        total = np.zeros(len(flat), np.float32)
        for at, code, weight in subsequences(flat, number):
            total[at] += self.table[code] * np.float32(weight)
        inside = number >= 0
        return np.bincount(number[inside], total[inside], len(owner)) / norms(number, len(owner)), owner

    def suspicion(self, items: list[str]) -> np.ndarray:
        """How far each text's words exceed usual ones, on average; ``PRIOR`` usual words are added to every text."""
        value, owner = self.word_values(items)
        excess = np.clip((value - self.usual) / self.spread, 0, 8)
        return 10 * np.bincount(owner, excess, len(items)) / (np.bincount(owner, minlength=len(items)) + PRIOR)

    def scores(self, items: list[str]) -> np.ndarray:
        return probability(decision(self.suspicion(items)[:, None], self.calibration))


def disguised(text: str, draw: random.Random) -> str:
    """``text`` with one mark or letter put into every word."""
    def hide(word: str) -> str:
        at = draw.randrange(1, max(2, len(word)))
        return word[:at] + draw.choice("*-.x") + word[at:]
    return " ".join(map(hide, text.split()))


def landmarks(toxic: list[str], clean: list[str], draw: random.Random) -> list[str]:
    """Words to compare with: half those that most set toxic texts apart, half drawn from clean texts."""
    bad, good = (Counter(w for x in side for w in set(x.lower().split())) for side in (toxic, clean))
    telling = sorted(bad, key=lambda w: (2 * good[w] / len(clean) - bad[w] / len(toxic), w))
    return telling[:LANDMARKS // 2] + draw.sample(sorted(good), min(LANDMARKS // 2, len(good)))


def _sums(items: list[str], column: np.ndarray, width: int) -> np.ndarray:
    """The mean subsequence weights of each text's words, over the ``column`` map."""
    flat, number, owner = flattened(items)
    norm, dense = norms(number, len(owner)), np.zeros(len(items) * (width + 1))
    for at, code, weight in subsequences(flat, number):
        word = number[at]
        dense += np.bincount(owner[word] * (width + 1) + column[code], weight / norm[word], len(dense))
    count = np.maximum(1, np.bincount(owner, minlength=len(items)))
    return (dense.reshape(len(items), -1)[:, :width] / count[:, None]).astype(np.float32)


def _parts(items: list[str], size: int = 50) -> Iterator[list[str]]:
    return (items[start:start + size] for start in range(0, len(items), size))


def train(toxic: list[str], clean: list[str], seed: int = 7) -> ToxicityModel | None:
    """A model from toxic and clean texts; None if either kind is missing or has no words."""
    draw = random.Random(seed)
    marks = landmarks(toxic, clean, draw) if toxic and clean else []
    flat, number, _ = flattened(marks)
    codes = np.unique(np.concatenate([np.zeros(0, np.int64), *(code for _, code, _ in subsequences(flat, number))]))
    if not len(codes):
        return None
    column = np.full(LETTERS ** 4, len(codes), np.int32)
    column[codes] = np.arange(len(codes))
    base = np.concatenate([_sums(part, column, len(codes)) for part in _parts(marks)])
    values, vectors = np.linalg.eigh((base @ base.T).astype(float))
    keep = values > 1e-4 * values.max()
    whiten = vectors[:, keep] / np.sqrt(values[keep])
    items = toxic + clean
    items = items + [disguised(x, draw) for x in items]
    truth = np.tile(np.repeat([1.0, 0.0], [len(toxic), len(clean)]), 2)
    x = np.concatenate([_sums(part, column, len(codes)) @ base.T for part in _parts(items)]) @ whiten
    spread = max(float(x.std()), 1e-9)
    w = fit_svm((x - x.mean(axis=0)) / spread, 2 * truth - 1, np.where(truth > 0, len(clean) / len(toxic), 1.0), COST)
    table = np.zeros(LETTERS ** 4, np.float32)
    table[codes] = (whiten @ w[:-1]) @ base / spread
    model = ToxicityModel(table)
    usual = np.concatenate([model.word_values(part)[0] for part in _parts(clean)])
    if len(usual):
        model.usual, model.spread = float(np.quantile(usual, 1 - RARE)), max(float(usual.std()), 1e-9)
    found = np.concatenate([model.suspicion(part) for part in _parts(toxic + clean)])
    model.calibration = fit_logistic(found[:, None], truth[:len(found)], 0.01)
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel | None:
    """A model from ``labels`` (doc_id, toxic), on at most ``sample`` texts of each class."""
    known = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for kind in (0, 1)]
    rows = ids_and_text(docs, "doc_id", "text").join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id").toArrow().sort_by("doc_id")
    items, kinds = texts(rows["text"]), rows["toxic"].to_pylist()
    return train([t for t, k in zip(items, kinds) if k == 1], [t for t, k in zip(items, kinds) if k == 0])


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``; the score is the chance that the text is toxic."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 50):
            found = model.scores(texts(batch[1])) if model else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(found)], ["doc_id", "score"])

    return ids_and_text(docs, "doc_id", "text").mapInArrow(score, "doc_id long, score double")


def run_toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document; a fifth of the ids is held out of the training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read(spark, root, "documents")
    model = fit_toxicity(docs, read(spark, root, "labels").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
