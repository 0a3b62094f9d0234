"""Document quality by co-training: two views teach each other, then vote.

One classifier sees how a text is written (repetition, shouting, symbols, word
shapes), the other only what is recorded about the page (source, language,
length). Both learn from labelled documents; each round, the documents about
which one view is sure are handed to the other as labelled. At the end each
view is calibrated on labelled documents it was not fitted on, and a small model
combines the two calibrated scores.

The models are fitted on at most ``sample`` labelled and as many unlabelled
documents, drawn by a hash of their ids. Every document is scored on its whole
text. A null text counts as empty, a null source or language as a value of its
own. Without labels of both kinds every document scores 1 and is kept.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtally.llm.common import read, slices
from matchtally.llm.linear import decision, fit_logistic, probability

SAMPLE = 20_000
SURE = 0.97
ROUNDS = 3
BUCKETS = 64
DIGITS = b"0123456789"
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"()-?")
DOUBLE = re.compile(r"([^\w\s])\1")


def content_view(text: str) -> list[float]:
    """How a text is written, as numbers between about 0 and 3."""
    words, data = text.split(), text.encode("utf-8", "replace")
    n, size = max(1, len(words)), max(1, len(data))
    return [
        len(set(words)) / n,
        sum(map(eq, words, words[1:])) / n,
        sum(map(str.isupper, words)) / n,
        sum(map(str.isalpha, words)) / n,
        sum(map(str.istitle, words)) / n,
        (size - len(data.translate(None, MARKS))) / size * 5,
        (size - len(data.translate(None, DIGITS))) / size * 5,
        len(DOUBLE.findall(text)) / n,
        words.count("|") / n * 3,
        len(text) / n / 10,
        min(3.0, np.log1p(len(words)) / 3),
        float(not words),
    ]


def page_view(source: str | None, lang: str | None, n_chars: int | None) -> list[float]:
    """What is recorded about a page: hashed source and language, and its length."""
    out = [0.0] * (BUCKETS + 2)
    for name in (f"source={source}", f"lang={lang}"):
        out[zlib.crc32(name.encode("utf-8", "replace")) % BUCKETS] += 1.0
    size = np.log1p(max(0, n_chars or 0)) / 5
    out[-2:] = [size, size * size]
    return out


@dataclass
class QualityModel:
    """The weights of both views, their calibrations and the combination."""

    content: np.ndarray
    page: np.ndarray
    calibrations: list[np.ndarray]
    combined: np.ndarray

    def views(self, content: np.ndarray, page: np.ndarray) -> np.ndarray:
        """Calibrated log-odds of both views."""
        return np.column_stack([decision(decision(x, w)[:, None], c) for x, w, c in zip((content, page), (self.content, self.page), self.calibrations)])

    def score(self, content: np.ndarray, page: np.ndarray) -> np.ndarray:
        return probability(decision(self.views(content, page), self.combined))


def co_train(content: np.ndarray, page: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS, sure: float = SURE) -> QualityModel | None:
    """Fit both views; ``labels`` is 1 (good), 0 (poor) or -1 (not labelled). Every fourth labelled row calibrates."""
    known = np.flatnonzero(labels >= 0)
    held, taught = known[::4], np.setdiff1d(known, known[::4])
    if len({*labels[held]}) < 2 or len({*labels[taught]}) < 2:
        held = taught = known
        if len({*labels[known]}) < 2:
            return None
    views, given = (content, page), [np.full(len(labels), -1.0) for _ in range(2)]
    for mine in given:
        mine[taught] = labels[taught]
    weights: list[np.ndarray] = []
    for turn in range(rounds + 1):
        weights = [fit_logistic(x[mine >= 0], mine[mine >= 0]) for x, mine in zip(views, given)]
        if turn < rounds:
            for me, other in ((0, 1), (1, 0)):
                p = probability(decision(views[me], weights[me]))
                p_held = p[held][(p[held] > sure) | (p[held] < 1 - sure)]
                right = np.mean((p_held > 0.5) == labels[held][(p[held] > sure) | (p[held] < 1 - sure)]) if len(p_held) else 0
                if right >= sure:  # a view teaches only while its sure answers hold on unseen labels
                    new = (labels < 0) & ((p > sure) | (p < 1 - sure))
                    given[other][new] = p[new] > 0.5
    calibrations = [fit_logistic(decision(x, w)[held][:, None], labels[held], 0.01) for x, w in zip(views, weights)]
    model = QualityModel(*weights, calibrations, np.zeros(3))
    model.combined = fit_logistic(model.views(content, page)[held], labels[held], 0.1)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """A model from ``labels`` (doc_id, quality) and a bounded sample of ``docs``."""
    known = labels.where("quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    others = (docs.select("doc_id").join(labels.select("doc_id"), "doc_id", "left_anti")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).select("doc_id", F.lit(-1).alias("quality")))
    drawn = F.broadcast(known.unionByName(others))  # at most twice the sample size

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = batch.to_pylist()
            yield pa.RecordBatch.from_arrays([
                pa.array([content_view(r["text"] or "") for r in rows], pa.list_(pa.float64())), batch["source"], batch["lang"], batch["n_chars"],
                batch["quality"], batch["doc_id"]], ["content", "source", "lang", "n_chars", "quality", "doc_id"])

    rows = (docs.select("doc_id", "text", F.col("source").cast("string"), F.col("lang").cast("string"), F.col("n_chars").cast("long"))
            .join(drawn, "doc_id").withColumn("quality", F.col("quality").cast("int"))
            .mapInArrow(features, "content array<double>, source string, lang string, n_chars long, quality int, doc_id long").toArrow()
            .sort_by("doc_id").to_pylist())
    if not rows:
        return None
    return co_train(np.array([r["content"] for r in rows]), np.array([page_view(r["source"], r["lang"], r["n_chars"]) for r in rows]),
                    np.array([r["quality"] for r in rows]))


def scores(batch: pa.RecordBatch, model: QualityModel | None) -> np.ndarray:
    """(content view, page view, combined) probabilities of being good, a row per document."""
    if model is None or not batch.num_rows:
        return np.ones((batch.num_rows, 3))
    content = np.array([content_view(x or "") for x in batch["text"].to_pylist()])
    page = np.array([page_view(*x) for x in zip(*(batch[c].to_pylist() for c in ("source", "lang", "n_chars")))])
    return np.column_stack([probability(model.views(content, page)), model.score(content, page)])


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns."""
    model = fit_quality(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(scores(batch, model)[:, 2] >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id, content_score, page_score, score, kept`` for every row of ``docs``."""
    model = fit_quality(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            p = scores(batch, model)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, p.T), pa.array(p[:, 2] >= threshold)],
                                             ["doc_id", "content_score", "page_score", "score", "kept"])

    return (docs.select(F.col("doc_id").cast("long"), "text", "source", "lang", "n_chars")
            .mapInArrow(score, "doc_id long, content_score double, page_score double, score double, kept boolean"))


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones."""
    return score_quality(read(spark, root, "documents"), read(spark, root, "labels"))
