"""Exact copies of documents, found without moving texts that have no copy.

1. Every scan task hashes its texts, sorts the 64-bit fingerprints, splits them
   by owner (an equal share of the fingerprint space) and writes each owner's
   list as a Golomb-Rice code, about three bytes a document.
2. An owner decodes the lists it gets and answers each with a bitmap of the
   fingerprints that occur elsewhere too.
3. Only documents whose bit is set are shuffled with their text, which is
   compared byte for byte. Copies collapse before the shuffle, so a text that
   fills a third of the table costs one row per task.

Two texts are equal when they are identical without blanks (space and the
characters 9 to 13). Null counts as an empty text; all empty texts are equal.
Rows that repeat an id are judged as rows of their own and share one decision.
Of equally long texts, one without an id stays only if no other has one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtally.llm.common import ids_and_text, read, slices, staged

BLANKS = b" \t\n\x0b\x0c\r"
RUN_DOCS = 500_000
LISTS = """run long, owner int, n int, width int, unary binary, rest binary, local binary,
           ids binary, slots binary, shas binary, chars binary"""


def golomb_encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
    """Sorted distinct uint64 values as (width, unary quotients, remainders of ``width`` bits)."""
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(0, int(np.log2(max(1.0, float(gaps.astype(float).mean()) * 0.7)))) if len(gaps) else 0
    ends = np.cumsum((gaps >> np.uint64(width)).astype(np.int64) + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, np.uint8)
    unary[ends] = 1
    shifts = np.arange(width, dtype=np.uint64)
    rest = (gaps[:, None] >> shifts & np.uint64(1)).astype(np.uint8)
    return width, np.packbits(unary).tobytes(), np.packbits(rest).tobytes()


def golomb_decode(n: int, width: int, unary: bytes, rest: bytes) -> np.ndarray:
    """The values ``golomb_encode`` was given."""
    ends = np.flatnonzero(np.unpackbits(np.frombuffer(unary, np.uint8)))[:n]
    quotients = np.diff(ends, prepend=-1).astype(np.uint64) - np.uint64(1)
    bits = np.unpackbits(np.frombuffer(rest, np.uint8), count=n * width).reshape(n, width).astype(np.uint64)
    remainders = (bits << np.arange(width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum((quotients << np.uint64(width)) + remainders, dtype=np.uint64)


def _lists(run: int, owners: int, ids: list, shas: list, chars: list) -> pa.RecordBatch:
    """One row per owner with this run's fingerprints for it and the documents behind them."""
    sha = np.frombuffer(b"".join(shas), np.uint8).reshape(-1, 32)
    prints = np.ascontiguousarray(sha[:, :8]).view(">u8").ravel().astype(np.uint64)
    order = np.argsort(prints, kind="stable")
    prints, sha = prints[order], sha[order]
    # A null id is kept as the smallest long beside a flag in the sign of its length.
    null = np.array([x is None for x in ids])[order]
    keys = np.array([x or 0 for x in ids], np.int64)[order]
    length = np.where(null, -1 - np.array(chars, np.int64)[order], np.array(chars, np.int64)[order])
    owner = ((prints >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)
    rows = []
    for o in np.unique(owner):
        lo, hi = np.searchsorted(owner, [o, o + 1])
        values, slot, count = np.unique(prints[lo:hi], return_inverse=True, return_counts=True)
        width, unary, rest = golomb_encode(values)
        rows.append((run, int(o), len(values), width, unary, rest, np.packbits(count > 1).tobytes(),
                     keys[lo:hi].tobytes(), slot.astype(np.int32).tobytes(), sha[lo:hi].tobytes(),
                     length[lo:hi].tobytes()))
    names = [x.split()[0] for x in LISTS.split(",")]
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32()] + [pa.binary()] * 7
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)


def _send(owners: int):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seq = TaskContext.get().partitionId(), 0
        ids, shas, chars = [], [], []
        for batch in slices(batches):
            for key, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                text = text or ""
                ids.append(key)
                chars.append(len(text))
                shas.append(hashlib.sha256(text.encode("utf-8", "surrogatepass").translate(None, BLANKS)).digest())
            if len(ids) >= RUN_DOCS:
                yield _lists(part << 24 | seq, owners, ids, shas, chars)
                ids, shas, chars, seq = [], [], [], seq + 1
        if ids:
            yield _lists(part << 24 | seq, owners, ids, shas, chars)
    return send


def mark_shared(lists: pd.DataFrame) -> pd.DataFrame:
    """For each list an owner got, a bitmap of the fingerprints that occur more than once."""
    values = [golomb_decode(*x) for x in zip(lists.n, lists.width, lists.unary, lists.rest)]
    every, count = np.unique(np.concatenate(values), return_counts=True)
    twice = count > 1
    marks = [np.packbits(twice[np.searchsorted(every, v)] | np.unpackbits(np.frombuffer(b, np.uint8), count=len(v)).astype(bool)).tobytes()
             for v, b in zip(values, lists["local"])]
    return pd.DataFrame({"run": lists.run, "owner": lists.owner, "marks": marks})


def _apply_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            slot = np.frombuffer(row["slots"], np.int32)
            chars = np.frombuffer(row["chars"], np.int64)
            suspect = np.unpackbits(np.frombuffer(row["marks"], np.uint8), count=row["n"]).astype(bool)[slot]
            hexes = row["shas"].hex()
            yield pa.RecordBatch.from_arrays([
                pa.array(np.frombuffer(row["ids"], np.int64), mask=chars < 0),
                pa.array([hexes[i:i + 64] for i in range(0, len(hexes), 64)], pa.string()),
                pa.array(suspect)], ["doc_id", "text_sha256", "suspect"])


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owners: int | None = None) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the longest original stays, then the smallest id. ``owners``
    is the number of shares of the fingerprint space (default: the session's
    shuffle partitions); each share is decoded in one task.
    """
    spark = docs.sparkSession
    rows = ids_and_text(docs, id_col, text_col)
    owners = owners or int(spark.conf.get("spark.sql.shuffle.partitions"))
    lists = staged(rows.mapInArrow(_send(owners), LISTS), "fingerprints")
    answers = (lists.select("run", "owner", "n", "width", "unary", "rest", "local")
               .groupBy("owner").applyInPandas(mark_shared, "run long, owner int, marks binary"))
    judged = staged(lists.select("run", "owner", "n", "ids", "slots", "shas", "chars").join(answers, ["run", "owner"])
                    .mapInArrow(_apply_marks, "doc_id long, text_sha256 string, suspect boolean"), "copy-suspects")
    suspects = judged.where("suspect").select(F.col("doc_id").alias("suspect_id"))
    bare = F.coalesce("text", F.lit(""))
    n_chars = F.length(bare)
    for blank in BLANKS.decode():
        bare = F.replace(bare, F.lit(blank), F.lit(""))
    # The longest text, then the smallest id, as one number: chars * 2^64 - id. A null id counts as 2^63, after all others.
    unit, no_id = (F.lit(number).cast("decimal(20,0)") for number in ("18446744073709551616", "9223372036854775808"))
    rank = (n_chars.cast("decimal(10,0)") * unit - F.coalesce(F.col("doc_id").cast("decimal(20,0)"), no_id)).cast("decimal(38,0)")
    kept = F.col("chars").cast("decimal(10,0)") * unit - F.col("rank")
    groups = (rows.join(suspects, F.col("doc_id").eqNullSafe(F.col("suspect_id")), "left_semi")
              .select("doc_id", bare.alias("bare"), n_chars.alias("chars"), rank.alias("rank"))
              .groupBy("bare").agg(F.count(F.lit(1)).alias("group_size"), F.max("rank").alias("rank"), F.max("chars").alias("chars"))
              .select(F.sha2(F.col("bare").cast("binary"), 256).alias("text_sha256"), "group_size",
                      F.when(kept < no_id, kept).cast("long").alias("keep_id")))
    alone = judged.where("NOT suspect").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    copies = judged.where("suspect").join(groups, "text_sha256").select("doc_id", "keep_id", "group_size", "text_sha256")
    return alone.unionByName(copies).select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def run_exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    return exact_copies(read(spark, root, "documents"))
