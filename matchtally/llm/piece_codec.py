"""SentencePiece ids of documents, with giant texts encoded in parallel chunks.

A byte-pair encoding merges a whole text step by step, which looks sequential.
But a split into pieces is the encoding exactly when no merge would cross any of
its cuts, and that depends on the two pieces beside a cut only. So the encoding
is the best path through the lattice of pieces when a cut that holds weighs 0
and one that a merge would cross weighs minus infinity.

That makes a giant text a product of max-plus matrices. Each chunk yields one: a
row for every piece that may lie over its left border, a column for every piece
that may lie over its right border, the entry being the best weight between
them. The matrices of a text are combined, which fixes the piece over every
border, and each chunk then traces its own path back independently.

Texts of up to ``CHUNK`` characters are encoded by the ``sentencepiece`` library
directly; the ids are the same either way. Null and empty texts have no ids.
Models other than byte-pair ones are refused for giant texts.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtally.llm.common import ids_and_text, read, slices, staged, texts

CHUNK = 100_000
NEVER = float("inf")
State = tuple[int, int]  # where a piece begins and ends, in characters of the text


class PieceLattice:
    """The pieces of a byte-pair model and which of them may stand side by side."""

    def __init__(self, model: str):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_file=model)
        p = self.processor
        plain = [i for i in range(p.get_piece_size()) if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i))]
        self.ids = {p.id_to_piece(i): i for i in plain}
        self.rank = {p.id_to_piece(i): -p.get_score(i) for i in plain}
        self.longest = max(map(len, self.ids))
        self.spines: dict[str, tuple[list[str], list[str]] | None] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def spine(self, piece: str) -> tuple[list[str], list[str]] | None:
        """The growing symbols at the left and the right end of ``piece`` while it is merged; None if merging gives others."""
        if piece not in self.spines:
            parts, left, right = list(piece), [piece[0]], [piece[-1]]
            while len(parts) > 1:
                rank, n = min((self.rank.get(a + b, NEVER), n) for n, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == NEVER:
                    break
                parts[n:n + 2] = [parts[n] + parts[n + 1]]
                if n == 0:
                    left.append(parts[0])
                if n == len(parts) - 1:
                    right.append(parts[-1])
            self.spines[piece] = (left, right) if len(parts) == 1 else None
        return self.spines[piece]

    def holds(self, a: str, b: str) -> bool:
        """Whether no merge crosses the cut between ``a`` and ``b``."""
        known = self.pairs.get((a, b))
        if known is None:
            left, right, i, j, known = self.spine(a)[1], self.spine(b)[0], 0, 0, True
            while True:
                next_left = self.rank[left[i + 1]] if i + 1 < len(left) else NEVER
                next_right = self.rank[right[j + 1]] if j + 1 < len(right) else NEVER
                across = self.rank.get(left[i] + right[j], NEVER)
                if across < next_left and across <= next_right and across < NEVER:
                    known = False  # of equal merges, the leftmost goes first
                    break
                if next_left == next_right == NEVER:
                    break
                i, j = (i + 1, j) if next_left <= next_right else (i, j + 1)
            if len(self.pairs) > 1_000_000:
                self.pairs.clear()
            self.pairs[a, b] = known
        return known

    def starting(self, text: str, at: int) -> Iterator[str]:
        """The pieces that may begin at ``at``; a character without a piece stands alone."""
        yield text[at]
        for end in range(at + 2, min(len(text), at + self.longest) + 1):
            piece = text[at:end]
            if piece in self.ids and self.spine(piece):
                yield piece

    def over(self, text: str, border: int) -> list[State]:
        """The pieces that may hold the last character before ``border``; the text's own start is one empty piece."""
        if border == 0:
            return [(0, 0)]
        return [(s, s + len(p)) for s in range(max(0, border - self.longest), border) for p in self.starting(text, s) if s + len(p) >= border]

    def paths(self, text: str, entries: list[State], border: int) -> dict[int, dict[str, int]]:
        """For each place and each piece that ends there, the entries (as bits) with a path of weight 0 to it."""
        reached: dict[int, dict[str, int]] = {}
        for n, (start, end) in enumerate(entries):
            found = reached.setdefault(end, {})
            found[text[start:end]] = found.get(text[start:end], 0) | 1 << n
        for at in range(min(reached), border):
            before = reached.get(at)
            if before:
                for piece in self.starting(text, at):
                    bits = 0
                    for last, entry in before.items():
                        if not last or self.holds(last, piece):
                            bits |= entry
                    if bits:
                        there = reached.setdefault(at + len(piece), {})
                        there[piece] = there.get(piece, 0) | bits
        return reached

    def matrix(self, text: str, begin: int, end: int) -> np.ndarray:
        """The chunk's transfer matrix: 0 where a path joins the two border pieces, else minus infinity."""
        entries, exits = self.over(text, begin), self.over(text, end)
        reached = self.paths(text, entries, end)
        bits = [reached.get(b, {}).get(text[a:b], 0) for a, b in exits]
        return np.array([[0.0 if x >> n & 1 else -np.inf for x in bits] for n in range(len(entries))])

    def trace(self, text: str, entry: State, leave: State) -> list[int]:
        """The ids after ``entry`` up to and with ``leave``."""
        if entry == leave:
            return []
        reached, at, piece, found = self.paths(text, [entry], leave[0] + 1), leave[1], text[leave[0]:leave[1]], []
        while at > entry[1]:
            found.append(piece)
            at -= len(piece)
            before = reached[at]
            piece = next(p for p in before if (not p or self.holds(p, piece)) and (at > entry[1] or p == text[entry[0]:entry[1]]))
        return [i for p in reversed(found) for i in self.piece_ids(p)]

    def piece_ids(self, piece: str) -> list[int]:
        """A piece's id, or the ids of a character's bytes if the model has none for it."""
        known = self.ids.get(piece)
        if known is not None:
            return [known]
        found = [self.processor.piece_to_id(f"<0x{b:02X}>") for b in piece.encode("utf-8", "replace")]
        return [self.processor.unk_id()] if self.processor.unk_id() in found else found

    def normal(self, text: str) -> str:
        """The text as the model sees it, with marks for spaces."""
        return self.processor.normalize(text).replace(" ", "▁")


def best_states(matrices: list[np.ndarray]) -> list[int]:
    """For each border, the piece on the best path: the matrices are combined in max-plus algebra, then followed back."""
    totals = [np.zeros(1)]
    for m in matrices:
        totals.append((totals[-1][:, None] + m).max(axis=0))
    state = [int(np.argmax(totals[-1]))]
    for total, m in zip(reversed(totals[:-1]), reversed(matrices)):
        state.append(int(np.argmax(total + m[:, state[-1]])))
    return state[::-1]


@lru_cache(maxsize=1)
def lattice(model: str) -> PieceLattice:
    return PieceLattice(model)


def _chunks(model: str, size: int):
    """Giant texts in normal form, cut into chunks with enough text on both sides to know the border pieces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            pieces = lattice(model)
            text, side = pieces.normal(batch[1][0].as_py()), 2 * pieces.longest
            for begin in range(0, len(text), size):
                end, low = min(begin + size, len(text)), max(0, begin - side)
                yield pa.RecordBatch.from_pylist([{"doc_id": batch[0][0].as_py(), "row": batch[2][0].as_py(), "chunk": begin // size, "text": text[low:end + side],
                                                   "begin": begin - low, "end": end - low, "last": end == len(text)}])
    return run


def _borders(pieces: PieceLattice, row: dict) -> tuple[list[State], list[State]]:
    exits = pieces.over(row["text"], row["end"])
    return pieces.over(row["text"], row["begin"]), exits


def _matrices(model: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            for row in batch.to_pylist():
                found = lattice(model).matrix(row["text"], row["begin"], row["end"])
                yield pa.RecordBatch.from_pylist([{"row": row["row"], "chunk": row["chunk"], "height": len(found), "weights": found.astype("<f4").tobytes()}],
                                                 pa.schema([("row", pa.string()), ("chunk", pa.int64()), ("height", pa.int32()), ("weights", pa.binary())]))
    return run


def _combine(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("chunk")
    states = best_states([np.frombuffer(w, "<f4").reshape(h, -1) for h, w in zip(rows.height, rows.weights)])
    return pd.DataFrame({"row": rows.row, "chunk": rows.chunk, "enter": states[:-1], "leave": states[1:]})


def _trace(model: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            for row in batch.to_pylist():
                pieces = lattice(model)
                entries, exits = _borders(pieces, row)
                ids = pieces.trace(row["text"], entries[row["enter"]], exits[row["leave"]])
                yield pa.RecordBatch.from_pylist([{"doc_id": row["doc_id"], "row": row["row"], "chunk": row["chunk"], "ids": ids}],
                                                 pa.schema([("doc_id", pa.int64()), ("row", pa.string()), ("chunk", pa.int64()), ("ids", pa.list_(pa.int32()))]))
    return run


def _direct(model: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = lattice(model).processor.encode(texts(batch[1]), num_threads=1)
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])
    return run


def encode_documents(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", chunk: int = CHUNK) -> DataFrame:
    """``doc_id, ids`` for every document, equal to the ids the ``sentencepiece`` library gives."""
    rows = ids_and_text(docs, id_col, text_col)
    giant = F.coalesce(F.length("text") > chunk, F.lit(False))
    short = rows.where(~giant).mapInArrow(_direct(model), "doc_id long, ids array<int>")
    # Each distinct text is encoded once, under its digest, and its ids go to all rows that hold it.
    named = rows.where(giant).withColumn("row", F.sha2(F.col("text").cast("binary"), 256))
    cut = staged(named.dropDuplicates(["row"])
                 .mapInArrow(_chunks(model, chunk), "doc_id long, row string, chunk long, text string, begin long, end long, last boolean"), "chunks")
    cut = cut.repartition("row", "chunk")
    states = cut.mapInArrow(_matrices(model), "row string, chunk long, height int, weights binary").groupBy("row").applyInPandas(_combine, "row string, chunk long, enter int, leave int")
    traced = cut.join(states, ["row", "chunk"]).mapInArrow(_trace(model), "doc_id long, row string, chunk long, ids array<int>")
    whole = (traced.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
             .join(named.select("doc_id", "row"), "row").select("doc_id", F.flatten("parts.ids").alias("ids")))
    return short.unionByName(whole)


def _lists(column: pa.Array) -> list[list[int]]:
    """A column of id lists as Python lists, null as empty; far quicker than ``to_pylist`` on long lists."""
    column = column.fill_null([])
    values, cuts = column.flatten().to_numpy().tolist(), np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])
    return [values[a:b] for a, b in zip(cuts, cuts[1:])]


def decode_documents(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ``text`` the ids stand for."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = lattice(model).processor.decode(_lists(batch["ids"]), num_threads=1)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(found, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        ids = [np.asarray(x.values, "<u4").tobytes() for x in batch["ids"]]
        sums = [hashlib.sha256(x.encode("utf-8", "replace")).hexdigest() for x in texts(batch["text"])]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array([zlib.crc32(x) for x in ids], pa.int64()), pa.array(sums)],
                                         ["doc_id", "n_ids", "ids_crc32", "decoded_sha256"])


def run_piece_ids(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """The length and checksum of every document's ids, and the digest of the text they decode to."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_documents(read(spark, root, "documents"), model)
    return decode_documents(encoded, model).mapInArrow(_digest, "doc_id long, n_ids long, ids_crc32 long, decoded_sha256 string")
