"""Bytes of documents that repeat an earlier passage, found by sorting suffixes.

A byte goes when some string of ``LENGTH`` bytes over it also starts earlier: in
a document with a smaller id, or before it in the same one. Sorting every suffix
of the corpus would move each text a hundred times, so the work is narrowed to
strings that can repeat, without losing one:

1. Every string has an anchor, its ``ANCHOR`` bytes with the smallest hash, and
   equal strings have equal anchors. Neighbouring strings mostly share theirs, so
   there is one anchor for about 35 bytes. Tasks send the sorted anchor hashes as
   Golomb codes to their owners and learn which occur elsewhere.
2. The strings with such anchors are grouped by anchor and sorted by deep-shallow
   sorting: a multikey quicksort orders them by their first bytes, eight at a
   time, and drops those already alone; what still shares a long prefix goes into
   blind tries, which look at the branching bytes only.
3. Of equal strings, all but the first are marked, and the marked bytes removed.

Runs of strings that are equal within a task collapse before the shuffle, so a
passage in a third of all documents costs a few rows per task. Null counts as an
empty text, and a row without an
id is left as it is. Rows that repeat an id and text count as one document.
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

from matchtally.llm.common import ids_and_text, read, slices, staged, texts
from matchtally.llm.exact_dedup import golomb_encode, mark_shared
from matchtally.llm.near_dedup import BYTE, mix

LENGTH, ANCHOR = 100, 32
BITS = 44  # of an anchor's hash that are sent; a chance match only costs a comparison
SHALLOW = 32
BATCH_BYTES = 4_000_000
CACHED_BYTES = 200_000
BLOCK_ROWS = 40_000
NO_ID = -2 ** 63


def anchored_runs(data: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text number, first start, number of strings, anchor hash) of each run of strings with one anchor."""
    # A few texts at a time, so the arrays stay in the processor's cache.
    block = np.cumsum([0, *map(len, data)])[:-1] // CACHED_BYTES
    cuts = np.flatnonzero(np.diff(block, prepend=-1, append=-1)) if len(data) else [0, 0]
    parts = [_runs_of(data[a:b]) for a, b in zip(cuts, cuts[1:])]
    owner, start, count, anchor = (np.concatenate(c) for c in zip(*parts))
    return owner + np.repeat(cuts[:-1], [len(p[0]) for p in parts]), start, count, anchor


def _runs_of(data: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    empty = tuple(np.zeros(0, np.int64) for _ in range(3)) + (np.zeros(0, np.uint64),)
    flat = np.frombuffer(b"".join(data), np.uint8)
    if len(flat) < LENGTH:
        return empty
    hashes, size = BYTE[flat], 1
    while size < ANCHOR:
        hashes = hashes[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size) + hashes[size:]
        size *= 2
    hashes = mix(hashes)
    # The place in the low bits lets the first of equal hashes win.
    low = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
    span, size = LENGTH - ANCHOR + 1, 1
    while 2 * size <= span:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[:len(low) - (span - size)], low[span - size:])
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ends = np.cumsum([len(x) for x in data])
    owner = np.repeat(np.arange(len(data)), [len(x) for x in data])[:len(anchor)]
    whole = np.arange(len(anchor)) + LENGTH <= ends[owner]
    first = np.flatnonzero(whole & np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]) | ~whole[:-1]]))
    if not len(first):
        return empty
    count = np.add.reduceat(whole.astype(np.int64), first)
    return owner[first], first - (ends - [len(x) for x in data])[owner[first]], count, hashes[anchor[first]]


def _groups(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[list[tuple]]:
    """Rows as (id, text in UTF-8, other columns), in lists of about ``most`` bytes."""
    rows, size = [], 0
    for batch in slices(batches, 100):
        for key, text, *more in zip(batch[0].to_pylist(), texts(batch[1]), *(c.to_pylist() for c in batch.columns[2:])):
            rows.append((key, text.encode("utf-8", "replace"), *more))
            size += len(rows[-1][1])
            if size >= most:
                yield rows
                rows, size = [], 0
    if rows:
        yield rows


SENT = "run long, owner int, n int, width int, unary binary, rest binary, local binary, slots binary"
SENT_SCHEMA = pa.schema([("run", pa.int64()), ("owner", pa.int32()), ("n", pa.int32()), ("width", pa.int32())] + [(c, pa.binary()) for c in ("unary", "rest", "local", "slots")])


def _send(owners: int):
    """Anchor hashes by owner; owner -1 carries the ids, text digests and run counts of the documents."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for seq, rows in enumerate(_groups(batches, 4 * BATCH_BYTES)):
            cuts, size = [0], 0
            for n, row in enumerate(rows):
                size += len(row[1])
                if size >= BATCH_BYTES or n == len(rows) - 1:
                    cuts.append(n + 1)
                    size = 0
            counts, prints = [], []
            for a, b in zip(cuts, cuts[1:]):
                owner, _, _, anchor = anchored_runs([x[1] for x in rows[a:b]])
                counts.append(np.bincount(owner, minlength=b - a))
                prints.append(anchor >> np.uint64(64 - BITS))
            prints, run, out = np.concatenate(prints), part << 24 | seq, []
            order = np.argsort(prints, kind="stable")
            values = prints[order]
            to = (values * np.uint64(owners) >> np.uint64(BITS)).astype(np.int64)
            for o in np.unique(to):
                lo, hi = np.searchsorted(to, [o, o + 1])
                each, slot, n = np.unique(values[lo:hi], return_inverse=True, return_counts=True)
                # The runs behind each value, as (run number, value number) pairs.
                out.append((run, int(o), len(each), *golomb_encode(each), np.packbits(n > 1).tobytes(),
                            np.concatenate([order[lo:hi].astype("<i4"), slot.astype("<i4")]).tobytes()))
            keys = np.array([NO_ID if x[0] is None else x[0] for x in rows], "<i8").tobytes()
            out.append((run, -1, len(rows), 0, keys, np.concatenate(counts).astype("<i4").tobytes(), b"", b""))
            yield pa.RecordBatch.from_pylist([dict(zip(SENT_SCHEMA.names, x)) for x in out], SENT_SCHEMA)
    return send


def _marked_documents(rows: pd.DataFrame) -> pd.DataFrame:
    """One task's documents that have repeated anchors, with a bit for each of their runs."""
    head = rows[rows.owner == -1].iloc[0]
    counts = np.frombuffer(head.rest, "<i4")
    marks = np.zeros(int(counts.sum()), bool)
    for n, slots, told in zip(rows.n, rows.slots, rows.marks):
        if told is not None and len(slots):
            run, slot = np.frombuffer(slots, "<i4").reshape(2, -1)
            marks[run] = np.unpackbits(np.frombuffer(told, np.uint8), count=n).astype(bool)[slot]
    ends = np.cumsum(counts)
    some = np.diff(np.concatenate([[0], np.cumsum(marks)])[np.concatenate([[0], ends])]) > 0
    keys = np.frombuffer(head.unary, "<i8")
    return pd.DataFrame({"marked_id": keys[some], "runs": counts[some].astype("int32"), "marks": [np.packbits(marks[e - c:e]).tobytes() for e, c in zip(ends[some], counts[some])]})


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of strings to sort, with their bytes; runs equal to an earlier one of the same batch come without."""
    for rows in _groups(batches, BATCH_BYTES):
        owner, start, count, anchor = anchored_runs([x[1] for x in rows])
        total = np.bincount(owner, minlength=len(rows))
        # A repeated id may meet the marks of its other text; then all its runs are compared.
        marks = np.concatenate([np.unpackbits(np.frombuffer(x[3], np.uint8), count=n).astype(bool) if x[2] == n else np.ones(n, bool) for x, n in zip(rows, total)])
        first: dict[tuple[int, bytes], int] = {}
        keys, found = np.array([x[0] for x in rows]), []
        chosen = np.flatnonzero(marks)
        for i in chosen[np.lexsort((start[chosen], keys[owner[chosen]]))].tolist():
            at = int(start[i])
            text = rows[owner[i]][1][at:at + int(count[i]) + LENGTH - 1]
            same = first.setdefault((int(anchor[i]), text), i)
            again = same != i and (keys[owner[same]], start[same]) != (keys[owner[i]], at)
            if same == i or again:
                found.append((int(anchor[i] >> np.uint64(1)), int(keys[owner[i]]), at, int(count[i]), None if again else text))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                                             ["anchor", "doc_id", "start", "n", "text"])


def equal_strings(flat: np.ndarray, at: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deep-shallow sorting of the strings that start at ``at``, within each ``group``.

    Returns the strings that have an equal one, and their class, both in order.
    ``flat`` ends with at least eight spare bytes.
    """
    words = np.ndarray((len(flat) - 7,), ">u8", flat.tobytes(), strides=(1,))
    item = np.arange(len(at))

    def refine(item: np.ndarray, group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort within groups by ``key`` and drop what is alone."""
        order = np.lexsort((key, group))
        item, group, key = item[order], group[order], key[order]
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (key[1:] != key[:-1])]) if len(item) else np.zeros(0, bool)
        group = np.cumsum(new)
        kept = np.bincount(group)[group] > 1 if len(item) else new
        return item[kept], group[kept]

    for depth in range(0, SHALLOW, 8):
        item, group = refine(item, group, words[at[item] + depth].astype(np.uint64))
    done_items, done_groups, shift = [], [], 0
    while len(item):
        # One level of all blind tries: where does each group branch first?
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        head = np.repeat(item[first], np.diff(np.append(first, len(item))))
        shared, open_ = np.full(len(item), LENGTH), np.ones(len(item), bool)
        for depth in range(SHALLOW, LENGTH, 8):
            left = np.flatnonzero(open_)
            differ = words[at[item[left]] + depth].astype(np.uint64) ^ words[at[head[left]] + depth].astype(np.uint64)
            hit = differ > 0
            byte = (differ[hit].astype(">u8").view(np.uint8).reshape(-1, 8) != 0).argmax(axis=1)
            shared[left[hit]] = np.minimum(LENGTH, depth + byte)
            open_[left[hit]] = False
        branch = np.minimum.reduceat(shared, first)
        branch = np.repeat(branch, np.diff(np.append(first, len(item))))
        equal = branch >= LENGTH
        done_items.append(item[equal])
        done_groups.append(group[equal] + shift)
        shift += int(group[-1]) + 1
        item, group, branch = item[~equal], group[~equal], branch[~equal]
        item, group = refine(item, group, flat[at[item] + branch])
    return (np.concatenate(done_items), np.concatenate(done_groups)) if done_items else (item, group)


def _repeats(rows: pa.Table) -> pa.RecordBatch:
    """The stretches of bytes that equal earlier strings, among runs that hold all strings with their anchors."""
    rows = rows.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    doc, start, count = (np.array(rows[c]) for c in ("doc_id", "start", "n"))
    data, (_, group) = rows["text"].to_pylist(), np.unique(np.array(rows["anchor"]), return_inverse=True)
    # Runs equal as a whole need no sorting, and neither does the only run left with its anchor.
    first: dict[tuple[int, bytes], int] = {}
    same = np.array([first.setdefault(x, i) for i, x in enumerate(zip(group.tolist(), data))])
    lead = same == np.arange(len(same))
    again = ~lead & ((doc != doc[same]) | (start != start[same]))
    whole = (doc[again], start[again], start[again] + count[again] + LENGTH - 1)
    kept = np.flatnonzero(lead & (np.bincount(group[lead])[group] > 1))
    parts = _sorted_repeats(doc[kept], start[kept], count[kept], [data[i] for i in kept], group[kept]) if len(kept) else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([a, b]), pa.int64()) for a, b in zip(whole, parts)], ["doc_id", "start", "stop"])


def _sorted_repeats(doc: np.ndarray, start: np.ndarray, count: np.ndarray, data: list[bytes], group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(id, start, stop) of the stretches found by sorting all strings of the runs."""
    flat = np.frombuffer(b"".join(data) + bytes(8), np.uint8)
    begin = np.cumsum([0, *map(len, data)])[:-1]
    row = np.repeat(np.arange(len(doc)), count)
    within = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    item, same = equal_strings(flat, begin[row] + within, group[row])
    place = start[row[item]] + within[item]
    order = np.lexsort((place, doc[row[item]], same))
    item, same, place = item[order], same[order], place[order]
    first = np.flatnonzero(np.concatenate([[True], same[1:] != same[:-1]])) if len(item) else item
    head = np.repeat(first, np.diff(np.append(first, len(item))))
    later = (doc[row[item]] != doc[row[item[head]]]) | (place != place[head]) if len(item) else np.zeros(0, bool)
    found = np.sort(item[later])
    new = np.flatnonzero(np.concatenate([[True], (np.diff(found) != 1) | (row[found[1:]] != row[found[:-1]])])) if len(found) else found
    last = np.append(new[1:], len(found)) - 1 if len(found) else found
    at = start[row[found[new]]] + within[found[new]]
    return doc[row[found[new]]], at, at + found[last] - found[new] + LENGTH


def _sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort one partition's strings, a block of anchors at a time."""
    table = [b for b in batches if b.num_rows]
    if not table:
        return
    table = pa.Table.from_batches(table)
    blocks = 1 + table.num_rows // BLOCK_ROWS
    block = np.array(table["anchor"]) % blocks
    for n in range(blocks):
        rows = table.take(pa.array(np.flatnonzero(block == n)))
        if rows.num_rows:
            yield _repeats(rows)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the marked stretches from each document's bytes."""
    for batch in slices(batches):
        out = []
        for key, text, starts, stops in zip(batch[0].to_pylist(), texts(batch[1]), *(c.to_pylist() for c in batch.columns[2:4])):
            data, kept, at, spans = text.encode("utf-8", "replace"), [], 0, 0
            for start, stop in sorted(zip(starts or (), stops or ())):
                if start > at or not spans:
                    kept.append(data[at:start])
                    spans += 1
                at = max(at, stop)
            left = b"".join([*kept, data[at:]])
            out.append((key, len(data), len(data) - len(left), spans, left))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (*[pa.int64()] * 4, pa.binary()))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every document; ``kept`` holds the bytes that stay."""
    spark = docs.sparkSession
    rows = ids_and_text(docs, id_col, text_col)
    owners = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sent = staged(rows.mapInArrow(_send(owners), SENT), "anchors")
    told = sent.where("owner >= 0").drop("slots").groupBy("owner").applyInPandas(mark_shared, "run long, owner int, marks binary")
    marked = staged(sent.join(told, ["run", "owner"], "left").select("run", "owner", "n", "unary", "rest", "slots", "marks")
                    .withColumn("unary", F.when(F.col("owner") == -1, F.col("unary"))).withColumn("rest", F.when(F.col("owner") == -1, F.col("rest")))
                    .groupBy("run").applyInPandas(_marked_documents, "marked_id long, runs int, marks binary"), "repeated-anchors").dropDuplicates(["marked_id"])
    strings = staged(rows.join(marked, F.col("doc_id") == F.col("marked_id")).select("doc_id", "text", "runs", "marks")
                     .mapInArrow(_strings, "anchor long, doc_id long, start long, n int, text binary"), "repeated-strings")
    known = strings.where("text IS NULL").select("doc_id", "start", (F.col("start") + F.col("n") + F.lit(LENGTH - 1)).alias("stop"))
    sorted_ = strings.where("text IS NOT NULL").repartition(owners, "anchor").mapInArrow(_sort, "doc_id long, start long, stop long")
    spans = known.unionByName(sorted_).groupBy(F.col("doc_id").alias("span_id")).agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    return (rows.join(spans, F.col("doc_id") == F.col("span_id"), "left").select("doc_id", "text", "starts", "stops")
            .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier text, and the digest of what stays."""
    return remove_repeats(read(spark, root, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
