"""Near copies of documents by ProbMinHash signatures over weighted word shingles.

A shingle is five successive words, lower case; it weighs 1 + ln(its count) in
the document. Shorter texts are one shingle. For the signature, every shingle
sends points to random registers at the times of a Poisson process with its
weight as rate, and each register keeps the shingle whose point came first. Two
documents agree in a register with the probability Jaccard similarity of their
weighted shingles. A shingle stops as soon as its next point would come after
the last register was taken, so most send one point only.

Registers are banded; documents that share a band are candidates. Pairs within
a band are not listed at first. Instead, each band elects ``LEADERS`` members that
share most with others (in a group of edited copies, the text they were made from),
and every member is compared with them on all its shingles. That settles most bands:
their members are then in one class.

Members of the other bands are compared with each other, in blocks of at most
``BLOCK`` documents, a pair of blocks to a task. A document goes there as a row of
bits, one for each group of its shingles, set if their number is odd. Two documents
have at least as many shingles that only one of them holds as they have different
bits. Let P and Q be the shares of two documents' weight that lies on common
shingles. Their similarity is at most min(P, Q), and at most the mean of P / (2 - P)
and Q / (2 - Q), which limits those shingles. Only pairs of different classes within
that limit leave the task and are compared on all shingles, and none that is alike is
missed. Classes are the connected components of pairs with a similarity of at least
``threshold``.

Texts with equal shingles are one candidate, however many there are, so rows that
repeat an id or have none are judged by their own text. A class is named by its
smallest id, or null if none of its rows has one. A text without words is alone in
its class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtally.llm.common import ids_and_text, read, slices, staged, texts
from matchtally.operators.components import connected_components

WORDS, BANDS, ROWS, THRESHOLD, LEADERS = 5, 20, 5, 0.8, 2
SLOTS, PAGE = 2 ** 26, 2 ** 15  # bits of the bitmap of candidates, and of each of its pages as Spark builds them
BLOCK = 4096  # documents of a band that one task compares with as many others
_draw = np.random.default_rng(20)
BYTE = _draw.integers(1, 2 ** 64, 256, np.uint64)
PLACE = _draw.integers(1, 2 ** 63, 1024, np.uint64) * np.uint64(2) + np.uint64(1)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(items: list[str], words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, shingle hash, count) of all distinct shingles, by text and hash."""
    data = [b" " + x.lower().encode("utf-8", "replace") for x in items]
    flat = np.frombuffer(b"".join(data), np.uint8)
    space = SPACE[flat]
    first = np.flatnonzero(~space[1:] & space[:-1]) + 1 if len(flat) else np.zeros(0, np.int64)
    if not len(first):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    word = np.cumsum(np.bincount(first, minlength=len(flat))) - 1
    within = (np.arange(len(flat)) - first[np.maximum(word, 0)]) & 1023
    letter = np.where(space, np.uint64(0), BYTE[flat] * PLACE[within])
    hashes = mix(np.add.reduceat(letter, first))
    owner = np.searchsorted(np.cumsum([len(x) for x in data]), first, side="right")
    size = np.bincount(owner, minlength=len(items))
    # A shingle starts at each word that has enough words after it, or at the first word of a short text.
    rank = np.arange(len(owner)) - (np.cumsum(size) - size)[owner]
    start = np.flatnonzero(rank <= np.maximum(0, size[owner] - words))
    value = np.zeros(len(start), np.uint64)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    for n in range(words):
        inside = rank[start] + n < size[owner[start]]
        value = mix(value + np.where(inside, padded[start + n], np.uint64(0)) + np.uint64(n + 1))
    owner = owner[start]
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])]))
    return owner[new], value[new], np.diff(np.append(new, len(owner)))


def weight(count: np.ndarray) -> np.ndarray:
    return 1 + np.log(count)


def signatures(owner: np.ndarray, value: np.ndarray, rate: np.ndarray, n: int, registers: int) -> np.ndarray:
    """The shingle that reached each register first, for ``n`` texts."""
    first, winner = np.full(n * registers, np.inf), np.zeros(n * registers, np.uint64)
    time, turn = np.zeros(len(owner)), 0
    while len(owner):
        turn += 1
        seed = mix(value + np.uint64(turn * 0x9E3779B97F4A7C15 % 2 ** 64))
        time = time - np.log1p(-(seed >> np.uint64(11)).astype(float) / 2 ** 53) / rate
        place = owner * registers + (mix(seed) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, place, time)
        won = first[place] == time
        winner[place[won]] = value[won]
        open_ = time < first.reshape(n, registers).max(axis=1)[owner]
        owner, value, rate, time = owner[open_], value[open_], rate[open_], time[open_]
    return winner.reshape(n, registers)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The probability Jaccard similarity of two weighted sets, each as (sorted values, weights)."""
    union = np.union1d(a[0], b[0])
    x, y = np.zeros(len(union)), np.zeros(len(union))
    x[np.searchsorted(union, a[0])] = a[1]
    y[np.searchsorted(union, b[0])] = b[1]
    kinds, times = np.unique(np.column_stack([x, y])[(x > 0) & (y > 0)], axis=0, return_counts=True)
    return float(sum(n / np.maximum(x / p, y / q).sum() for (p, q), n in zip(kinds, times)))


def bags(owner: np.ndarray, value: np.ndarray, count: np.ndarray, n: int) -> np.ndarray:
    """A hash of each text's shingles and their counts."""
    bag = np.zeros(n, np.uint64)
    np.add.at(bag, owner, mix(value + count.astype(np.uint64)))
    return bag.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 100):
        owner, value, count = shingles(texts(batch[1]))
        signed = signatures(owner, value, weight(count), batch.num_rows, BANDS * ROWS)
        bands = np.zeros((batch.num_rows, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for row in range(ROWS):
            bands = mix(bands + signed[:, row::ROWS])
        known = np.bincount(owner, minlength=batch.num_rows) > 0
        keys = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), pa.array(bands.ravel().view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch[0], pa.array(bags(owner, value, count, batch.num_rows), mask=~known), keys], ["doc_id", "bag", "bands"])


def _slot(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS))


def _marked(ids: DataFrame, key: str) -> Broadcast:
    """A bitmap of ``SLOTS`` bits with the slot of every id set: a fixed 8 MB, however many ids there are."""
    bits = np.zeros((SLOTS // PAGE, PAGE // 8), np.uint8)
    pages = ids.select(_slot(key).alias("slot")).groupBy(F.expr(f"slot DIV {PAGE}").alias("page")).agg(F.bitmap_construct_agg(F.col("slot") % PAGE).alias("bits"))
    for page, found in pages.collect():
        bits[page] = np.frombuffer(found, np.uint8)
    return ids.sparkSession.sparkContext.broadcast(bits.ravel())


def _sets(marked: Broadcast):
    """The shingles of documents in marked slots, cut to 32 bits, and their counts unless all are one."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 100):
            slot = batch["slot"].to_numpy()
            batch = batch.filter(pa.array((marked.value[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1))
            if not batch.num_rows:
                continue
            owner, whole, count = shingles(texts(batch["text"]))
            cut = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            value = (whole >> np.uint64(32)).astype("<u4")  # still sorted
            rows = [(value[a:b].tobytes(), b"" if (count[a:b] == 1).all() else count[a:b].astype("<u4").tobytes()) for a, b in zip(cut, cut[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(bags(owner, whole, count, batch.num_rows)), *(pa.array(x, pa.binary()) for x in zip(*rows))], ["node", "shingles", "counts"])
    return sets


def _weighted(values: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(values, "<u4")
    return found, weight(np.frombuffer(counts, "<u4")) if counts else np.ones(len(found))


def _compare(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            like = [similarity(_weighted(a, m), _weighted(b, n)) >= threshold for a, m, b, n in zip(*(batch[c].to_pylist() for c in ("a_s", "a_c", "b_s", "b_c")))]
            yield pa.RecordBatch.from_arrays([batch["u"], batch["v"]], ["u", "v"]).filter(pa.array(like, pa.bool_()))
    return compare


def _odd_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's weight and, for groups of its shingles by their last bits, whether their number is odd."""
    for batch in slices(batches):
        bits, total = [], []
        for values, counts in zip(batch["shingles"].to_pylist(), batch["counts"].to_pylist()):
            value, mass = _weighted(values, counts)
            width = max(256, 1 << (4 * len(value) - 1).bit_length())
            bits.append(np.packbits(np.bincount(value & (width - 1), minlength=width).astype(np.uint8) & 1).tobytes())
            total.append(float(mass.sum()))
        yield pa.RecordBatch.from_arrays([batch["node"], pa.array(total, pa.float64()), pa.array(bits, pa.binary())], ["node", "weight", "bits"])


def _by_width(rows: pd.DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, their bits as a matrix of 64-bit words) for every width among ``rows``."""
    width = rows.bits.str.len().to_numpy()
    return [(at, np.frombuffer(b"".join(rows.bits.iloc[at]), np.uint64).reshape(len(at), -1)) for w in np.unique(width) for at in [np.flatnonzero(width == w)]]


def _narrowed(bits: np.ndarray, words: int) -> np.ndarray:
    """The bits for fewer, larger groups of shingles, one word of all documents after the other."""
    while bits.shape[1] > words:
        half = bits.shape[1] // 2
        bits = bits[:, :half] ^ bits[:, half:]
    return np.ascontiguousarray(bits.T)


def likely_pairs(x: pd.DataFrame, y: pd.DataFrame, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Nodes of ``x`` and ``y`` (node, class, weight, bits) of different classes that may be alike."""
    ends = lambda share: (1 - share) / (1 + share)
    most, least = 1 - threshold, max(0.0, ends(min(1.0, 2 * threshold - ends(1 - threshold))))
    node, kind, weight_ = ([t[c].to_numpy() for t in (x, y)] for c in ("node", "class", "weight"))
    others = _by_width(y)
    for here, a in _by_width(x):
        for there, b in others:
            words = min(a.shape[1], b.shape[1])
            left, right = _narrowed(a, words), _narrowed(b, words)
            for start in range(0, len(here), 64):
                rows = here[start:start + 64]
                apart = np.zeros((len(rows), len(there)), np.int32)
                for one, other in zip(left[:, start:start + 64], right):
                    apart += np.bitwise_count(one[:, None] ^ other)
                p, q = weight_[0][rows][:, None], weight_[1][there]
                # A little more than the exact limit makes up for rounding.
                likely = (apart <= most * np.maximum(p, q) + least * np.minimum(p, q) + 1e-6) & (kind[0][rows][:, None] != kind[1][there])
                i, j = np.nonzero(likely)
                yield node[0][rows[i]], node[1][there[j]]


def _meet(threshold: float):
    """The likely pairs of each band in a task: between its two blocks, or within its only one."""
    def meet(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((2, 0), np.int64)]
        for _, band in rows.groupby("band"):
            x, y = (band, band) if key[1] == key[2] else (band[band.part == key[1]], band[band.part == key[2]])
            found += [np.stack([np.maximum(u, v), np.minimum(u, v)]) for u, v in likely_pairs(x, y, threshold)]
        u, v = np.unique(np.concatenate(found, axis=1), axis=1)
        return pd.DataFrame({"u": u, "v": v})
    return meet


def _unsettled_pairs(members: DataFrame, sets: DataFrame, classes: DataFrame | None, threshold: float) -> DataFrame:
    """Pairs ``u, v`` of different classes that may be alike, among members of bands that the leaders left in several classes."""
    known = members.select("band", "node")
    known = known.withColumn("class", F.col("node")) if classes is None else known.join(classes, "node", "left").select("band", "node", F.coalesce("component", "node").alias("class"))
    known = staged(known, "band-classes")
    split = (known.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("class").alias("low"), F.max("class").alias("high"))
             .where("n > 2 AND low != high").select("band", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts")))
    open_ = staged(known.join(split, "band"), "unsettled")
    bits = staged(sets.join(open_, "node", "left_semi").mapInArrow(_odd_bits, "node long, weight double, bits binary"), "odd-bits")
    # Small bands share tasks; each block of a large one meets every other block.
    shared = F.pmod(F.xxhash64("band"), F.lit(max(1, open_.count() // BLOCK)))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    sent = (open_.withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int")).withColumn("other", other)
            .select(F.when(F.col("parts") == 1, shared).otherwise(F.col("band")).alias("place"), F.least("part", "other").alias("one"),
                    F.greatest("part", "other").alias("two"), "part", "band", "node", "class"))
    return sent.join(bits, "node").groupBy("place", "one", "two").applyInPandas(_meet(threshold), "u long, v long").distinct()


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, class_id, kept`` for every document; a class is named by its smallest id, which stays."""
    rows = ids_and_text(docs, id_col, text_col)
    signed = staged(rows.mapInArrow(_sign, "doc_id long, bag long, bands array<long>"), "signatures")
    # Texts with equal shingles are one node, named by the hash of these; the text of its smallest id stands for it.
    nodes = signed.where("bag IS NOT NULL").groupBy(F.col("bag").alias("node")).agg(F.min("doc_id").alias("doc_id"), F.min("bands").alias("bands"))
    banded = nodes.select("node", "doc_id", F.explode(F.array_distinct("bands")).alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = staged(banded.join(shared, "band"), "bands")
    # How much a document shares with others; documents alike share many large bands.
    centre = members.groupBy("node").agg(F.sum("n").alias("centre"), F.min("doc_id").alias("doc_id"))
    members = staged(members.select("band", "node").join(centre.drop("doc_id"), "node"), "bands")
    # The bitmap spares nearly all other texts the shuffle; the join then settles which texts really take part.
    marked = rows.withColumn("slot", _slot("doc_id")).mapInArrow(_sets(_marked(centre, "doc_id")), "node long, shingles binary, counts binary")
    sets = staged(marked.join(centre, "node", "left_semi").dropDuplicates(["node"]), "shingles")
    side = lambda key, name: sets.select(F.col("node").alias(key), F.col("shingles").alias(f"{name}_s"), F.col("counts").alias(f"{name}_c"))
    share = F.pmod(F.xxhash64("node"), F.lit(LEADERS))
    leaders = members.groupBy("band", share).agg(F.max_by("node", F.struct("centre", -F.col("node"))).alias("leader")).select("band", "leader")
    pairs = (members.join(leaders, "band").where("node != leader")
             .select(F.greatest("node", "leader").alias("u"), F.least("node", "leader").alias("v")).distinct())
    alike = lambda pairs: staged(pairs.join(side("u", "a"), "u").join(side("v", "b"), "v").mapInArrow(_compare(threshold), "u long, v long"), "links")
    links = alike(pairs)
    classes = None if links.isEmpty() else connected_components(links)
    more = alike(_unsettled_pairs(members, sets, classes, threshold))
    if not more.isEmpty():
        # The classes so far replace their links, so only the new links are left to follow.
        stars = links.limit(0) if classes is None else classes.select(F.col("node").alias("u"), F.col("component").alias("v")).where("u != v")
        classes = connected_components(stars.unionByName(more))
    grouped = nodes.select("node", "doc_id")
    grouped = grouped.withColumn("class", F.col("node")) if classes is None else grouped.join(classes, "node", "left").withColumn("class", F.coalesce("component", "node"))
    names = grouped.groupBy("class").agg(F.min("doc_id").alias("class_id"))
    named = grouped.join(names, "class").select(F.col("node").alias("bag"), "class_id")
    found = signed.select("doc_id", "bag").join(named, "bag", "left").select("doc_id", F.when(F.col("bag").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def run_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies every document belongs to."""
    return near_copies(read(spark, root, "documents"))
