"""Training sequences packed from documents by a grouping genetic algorithm.

Documents become pieces of at most ``capacity`` tokens; only longer documents
are cut, and their first piece takes the remainder. Pieces are dealt by a hash
into shards of about ``SHARD`` pieces, small enough for one task and large
enough that the last, half-empty sequence of each does not matter.

Each shard is packed by several islands. An island starts from best-fit
packings and breeds them: a child takes over whole, well-filled sequences of one
parent, drops the sequences of the other parent that hold the same pieces, and
best-fits the displaced pieces. After each epoch every island hands its best
packing to the next one; in the end the best packing of each shard counts.

Null and empty texts are documents of one token, the end mark. Rows that repeat
an id are packed as documents of their own.
"""

from __future__ import annotations

import os
import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtally.llm.common import ids_and_text, read, slices, staged, texts
from matchtally.llm.token_ids import TextEncoder

CAPACITY, END_ID, SHARD = 2048, 0, 20_000
ISLANDS, EPOCHS, GENERATIONS, PARENTS = 3, 2, 12, 4
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut(length: int, capacity: int) -> list[int]:
    """Where a document of ``length`` tokens is cut, both ends included; only its first piece may be short."""
    return [0, *range(length % capacity or capacity, length + 1, capacity)]


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The pieces of every document; the token ids themselves are reduced to a checksum."""
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = TextEncoder(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in slices(batches):
            rows = []
            for key, text in zip(batch[0].to_pylist(), texts(batch[1])):
                ids = encoder.encode(text).astype("<u4").tobytes() + end
                cuts = cut(len(ids) // 4, capacity)
                rows += [(key, n, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return ids_and_text(docs, "doc_id", "text").mapInArrow(tokenize, PIECE)


def best_fit(bins: list[list[int]], loose: list[int], size: list[int], capacity: int) -> list[list[int]]:
    """Put each loose piece, longest first, into the fullest sequence that has room for it."""
    room: dict[int, list[int]] = {}
    open_rooms = 0  # bit r is set when a sequence has r tokens left
    for n, b in enumerate(bins):
        left = capacity - sum([size[i] for i in b])
        if left:
            room.setdefault(left, []).append(n)
            open_rooms |= 1 << left
    for i in sorted(loose, key=size.__getitem__, reverse=True):
        fits = open_rooms >> size[i]
        if fits:
            left = size[i] + (fits & -fits).bit_length() - 1
            n = room[left].pop()
            if not room[left]:
                open_rooms ^= 1 << left
            bins[n].append(i)
            left -= size[i]
        else:
            n, left = len(bins), capacity - size[i]
            bins.append([i])
        if left:
            room.setdefault(left, []).append(n)
            open_rooms |= 1 << left
    return bins


def fitness(bins: list[list[int]], size: list[int], capacity: int) -> tuple[int, float]:
    """Fewer sequences first, then the fuller ones among them."""
    return -len(bins), sum([(sum([size[i] for i in b]) / capacity) ** 2 for b in bins])


def cross(mine: list[list[int]], other: list[list[int]], size: list[int], capacity: int, draw: random.Random) -> list[list[int]]:
    """A child with a random stretch of the other parent's fullest sequences."""
    ranked = sorted(other, key=lambda b: sum([size[i] for i in b]), reverse=True)
    half = max(1, len(ranked) // 2)
    start = draw.randrange(half)
    injected = ranked[start:start + draw.randint(1, half)]
    taken = {i for b in injected for i in b}
    kept = sorted([list(b) for b in mine if taken.isdisjoint(b)], key=lambda b: sum([size[i] for i in b]), reverse=True)
    # The emptiest sequences are dissolved too, so their pieces can fill gaps elsewhere.
    del kept[max(0, len(kept) - draw.randint(1, 20)):]
    placed = taken.union(*kept)
    loose = [i for i in range(len(size)) if i not in placed]
    return best_fit([list(b) for b in injected] + kept, loose, size, capacity)


def evolve(size: list[int], capacity: int, seeds: list[list[list[int]]], draw: random.Random, generations: int = GENERATIONS) -> list[list[int]]:
    """The best packing an island finds, starting from ``seeds`` and fresh best-fit packings."""
    least = max(-(-sum(size) // capacity), sum([2 * s > capacity for s in size]))
    score = lambda bins: fitness(bins, size, capacity)
    group = [[list(b) for b in s] for s in seeds]
    while len(group) < PARENTS:
        first = draw.sample(range(len(size)), len(size) // 10 * (len(group) > 0))
        begun = best_fit([], first, size, capacity)
        chosen = set(first)
        group.append(best_fit(begun, [i for i in range(len(size)) if i not in chosen], size, capacity))
        if len(group[-1]) == least:
            return group[-1]
    group.sort(key=score, reverse=True)
    for _ in range(generations):
        if len(group[0]) == least:
            break
        a, b = draw.sample(range(PARENTS), 2)
        child = cross(group[a], group[b], size, capacity, draw)
        if score(child) > score(group[-1]):
            group[-1] = child
            group.sort(key=score, reverse=True)
    return group[0]


def _as_bins(owner: list[int]) -> list[list[int]]:
    bins: list[list[int]] = [[] for _ in range(max(owner) + 1)]
    for i, n in enumerate(owner):
        bins[n].append(i)
    return bins


def _epoch(capacity: int, epoch: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            for row in batch.to_pylist():
                seeds = [_as_bins(x) for x in (row["own"], row["guest"]) if x]
                best = evolve(row["sizes"], capacity, seeds, random.Random(f"{row['shard']}/{row['island']}/{epoch}"))
                owner = [0] * len(row["sizes"])
                for n, b in enumerate(best):
                    for i in b:
                        owner[i] = n
                yield pa.RecordBatch.from_pylist([{"shard": row["shard"], "island": row["island"], "sizes": row["sizes"], "own": owner,
                                                   "rank": -len(best) + fitness(best, row["sizes"], capacity)[1] / (len(best) + 1)}],
                                                 pa.schema([("shard", pa.int64()), ("island", pa.int32()), ("sizes", pa.list_(pa.int32())), ("own", pa.list_(pa.int32())), ("rank", pa.float64())]))
    return run


def pack(items: DataFrame, capacity: int = CAPACITY, shard: int = SHARD) -> DataFrame:
    """``items`` (with a ``length`` of at most ``capacity``) with their ``sequence_id`` and gapless ``offset``."""
    items = staged(items, "pieces")
    shards = max(1, round(items.count() / shard))
    columns = items.columns
    # Bounded groups: a shard holds about ``shard`` pieces, whatever the ids are.
    dealt = staged(items.groupBy(F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(shards)).alias("shard"))
                   .agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("items")), "shards")
    state = (dealt.select("shard", F.transform("items", lambda x: x["length"].cast("int")).alias("sizes"), F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"))
             .withColumns({"own": F.lit(None).cast("array<int>"), "guest": F.lit(None).cast("array<int>")}))
    for epoch in range(EPOCHS):
        evolved = staged(state.repartition(shards * ISLANDS, "shard", "island").mapInArrow(_epoch(capacity, epoch), "shard long, island int, sizes array<int>, own array<int>, rank double"), "islands")
        guests = evolved.select("shard", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("own").alias("guest"))
        state = evolved.drop("rank").join(guests, ["shard", "island"])
    best = evolved.groupBy("shard").agg(F.max_by("own", F.struct("rank", "island")).alias("own"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            rows = pa.RecordBatch.from_struct_array(batch["items"].flatten())
            owner, length = np.array(batch["own"].flatten()), np.array(rows["length"])
            order = np.argsort(owner, kind="stable")
            ends = np.cumsum(length[order])
            begins = ends - length[order]
            first = np.searchsorted(owner[order], owner[order])
            offset = np.empty(len(owner), np.int64)
            offset[order] = begins - begins[first]
            sequence = owner.astype(np.int64) + (batch["shard"][0].as_py() << 32)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(sequence), pa.array(offset)], [*columns, "sequence_id", "offset"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema)
    return dealt.join(best, "shard").mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most ``capacity`` tokens."""
    return pack(pieces(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), capacity), capacity)


def run_packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into as few 2048-token sequences as the search finds."""
    return pack_documents(read(spark, root, "documents"))
