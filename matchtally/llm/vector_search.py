"""Nearest neighbours by multiprobe hashing with random projections.

A table hashes a vector by ``PROJECTIONS`` random directions cut into steps of
one width, so near vectors tend to fall into the same bucket. Instead of more
tables, a query also visits the buckets next to its own: those reached by
crossing the closest boundaries first, as they most likely hold neighbours. The
candidates of all tables are merged and ranked by their exact distance.

The width and the number of probes are set on a sample of at most ``SAMPLE``
vectors, so that the neighbours within the sample are found with a recall of
``RECALL``; every vector is indexed. Index rows are grouped into blocks of
bounded size, and a bucket that outgrows its block is split, so a dense region
costs more tasks, not larger ones. Equal vectors are one entry with the smallest
ids it can need. A query that finds too few candidates is compared with all
vectors, block by block.

Vectors that are null, zero, or hold null or non-finite components take no part.
Vectors whose length differs from the most common one in the sample do not either.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtally.llm.common import read, staged

TABLES, PROJECTIONS, SAMPLE, RECALL, BLOCK, MOST_PROBES = 12, 8, 4000, 0.96, 20_000, 512


@dataclass
class Hashing:
    """Random projections: bucket of ``x`` in table ``t`` is floor((x @ a[t] + b[t]) / width)."""

    a: np.ndarray
    b: np.ndarray
    width: float
    probes: int

    @classmethod
    def drawn(cls, dims: int, width: float, probes: int, seed: int = 11) -> Hashing:
        rng = np.random.default_rng(seed)
        return cls(rng.normal(size=(TABLES, dims, PROJECTIONS)), rng.random((TABLES, PROJECTIONS)), width, probes)

    def places(self, x: np.ndarray) -> np.ndarray:
        """Positions in units of the width, (tables, rows, projections)."""
        return np.einsum("nd,tdm->tnm", x, self.a) / self.width + self.b[:, None, :]


def bucket_keys(steps: np.ndarray, table: np.ndarray | int) -> np.ndarray:
    """One 64-bit key per row of whole steps."""
    key = np.asarray(table, np.int64) + np.zeros(steps.shape[:-1], np.int64) + 1
    for n in range(steps.shape[-1]):
        key = (key ^ steps[..., n].astype(np.int64)) * np.int64(0x100000001B3)
        key ^= (key >> np.int64(29))
    return key


def perturbations(costs: np.ndarray, probes: int) -> list[list[int]]:
    """The cheapest sets of boundary crossings, by total squared distance; the empty set comes first.

    ``costs[i]`` is the cost of crossing boundary i; i and i + m are the two
    sides of one direction and never crossed together.
    """
    order, m = np.argsort(costs, kind="stable").tolist(), len(costs) // 2
    found, heap = [[]], [(float(costs[order[0]]), (0,))]
    while heap and len(found) < probes:
        cost, chosen = heapq.heappop(heap)
        if len({order[i] % m for i in chosen}) == len(chosen):
            found.append([order[i] for i in chosen])
        last = chosen[-1]
        if last + 1 < len(order):
            more = float(costs[order[last + 1]])
            heapq.heappush(heap, (cost + more, (*chosen, last + 1)))
            heapq.heappush(heap, (cost + more - float(costs[order[last]]), (*chosen[:-1], last + 1)))
    return found


def probe_keys(hashing: Hashing, x: np.ndarray) -> np.ndarray:
    """The buckets each row visits, (rows, tables, probes), likeliest first."""
    places = hashing.places(x)
    steps, rest = np.floor(places), places - np.floor(places)
    costs = np.concatenate([rest, 1 - rest], axis=2) ** 2
    visits = np.repeat(steps[:, :, None, :], hashing.probes, axis=2)
    for t in range(len(places)):
        for n in range(len(x)):
            for p, crossed in enumerate(perturbations(costs[t, n], hashing.probes)):
                for i in crossed:
                    visits[t, n, p, i % PROJECTIONS] += 1 if i >= PROJECTIONS else -1
    return np.stack([bucket_keys(v, t) for t, v in enumerate(visits)], axis=1)


def nearest(x: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(((x - query) ** 2).sum(axis=1))


def fit(sample: np.ndarray, k: int) -> Hashing:
    """Width and probes that find the sample's own neighbours with the wanted recall."""
    queries = sample[:: max(1, len(sample) // 60)]
    distances = np.stack([nearest(sample, q) for q in queries])
    width = float(np.median(distances)) * 1.06 or 1.0
    hashing = Hashing.drawn(sample.shape[1], width, MOST_PROBES)
    keys = np.stack([bucket_keys(p, t) for t, p in enumerate(np.floor(hashing.places(sample)))])
    visits, true = probe_keys(hashing, queries), np.argsort(distances, axis=1, kind="stable")[:, :k + 1]
    # For each true neighbour, the first probe that meets it in any table.
    first = np.array([min(np.append(np.flatnonzero(visits[q, t] == keys[t, v]), MOST_PROBES)[0] for t in range(TABLES)) for q in range(len(queries)) for v in true[q]])
    hashing.probes = next((p for p in (4, 8, 16, 32, 64, 128, 256) if (first < p).mean() >= RECALL), MOST_PROBES)
    return hashing


def _distinct(most: int):
    """Each task's distinct vectors with their ``most`` smallest ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, list[int]] = {}
        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.list_(pa.int64()))], ["vector", "ids"])
        for batch in batches:
            for key, x in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                ids = seen.setdefault(np.array(x, "<f8").tobytes(), [])
                ids.append(key)
                if len(ids) > 4 * most:
                    ids[:] = sorted(ids)[:most]
            if len(seen) >= 20_000:
                yield out()
                seen.clear()
        if seen:
            yield out()
    return run


def _rows(vectors: pd.Series | list) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), "<f8").reshape(len(vectors), -1)


def _search(k: int, everything: bool):
    """The ``k`` nearest ids of each query among one block's vectors in the buckets it visits."""
    def run(_: tuple, index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int, float]] = []
        if len(index) and len(queries):
            index = index.sort_values("bucket", kind="stable")
            keys, x, ids = index.bucket.to_numpy(), _rows(list(index.vector)), index.ids.tolist()
            same = pd.factorize(index.vector)[0]
            for query, vector, visits in zip(queries.query_id, queries.vector, queries.buckets):
                if everything:
                    near = np.arange(len(x))
                else:
                    lo, hi = np.searchsorted(keys, visits, "left"), np.searchsorted(keys, visits, "right")
                    near = np.concatenate([np.arange(a, b) for a, b in zip(lo, hi)]) if (hi > lo).any() else np.zeros(0, np.int64)
                if not len(near):
                    continue
                near = near[np.unique(same[near], return_index=True)[1]]  # a vector may be met through several tables
                distance = nearest(x[near], np.frombuffer(vector, "<f8"))
                if len(near) > k + 1:
                    keep = distance <= np.partition(distance, k)[k]  # ties at the end stay for the ids to settle
                    near, distance = near[keep], distance[keep]
                pairs = sorted((d, i) for n, d in zip(near, distance) for i in ids[n] if i != query)[:k]
                found += [(query, i, d) for d, i in pairs]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})
    return run


def _best(found: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` nearest of all candidates, as a sorted array; a query has a bounded number of them."""
    return (found.distinct().groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(F.struct("score", "vec_id"))), 1, k).alias("near")))


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score`` for the rows where ``queries`` holds, searched among all other rows."""
    x = F.col(vector_col).cast("array<double>")
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))
    rows = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), x.alias("x"), queries.alias("asked"))
            .where(F.col("x").isNotNull() & F.col("vec_id").isNotNull() & F.forall("x", finite) & F.exists("x", lambda v: v != 0)))
    drawn = [r.x for r in rows.select("vec_id", "x").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()]
    schema = "query_id long, rank int, vec_id long, score double"
    if not drawn:
        return vectors.sparkSession.createDataFrame([], schema)
    dims = Counter(map(len, drawn)).most_common(1)[0][0]
    rows = rows.where(F.size("x") == dims)
    hashing = fit(np.unique(np.array([v for v in drawn if len(v) == dims]), axis=0), k)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.stack([bucket_keys(p, t) for t, p in enumerate(np.floor(hashing.places(_rows(batch[0].to_pylist()))))]) if batch.num_rows else []
            for t, key in enumerate(keys):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), t, np.int32)), pa.array(key), *batch.columns], ["tab", "bucket", "vector", "ids"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 50):
                part = batch.slice(start, 50)
                x = np.array(part[1].to_pylist())
                visits = probe_keys(hashing, x)
                yield pa.RecordBatch.from_arrays([part[0], pa.array([v.astype("<f8").tobytes() for v in x], pa.binary()), pa.array([list(v.ravel()) for v in visits], pa.list_(pa.int64()))],
                                                 ["query_id", "vector", "visits"])

    entries = (rows.select("vec_id", "x").mapInArrow(_distinct(k + 1), "vector binary, ids array<long>").groupBy("vector")
               .agg(F.slice(F.array_sort(F.flatten(F.collect_list("ids"))), 1, k + 1).alias("ids")))
    entries = staged(entries.mapInArrow(index, "tab int, bucket long, vector binary, ids array<long>"), "vector-index")
    asked = staged(rows.where("asked").select("vec_id", "x").repartition(F.col("vec_id")).mapInArrow(ask, "query_id long, vector binary, visits array<long>"), "vector-queries")
    blocks = max(1, -(-entries.count() // BLOCK))
    block = lambda bucket: F.pmod(F.xxhash64(bucket), F.lit(blocks))
    # A block far over the mean holds a dense bucket; its entries are dealt to several parts, and its queries go to all.
    parts = (entries.groupBy(block("bucket").alias("block")).agg(F.count(F.lit(1)).alias("n"))
             .select("block", F.ceil(F.col("n") / (2 * BLOCK)).cast("int").alias("parts")))
    indexed = (entries.withColumn("block", block("bucket")).join(parts, "block")
               .select("block", F.pmod(F.xxhash64("vector"), "parts").cast("int").alias("part"), "tab", "bucket", "vector", "ids"))
    visits = (asked.select("query_id", "vector", F.explode("visits").alias("bucket")).withColumn("block", block("bucket"))
              .groupBy("query_id", "block").agg(F.collect_list("bucket").alias("buckets")))
    sent = lambda q: q.join(parts, "block").select("block", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "query_id", "vector", "buckets")
    visits = sent(visits.join(asked.select("query_id", "vector"), "query_id"))
    out = "query_id long, vec_id long, score double"
    found = _best(indexed.select("block", "part", "bucket", "vector", "ids").groupBy("block", "part").cogroup(visits.groupBy("block", "part")).applyInPandas(_search(k, False), out), k)
    found = staged(found, "neighbours")
    short = asked.select("query_id", "vector").join(found.where(F.size("near") == k), "query_id", "left_anti")
    whole = sent(short.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))).withColumn("buckets", F.array().cast("array<long>"))) if not short.isEmpty() else None
    if whole is not None:
        rest = _best(indexed.where("tab = 0").select("block", "part", "bucket", "vector", "ids").groupBy("block", "part").cogroup(whole.groupBy("block", "part")).applyInPandas(_search(k, True), out), k)
        found = found.where(F.size("near") == k).unionByName(rest)
    return found.select("query_id", F.posexplode("near").alias("pos", "x")).select("query_id", (F.col("pos") + 1).alias("rank"), "x.vec_id", "x.score")


def run_nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest_neighbours(read(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
