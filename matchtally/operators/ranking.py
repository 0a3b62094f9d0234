"""Orderings, positions and per-group top-k lists.

Positions over a whole result use a global sort (range partitioning, no single
task, see ``sequence.scan``); per-group top-k lists are two-phase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchtally.operators.sequence import scan


def top_k(df: DataFrame, group: list[str], order: list[Column], k: int | None, name: str = "rank",
          buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group in the given order, with a 1-based rank.

    Two phases: the top ``k`` of each (group, hash bucket) first, then of each
    group over those candidates, so a group with a large share of the rows is
    ranked by ``buckets`` tasks and the final window sees at most
    ``k * buckets`` rows per group. With ``k=None`` every row is ranked.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    if k is None:
        return df.withColumn(name, F.row_number().over(w))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))
    w1 = Window.partitionBy(*group, "_bucket").orderBy(*order)
    candidates = (
        df.withColumn("_bucket", salt).withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
        .drop("_bucket", "_r")
    )
    return candidates.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def ranked_pairs(pairs: DataFrame) -> DataFrame:
    """Pair counters numbered by namespace, character, ally+enemy matches descending, partner."""
    encounters = F.col("ally_match_total") + F.col("enemy_match_total")
    order = [F.col("namespace").asc(), F.col("pokemon").asc(), encounters.desc(), F.col("pokemon2").asc()]
    out = scan(pairs, order, carry=[], position="position")
    return out.select(
        "position", "namespace", "pokemon", "pokemon2", "time", "measure_name",
        "ally_win_total", "ally_match_total", "enemy_win_total", "enemy_match_total",
    )
