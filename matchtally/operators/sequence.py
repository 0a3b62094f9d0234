"""Order-dependent computations without one task per group.

A window partitioned by player or namespace sends the whole group to one task,
which a hot key (one player or namespace with a large share of the rows)
would overload. These helpers instead sort the rows globally (Spark range
partitioning splits a hot key over many tasks) and carry state across
partition boundaries with a table that has one row per partition:

* ``scan`` numbers the rows (1-based, global) and gives each row the values of
  the previous row in the order, also across partition boundaries;
* ``prefix_sum`` adds a running total of a column in the same order.

Each partition is processed by a window over that partition alone, whose size
Spark's range partitioner balances.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchtally.session import checkpoint_root

PID, IDX = "_pid", "_idx"


def _sorted(df: DataFrame, order: list[Column]) -> DataFrame:
    # Several branches read the sorted rows and meet on the partition number, so the
    # rows are written once with it; sorting anew could place them differently.
    checkpoint_root(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn(PID, F.spark_partition_id()).checkpoint()
    w = Window.partitionBy(PID).orderBy(*order)
    return sorted_df.withColumn(IDX, F.row_number().over(w))


def scan(df: DataFrame, order: list[Column], carry: list[str], position: str = "pos") -> DataFrame:
    """Rows with a global 1-based ``position`` and ``prev_<c>`` for each ``c`` in ``carry``.

    ``prev_<c>`` is NULL on the first row of the whole order.
    """
    s = _sorted(df, order)
    w = Window.partitionBy(PID).orderBy(IDX)
    s = s.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in carry])
    sizes = s.groupBy(PID).agg(F.count(F.lit(1)).alias("_n"), F.max(IDX).alias("_last"))
    last_rows = s.join(sizes.select(PID, "_last"), PID).where(F.col(IDX) == F.col("_last"))
    boundary = last_rows.select((F.col(PID) + 1).alias(PID), *[F.col(c).alias(f"_b_{c}") for c in carry])
    offsets = sizes.select(
        PID, F.coalesce(F.sum("_n").over(Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0)).alias("_off")
    )
    s = s.join(F.broadcast(offsets), PID).join(F.broadcast(boundary), PID, "left")
    fixed = [
        F.when(F.col(IDX) == 1, F.col(f"_b_{c}")).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}") for c in carry
    ]
    keep = [c for c in df.columns]
    return s.select(*keep, (F.col("_off") + F.col(IDX)).cast("long").alias(position), *fixed)


def prefix_sum(df: DataFrame, order: list[Column], value: str, name: str) -> DataFrame:
    """Rows with ``name`` = running total of ``value`` up to and including the row, in ``order``."""
    s = _sorted(df, order)
    w = Window.partitionBy(PID).orderBy(IDX).rowsBetween(Window.unboundedPreceding, 0)
    s = s.withColumn("_local", F.sum(value).over(w))
    totals = s.groupBy(PID).agg(F.sum(value).alias("_t"))
    offsets = totals.select(
        PID, F.coalesce(F.sum("_t").over(Window.orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0)).alias("_off")
    )
    s = s.join(F.broadcast(offsets), PID)
    return s.select(*df.columns, (F.col("_off") + F.col("_local")).alias(name))


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL equals NULL, keeping one copy of each key column."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for c in keys:
        e = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in keys])
