"""Parquet tables partitioned by record kind and day, with keyed merges.

A consensus run covers only part of a day, so replacing a whole day with the
run's rows would lose the day's earlier matches. A merge therefore reads the
existing rows of the affected partitions only (a semi-join on the partition
columns, which Spark turns into partition pruning), drops those whose key
equals a new row's key (NULL equal to NULL), adds the new rows, stages the
result under the run folder and then replaces just those partitions with a
dynamic partition overwrite. Rerunning the same merge gives the same table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchtally.schemas import PROCESSED

PARTITIONS = ["measure_name", "day"]
PROCESSED_KEY = ["namespace", "match_id", "measure_name", "time", "user_id", "ban_key"]
AGGREGATE_KEY = ["namespace", "time", "measure_name", "pokemon", "pokemon2", "move1", "move2"]


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def with_day(df: DataFrame, time_col: str = "time") -> DataFrame:
    return df.withColumn("day", F.to_date(F.col(time_col)))


def write_table(df: DataFrame, path: str, partitions: list[str] = PARTITIONS, replace_all: bool = False) -> None:
    """Write rows partitioned by ``partitions``.

    By default only the partitions present in ``df`` are replaced; with
    ``replace_all`` the whole table is rewritten.
    """
    mode = "static" if replace_all else "dynamic"
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(*partitions)
        .parquet(path)
    )


def read_table(spark: SparkSession, path: str, columns: list[str], schema: T.StructType | None = None) -> DataFrame:
    """Read a partitioned table back with the given column order.

    With ``schema`` (data and partition columns) nothing is inferred, so a
    table that holds no rows yet reads as empty.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path).select(*columns)


def computed_once(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written to ``folder`` and read back, so that using it twice computes it once."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def null_safe_anti(existing: DataFrame, new_keys: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``existing`` whose key equals no key of ``new_keys``, NULL equal to NULL."""
    k = new_keys.select(*[F.col(c).alias(f"_k_{c}") for c in key]).distinct()
    cond = reduce(lambda a, b: a & b, [existing[c].eqNullSafe(k[f"_k_{c}"]) for c in key])
    return existing.join(k, cond, "left_anti")


def collapse_new_rows(new_rows: DataFrame, key: list[str], tiebreak: list[str]) -> DataFrame:
    """One new row per key: the least by ``tiebreak`` (NULL first), then by the rest."""
    rest = [c for c in new_rows.columns if c not in key and c not in tiebreak]
    best = F.min(F.struct(*[F.col(c) for c in tiebreak + rest])).alias("_best")
    out = new_rows.groupBy(*key).agg(best)
    return out.select(*key, *[F.col(f"_best.{c}").alias(c) for c in tiebreak + rest]).select(*new_rows.columns)


def merge_into(
    spark: SparkSession,
    table_path: str,
    new_rows: DataFrame,
    stage_path: str,
    key: list[str],
    columns: list[str],
    tiebreak: list[str] | None = None,
    partitions: list[str] = PARTITIONS,
) -> None:
    """Upsert ``new_rows`` into the table at ``table_path`` (see module doc)."""
    new_rows = new_rows.select(*columns)
    if tiebreak:
        new_rows = collapse_new_rows(new_rows, key, tiebreak)
    new_rows = with_day(new_rows)
    touched = new_rows.select(*partitions).distinct()
    existing = read_table(spark, table_path, columns + ["day"], new_rows.schema)
    affected = existing.join(touched, partitions, "left_semi")
    kept = null_safe_anti(affected, new_rows, key)
    merged = kept.unionByName(new_rows.select(*kept.columns))
    write_table(merged, stage_path, partitions, replace_all=True)
    staged = read_table(spark, stage_path, columns + ["day"], new_rows.schema)
    write_table(staged, table_path, partitions)


def upsert(spark: SparkSession, table_path: str, new_rows: DataFrame, stage_path: str, key: list[str],
           columns: list[str], tiebreak: list[str] | None = None) -> None:
    """``merge_into`` that also starts the table when ``table_path`` does not exist yet."""
    if exists(spark, table_path):
        merge_into(spark, table_path, new_rows, stage_path, key, columns, tiebreak)
    else:
        rows = new_rows.select(*columns)
        write_table(with_day(collapse_new_rows(rows, key, tiebreak) if tiebreak else rows), table_path, replace_all=True)


PROCESSED_COLUMNS = [f.name for f in PROCESSED.fields]


def replace_days(spark: SparkSession, table_path: str, rows: DataFrame, days: list, stage_path: str) -> None:
    """Make ``rows`` all that the table holds for ``days``; other days stay as they are.

    ``rows`` may read the table itself: they are staged first. A partition that lost all its
    rows is written empty.
    """
    schema = rows.schema
    held = spark.read.schema(schema).parquet(table_path).where(F.col("day").isin(days)).select(*PARTITIONS).distinct().collect()
    write_table(rows, stage_path, replace_all=True)
    staged = spark.read.schema(schema).parquet(stage_path)
    kept = set(staged.select(*PARTITIONS).distinct().collect())
    write_table(staged, table_path)
    for measure_name, day in set(held) - kept:
        folder = f"{table_path}/measure_name={measure_name}/day={day}"
        staged.drop(*PARTITIONS).where(F.lit(False)).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)
