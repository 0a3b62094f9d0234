"""What the corpus jobs share: table reading, staged tables and Arrow task helpers."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtally.operators.sequence import join_null_safe, scan
from matchtally.session import checkpoint_root, run_folder

BATCH_ROWS = 1000


def small_batches(spark: SparkSession) -> None:
    """Send few rows at a time to Python, as single texts may be very long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table under ``root``."""
    small_batches(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then see the same rows however often a lost task is repeated.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def slices(batches: Iterator[pa.RecordBatch], rows: int = 250) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces of at most ``rows`` rows, so Python objects stay few."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def texts(column: pa.Array) -> list[str]:
    """The strings of a column, null as empty."""
    return [x or "" for x in column.to_pylist()]


def ids_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator reads, under fixed names."""
    small_batches(docs.sparkSession)
    return docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.col(f"`{text_col}`").cast("string").alias("text"))


def placed(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``df`` with each row's ``place`` in its group (from 0), the group's ``members`` and its ``start``.

    Groups follow each other by ``group``, null first; ``start`` is where the group begins
    among all rows. One global sort numbers the rows, so a hot group is spread over many
    tasks. Rows that tie in ``order`` take any of their places.
    """
    numbered = scan(df, [F.col(group).asc_nulls_first(), *order], carry=[], position="_at")
    groups = numbered.groupBy(group).agg((F.min("_at") - 1).alias("start"), F.count(F.lit(1)).alias("members"))
    return join_null_safe(numbered, groups, [group]).withColumn("place", F.col("_at") - 1 - F.col("start")).drop("_at")
