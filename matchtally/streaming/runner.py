"""Shared pieces of the streaming jobs.

All streams are Structured Streaming queries over file sources with explicit
schemas, checkpointed under a shared folder. Their sinks use ``foreachBatch``
with writes that are idempotent per batch id (a batch replayed after a failure
overwrites exactly what it wrote before), so a stop and restart neither loses
nor repeats rows, and the final tables do not depend on how the input was cut
into batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtally import schemas
from matchtally.operators import store


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of table ``name`` under ``root``.

    The table may be a folder of files (new files are picked up as they land)
    or a single file, which is read through its folder with a file filter.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{root.rstrip('/')}/{name}.parquet"
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def run_until_caught_up(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop (restartable)."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stage_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one batch's rows under ``batch=<id>``; a replay of the batch replaces them."""
    store.write_table(df.withColumn("batch", F.lit(int(batch_id))), path, ["batch"])


def read_staged(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def exists(spark: SparkSession, path: str) -> bool:
    return store.exists(spark, path)
