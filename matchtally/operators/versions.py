"""Replace a whole table while others read it.

A table is a folder of numbered versions. A new version is written beside the others and
counts once Spark has marked it complete, so a reader opens either the old rows or the new
ones and a job that fails halfway leaves no trace in later reads. Old versions stay until
whoever runs the store removes them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

VERSION = re.compile(r"version-(\d{6})")


def _complete(spark: SparkSession, table_path: str) -> list[int]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_path}/version-*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(int(VERSION.fullmatch(f.getPath().getParent().getName())[1]) for f in found or [])


def current(spark: SparkSession, table_path: str) -> str | None:
    """Folder of the newest complete version; None if the table has none."""
    done = _complete(spark, table_path)
    return f"{table_path}/version-{done[-1]:06}" if done else None


def publish(df: DataFrame, table_path: str, partitions: list[str]) -> str:
    """Write ``df`` as the next version, which new readers then open; returns its folder."""
    done = _complete(df.sparkSession, table_path)
    path = f"{table_path}/version-{(done[-1] if done else 0) + 1:06}"
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partitions).parquet(path)
    return path
