"""Readers for the stored tables.

Each table is a Parquet dataset under one root folder, read with its explicit
schema so Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtally import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table from ``root`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "report_payloads")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives as fewer splits than the cluster has cores.

    JSON validation is CPU-bound per row; a small table stored as one row
    group would otherwise be checked by a single task. Large tables arrive in
    many splits and are left as they are (planning only, no extra job).
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_origin(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "origin_reports")


def read_processed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "processed_records")


def read_league(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "league_records")


def read_aggregates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "aggregate_records")


def read_export_columns(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "export_columns")


def scan_measure(df: DataFrame, measure: str, columns: list[str] | None = None) -> DataFrame:
    """Rows of one record kind of a shared table, with only the columns asked for."""
    rows = df.where(F.col("measure_name") == measure)
    return rows.select(*columns) if columns else rows


def in_window(time: Column, lo, hi, closed: bool = True) -> Column:
    """``lo <= time <= hi`` (both ends) or ``lo <= time < hi`` when not closed."""
    lo_c, hi_c = F.lit(lo).cast("timestamp"), F.lit(hi).cast("timestamp")
    return (time >= lo_c) & ((time <= hi_c) if closed else (time < hi_c))
