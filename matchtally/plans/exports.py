"""Daily CSV export jobs over the stored aggregate table.

Without a day they export the latest stored aggregate day. Files go under
``out_root`` (default: a new folder under the checkpoint root); each job
returns its data lines as rows with the namespace and 1-based line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchtally.config import AGG_CHARACTER, AGG_MOVE, AGG_PAIR
from matchtally.operators import export
from matchtally.plans.params import latest_aggregate_day
from matchtally.session import prepare, run_folder
from matchtally.sources.tables import read_aggregates, read_export_columns


def export_kind(spark: SparkSession, aggregates: DataFrame, export_columns: DataFrame, kind: str, day,
                out_root: str) -> DataFrame:
    """Write one kind's CSV files for ``day``; return its data lines."""
    spec = export.SPECS[kind]
    rows = export.export_rows(aggregates, spec, day)
    namespaces = sorted(r["namespace"] for r in export.active_namespaces(aggregates, day).collect())
    header = export.header_labels(export_columns, spec)
    export.write_export(spark, rows, namespaces, header, spec, day, out_root, run_folder(spark, "export-stage"))
    return rows


def _run(spark: SparkSession, root: str, kind: str, day, out_root: str | None) -> DataFrame:
    prepare(spark)
    aggregates = read_aggregates(spark, root)
    day = day or latest_aggregate_day(aggregates)
    out_root = out_root or run_folder(spark, "export")
    return export_kind(spark, aggregates, read_export_columns(spark, root), kind, day, out_root)


def run_export_character_stats(spark: SparkSession, root: str, day=None, out_root: str | None = None) -> DataFrame:
    """Character counters of the day, one sorted CSV per active namespace."""
    return _run(spark, root, AGG_CHARACTER, day, out_root)


def run_export_move_stats(spark: SparkSession, root: str, day=None, out_root: str | None = None) -> DataFrame:
    """Move-pair counters of the day, one sorted CSV per active namespace."""
    return _run(spark, root, AGG_MOVE, day, out_root)


def run_export_pair_stats(spark: SparkSession, root: str, day=None, out_root: str | None = None) -> DataFrame:
    """Ally and opponent counters of the day, one CSV per active namespace ordered by pair."""
    return _run(spark, root, AGG_PAIR, day, out_root)


def run_active_namespaces(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Namespaces with any stored aggregate at the day's midnight."""
    aggregates = read_aggregates(prepare(spark), root)
    return export.active_namespaces(aggregates, day or latest_aggregate_day(aggregates))


def run_export_manifest(spark: SparkSession, root: str, day=None) -> DataFrame:
    """The files one day's export writes, with their data line counts."""
    aggregates = read_aggregates(prepare(spark), root)
    return export.manifest(aggregates, day or latest_aggregate_day(aggregates))
