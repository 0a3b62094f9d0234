"""Table maintenance: aggregate backfill, daily raw backups, retention and compaction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtally.config import DEFAULT, Settings
from matchtally.functions.columns import as_date, as_timestamp
from matchtally.operators import stats, store, versions
from matchtally.operators.sequence import join_null_safe
from matchtally.plans.ingestion import add_to_quarantine
from matchtally.plans.params import latest_arrival, yesterday_of_latest_arrival
from matchtally.schemas import AGGREGATE, ORIGIN
from matchtally.session import prepare, run_folder
from matchtally.sources.tables import read_origin, read_processed

AGGREGATE_COLUMNS = [f.name for f in AGGREGATE.fields]
ORIGIN_COLUMNS = [f.name for f in ORIGIN.fields]


def daily_aggregates_between(processed: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """All three aggregates for every day from ``first_day`` to ``last_day``."""
    out = stats.all_daily_aggregates(processed)
    return out.where(
        (F.col("time") >= as_timestamp(first_day)) & (F.col("time") <= as_timestamp(last_day))
    )


def run_aggregate_backfill(spark: SparkSession, root: str, store_path: str | None = None) -> DataFrame:
    """Recompute the three daily aggregates for every day of the processed table.

    The aggregate table is written partitioned by measure_name and day; what it
    held before goes, days without facts included. The rows are read back from it.
    """
    processed = read_processed(prepare(spark), root)
    bounds = processed.agg(F.min(F.to_date("time")).alias("lo"), F.max(F.to_date("time")).alias("hi")).collect()[0]
    store_path = store_path or run_folder(spark, "aggregates")
    if bounds["lo"] is None:
        return spark.createDataFrame([], AGGREGATE)
    rows = daily_aggregates_between(processed, bounds["lo"], bounds["hi"])
    store.write_table(store.with_day(rows), store_path, replace_all=True)
    return store.read_table(spark, store_path, AGGREGATE_COLUMNS)


def run_backup_origin_day(spark: SparkSession, root: str, day=None, backup_root: str | None = None) -> DataFrame:
    """Copy one UTC day of raw origin rows to ``<backup_root>/day=<D>``, replacing an earlier copy."""
    origin = read_origin(prepare(spark), root)
    day = as_date(day or yesterday_of_latest_arrival(origin))
    backup_root = backup_root or run_folder(spark, "backup")
    lo = as_timestamp(day)
    rows = origin.where((F.col("time") >= lo) & (F.col("time") < lo + F.expr("INTERVAL 1 DAY")))
    store.write_table(rows.withColumn("day", F.lit(day)), backup_root, ["day"])
    return spark.read.parquet(f"{backup_root}/day={day.isoformat()}").select(*ORIGIN_COLUMNS)


def retained(origin: DataFrame, as_of, days: int) -> DataFrame:
    """Rows with time at or after ``as_of`` minus ``days`` days; future rows stay."""
    return origin.where(F.col("time") >= as_timestamp(as_of) - F.expr(f"INTERVAL {int(days)} DAYS"))


def run_apply_retention(spark: SparkSession, root: str, as_of=None, days: int | None = None,
                        store_path: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Rewrite the origin table without rows older than the retention period.

    Without ``as_of`` the clock is the latest arrival in the table.
    """
    origin = read_origin(prepare(spark), root)
    as_of = as_of or latest_arrival(origin)
    days = settings.retention_days if days is None else days
    store_path = store_path or run_folder(spark, "origin-retained")
    kept = retained(origin, as_of, days)
    store.write_table(store.with_day(kept), store_path, ["day"], replace_all=True)
    return spark.read.parquet(store_path).select(*ORIGIN_COLUMNS)


ORIGIN_KEY = ["namespace", "user_id", "match_id", "measure_name", "time"]
# Of reports that arrived at the same moment, the least by these columns stays.
ORIGIN_VALUES = ["winner", "pokemon", "is_first_pick", "move1", "move2", "banned_pokemon_0", "banned_pokemon_1", "banned_pokemon_2", "rate"]


def compacted(origin: DataFrame) -> DataFrame:
    """One report per record key, the first to arrive, with ``copies`` = the rows of its key."""
    first = F.min(F.struct("received_at", *ORIGIN_VALUES)).alias("first")
    return origin.groupBy(*ORIGIN_KEY).agg(first, F.count(F.lit(1)).alias("copies")).select(*ORIGIN_KEY, "first.*", "copies")


def outvoted(origin: DataFrame, kept: DataFrame) -> DataFrame:
    """Reports whose key is held by a report with other values, as quarantine rows.

    Only keys with several rows are looked up.
    """
    held = kept.where("copies > 1").select(*ORIGIN_KEY, F.struct(*ORIGIN_VALUES).alias("held"))
    lost = join_null_safe(origin, held, ORIGIN_KEY).where(~F.struct(*ORIGIN_VALUES).eqNullSafe(F.col("held")))
    return lost.select(
        F.lit(None).cast("long").alias("payload_id"), "received_at", F.to_json(F.struct(*ORIGIN_COLUMNS)).alias("body"),
        F.array(F.lit("record key already stored with other values")).alias("errors"), F.lit("compaction").alias("reason"))


def run_compact_origin_table(spark: SparkSession, root: str, store_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """The origin table with one report per record key, so that repeated appends do not count as votes.

    The result becomes a new version of the table at ``store_path``, whose first version is
    made from the table under ``root``. A table without repeated keys is left as it is.
    """
    prepare(spark)
    store_path = store_path or run_folder(spark, "origin-compacted")
    version = versions.current(spark, store_path)
    origin = spark.read.schema(ORIGIN).parquet(version).select(*ORIGIN_COLUMNS) if version else read_origin(spark, root)
    stage = run_folder(spark, "compaction")
    kept = compacted(origin)
    kept.write.parquet(stage)
    kept = spark.read.schema(kept.schema).parquet(stage)
    if version is None or not kept.where("copies > 1").isEmpty():
        add_to_quarantine(spark, outvoted(origin, kept), quarantine_path or run_folder(spark, "quarantine"))
        version = versions.publish(store.with_day(kept.select(*ORIGIN_COLUMNS)), store_path, ["day"])
    return spark.read.schema(ORIGIN).parquet(version).select(*ORIGIN_COLUMNS)
