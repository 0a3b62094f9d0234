"""The whole daily flow, from raw payloads to the dashboard's CSV files.

1. ingest every payload: first arrival per record key into the origin store,
   invalid bodies and key conflicts into the quarantine;
2. settle the stored origin table and merge the match, user and ban facts
   into the processed store;
3. aggregate the day (character, move and pair counters) into the
   aggregate store, replacing that day;
4. export the day's three CSV files for every active namespace.

Every stage reads what the previous one wrote, as separate scheduled jobs
would, and every store is partitioned so that a rerun replaces only the days
it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtally.config import AGGREGATE_KINDS, DEFAULT, Settings
from matchtally.functions.columns import as_date
from matchtally.operators import consensus, export, stats, store
from matchtally.plans.exports import export_kind
from matchtally.plans.ingestion import INGESTED_COLUMNS, run_ingest_reports
from matchtally.plans.params import yesterday_of_latest_arrival
from matchtally.plans.settlement import merge_processed, read_processed_store, write_processed
from matchtally.schemas import AGGREGATE
from matchtally.session import prepare, run_folder
from matchtally.sources.tables import read_export_columns, read_payloads
from matchtally.streaming.runner import exists

AGGREGATE_COLUMNS = [f.name for f in AGGREGATE.fields]


def run_daily_end_to_end(spark: SparkSession, root: str, day=None, work_root: str | None = None,
                         settings: Settings = DEFAULT) -> DataFrame:
    """Run ingest, settlement, daily aggregation and export for one day.

    Without ``day`` the day before the latest payload arrival is processed.
    Returns one row per exported file: namespace, spec_name, path, data_lines.
    """
    prepare(spark)
    work = work_root or run_folder(spark, "daily-run")
    payloads = read_payloads(spark, root)
    day = as_date(day or yesterday_of_latest_arrival(payloads))

    origin = run_ingest_reports(spark, root, f"{work}/origin", f"{work}/quarantine", settings)
    origin = origin.select(*INGESTED_COLUMNS)
    for i, col in enumerate(settings.ban_columns):
        origin = origin.withColumn(col, F.get(F.col("banned_pokemons"), i))

    facts = consensus.processed_facts(consensus.consensus_window(origin, None, settings), settings)
    processed_path = f"{work}/processed"
    if exists(spark, processed_path):
        merge_processed(spark, processed_path, facts)
    else:
        write_processed(facts, processed_path)
    processed = read_processed_store(spark, processed_path)

    rows = stats.daily_rows(processed, day=day)
    parts = [stats.character_counters(rows), stats.move_counters(rows), stats.pair_counters(rows)]
    day_aggs = None
    for part in parts:
        part = stats.to_aggregate_layout(stats.with_day_time(part))
        day_aggs = part if day_aggs is None else day_aggs.unionByName(part)
    aggregates_path = f"{work}/aggregates"
    store.write_table(store.with_day(day_aggs), aggregates_path)
    aggregates = spark.read.parquet(aggregates_path).select(*AGGREGATE_COLUMNS)

    layout = read_export_columns(spark, root)
    out_root = f"{work}/export"
    for kind in AGGREGATE_KINDS:
        export_kind(spark, aggregates, layout, kind, day, out_root)
    manifest = export.manifest(aggregates, day)
    return manifest.withColumn("path", F.concat(F.lit(out_root + "/"), F.col("path")))
