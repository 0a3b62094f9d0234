"""Ingest one day's payloads into a store that already holds earlier days.

The store keeps valid reports by day of play and by the run that brought them. A run reads
the stored reports of the days its own reports touch, decides who holds each record key, and
appends the reports that won theirs; it never rewrites another run's rows. Every payload row
of the run gets an outcome, so no clash with an earlier day's report goes unseen.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtally.config import DEFAULT, Settings
from matchtally.functions.columns import as_date, as_timestamp
from matchtally.operators import ingest, store
from matchtally.plans.ingestion import INGESTED_COLUMNS, add_to_quarantine
from matchtally.plans.params import yesterday_of_latest_arrival
from matchtally.schemas import INGESTED
from matchtally.session import prepare, run_folder
from matchtally.sources.tables import read_payloads, spread

STORED_AS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in INGESTED.fields) + ", day date, run date"
OUTCOME_COLUMNS = ["payload_id", "received_at", "namespace", "user_id", "match_id", "time", "outcome", "stored_payload_id"]


def read_store(spark: SparkSession, store_root: str) -> DataFrame:
    """All stored reports, with the ``day`` they were played on and the ``run`` that brought them."""
    path = f"{store_root}/origin"
    return spark.read.schema(STORED_AS).parquet(path) if store.exists(spark, path) else spark.createDataFrame([], STORED_AS)


def key_outcomes(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``rows`` with their ``outcome`` and the ``stored_payload_id`` that holds their record key.

    The earliest report of a key holds it. ``row_id`` tells equal rows apart, so of a payload
    delivered twice one row is stored and the other is a repeat.
    """
    values = ["received_at", "payload_id", "row_id", *ingest.VALUE_COLUMNS]
    known = stored.withColumn("row_id", F.lit(-1).cast("long")).select(*ingest.RECORD_KEY, *values)
    holders = known.unionByName(rows.select(*known.columns)).groupBy(*ingest.RECORD_KEY).agg(F.min(F.struct(*values)).alias("holder"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"holder.{c}")) for c in ingest.VALUE_COLUMNS])
    outcome = F.when(F.col("row_id") == F.col("holder.row_id"), "stored").when(same, "repeat").otherwise("conflict")
    joined = rows.join(holders, ingest.RECORD_KEY)
    return joined.select(*rows.columns, outcome.alias("outcome"), F.col("holder.payload_id").alias("stored_payload_id"))


def ingest_run(spark: SparkSession, payloads: DataFrame, day: dt.date, store_root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Ingest the payloads of the run of ``day`` and return one row per payload row with its outcome.

    The run sees what earlier days' runs stored and replaces only what it stored itself, so
    repeating it changes nothing.
    """
    checked = ingest.validate(spread(payloads), settings).withColumn("row_id", F.monotonically_increasing_id())
    stage = run_folder(spark, "next-day")
    store.write_table(checked.withColumn("accepted", F.size("errors") == 0), f"{stage}/checked", ["accepted"])
    checked = spark.read.schema(checked.withColumn("accepted", F.lit(True)).schema).parquet(f"{stage}/checked")
    valid = store.with_day(checked.where("accepted"))
    earlier = read_store(spark, store_root).where(F.col("run") < F.lit(day))
    earlier = earlier.join(valid.select("day").distinct(), "day", "left_semi")
    settled = key_outcomes(valid.select(*INGESTED_COLUMNS, "body", "row_id", "day"), earlier)
    settled.withColumn("body", F.when(F.col("outcome") == "conflict", F.col("body"))).write.parquet(f"{stage}/settled")
    settled = spark.read.schema(settled.schema).parquet(f"{stage}/settled")

    message = F.concat(F.lit("record key already stored by payload "), F.col("stored_payload_id").cast("string"))
    clashes = settled.where("outcome = 'conflict'").select("payload_id", "received_at", "body", F.array(message).alias("errors"), F.lit("conflict").alias("reason"))
    invalid = checked.where("NOT accepted")
    add_to_quarantine(spark, clashes.unionByName(invalid.select("payload_id", "received_at", "body", "errors", F.lit("invalid").alias("reason"))), f"{store_root}/quarantine")
    won = settled.where("outcome = 'stored'").select(*INGESTED_COLUMNS, "day", F.lit(day).alias("run"))
    store.write_table(won, f"{store_root}/origin", ["day", "run"])

    blank = {c: F.lit(None).cast(settled.schema[c].dataType) for c in [*ingest.RECORD_KEY, "stored_payload_id"]}
    rejected = invalid.withColumns(blank | {"outcome": F.lit("invalid")})
    return settled.select(*OUTCOME_COLUMNS).unionByName(rejected.select(*OUTCOME_COLUMNS))


def run_ingest_next_day(spark: SparkSession, root: str, day=None, store_root: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """What became of each payload received on ``day`` (default: the last complete day).

    Without ``store_root`` a new store is made and first given all payloads received before
    that day, as the run of the day before.
    """
    payloads = read_payloads(prepare(spark), root)
    day = as_date(day or yesterday_of_latest_arrival(payloads))
    start = as_timestamp(day)
    if store_root is None:
        store_root = run_folder(spark, "report-store")
        ingest_run(spark, payloads.where(F.col("received_at") < start), day - dt.timedelta(days=1), store_root, settings)
    arrived = payloads.where((F.col("received_at") >= start) & (F.col("received_at") < start + F.expr("INTERVAL 1 DAY")))
    return ingest_run(spark, arrived, day, store_root, settings)
