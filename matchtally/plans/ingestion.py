"""Ingest jobs over the raw payload table.

``run_ingest_reports`` is the batch ingest: validate every body, keep the first
arrival of each record key, add the rows to the origin store partitioned by
day, and write invalid bodies and key conflicts to the quarantine table. The
other jobs expose single steps of it for monitoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtally.config import DEFAULT, Settings
from matchtally.functions import report_json as J
from matchtally.operators import ingest, store
from matchtally.schemas import INGESTED
from matchtally.session import prepare, run_folder
from matchtally.sources.tables import read_payloads, spread

INGESTED_COLUMNS = [f.name for f in INGESTED.fields]
QUARANTINE_COLUMNS = ["payload_id", "received_at", "body", "errors"]
QUARANTINE_SCHEMA = "payload_id long, received_at timestamp, body string, errors array<string>, reason string, received_day date"


def _payloads(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_payloads(prepare(spark), root))


def run_parse_report_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every raw body decoded into typed fields with a parse flag, no validation."""
    return ingest.parse_fields(ingest.decode(_payloads(spark, root)))


def run_quarantine_reports(spark: SparkSession, root: str, quarantine_path: str | None = None,
                           settings: Settings = DEFAULT) -> DataFrame:
    """Every payload row whose body fails validation, with the failed checks, stored as the quarantine table."""
    bad = ingest.quarantine(ingest.validate(_payloads(spark, root), settings))
    stage_path = run_folder(spark, "quarantine-stage")
    store.write_table(_with_arrival_day(bad.withColumn("reason", F.lit("invalid"))), stage_path, ["received_day"])
    found = spark.read.schema(QUARANTINE_SCHEMA).parquet(stage_path)
    add_to_quarantine(spark, found.drop("received_day"), quarantine_path or run_folder(spark, "quarantine"))
    return found.select(*QUARANTINE_COLUMNS)


def run_reject_conflicts(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Valid reports whose record key was already taken by an earlier, different report."""
    valid = ingest.valid_rows(ingest.validate(_payloads(spark, root), settings))
    return ingest.conflicts(store.computed_once(valid, run_folder(spark, "valid-reports")))


def run_dedupe_payload_retries(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct body: first arrival, last arrival, copies and distinct ids."""
    first = F.min(F.struct("received_at", "payload_id")).alias("_first")
    out = _payloads(spark, root).groupBy("body").agg(
        first,
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("payload_id").alias("distinct_ids"),
    )
    return out.select(
        "body", F.col("_first.payload_id").alias("first_payload_id"),
        F.col("_first.received_at").alias("first_received_at"), "last_received_at", "copies", "distinct_ids",
    )


def run_payload_unknown_keys(spark: SparkSession, root: str) -> DataFrame:
    """Top-level keys outside the report schema, with how many payloads carry them and when."""
    rows = _payloads(spark, root).where(J.is_object(F.col("body")))
    keys = rows.select("received_at", F.explode(J.unknown_keys(F.col("body"))).alias("key_name"))
    return keys.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("payloads"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )


def add_first_arrivals(spark: SparkSession, origin_path: str, rows: DataFrame, stage_path: str) -> None:
    """Add ingested rows to the origin store, keeping the first arrival of each record key.

    Only the days the new rows touch are read, re-reduced and replaced, so a
    rerun with the same rows, or a replayed stream batch, changes nothing.
    """
    rows = store.with_day(rows.select(*INGESTED_COLUMNS))
    touched = rows.select("day").distinct()
    combined = rows
    if store.exists(spark, origin_path):
        existing = spark.read.schema(rows.schema).parquet(origin_path).select(*INGESTED_COLUMNS, "day")
        combined = existing.join(touched, ["day"], "left_semi").unionByName(rows)
    merged = store.with_day(ingest.first_arrivals(combined.drop("day")))
    store.write_table(merged, stage_path, ["day"], replace_all=True)
    store.write_table(spark.read.parquet(stage_path), origin_path, ["day"])


def _with_arrival_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("received_day", F.to_date("received_at"))


def add_to_quarantine(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Add rows to the quarantine table; rows that an earlier run stored stay, and a rerun adds nothing.

    Only the arrival days of the new rows are read and replaced.
    """
    rows = _with_arrival_day(rows)
    if store.exists(spark, path):
        stored = spark.read.schema(QUARANTINE_SCHEMA).parquet(path)
        stored = stored.join(rows.select("received_day").distinct(), "received_day", "left_semi").select(*rows.columns)
        rows = store.null_safe_anti(stored, rows, ["payload_id", "received_at", "reason", "body"]).unionByName(rows)
        stage_path = run_folder(spark, "quarantine-merge")
        store.write_table(rows, stage_path, ["received_day"])
        rows = spark.read.schema(QUARANTINE_SCHEMA).parquet(stage_path)
    store.write_table(rows, path, ["received_day"])


def stored_on_days_of(spark: SparkSession, origin_path: str, rows: DataFrame) -> DataFrame:
    """The stored origin rows of the days that ``rows`` touch; none if nothing is stored yet."""
    if not store.exists(spark, origin_path):
        return rows.limit(0)
    stored = spark.read.schema(store.with_day(rows).schema).parquet(origin_path)
    return stored.join(store.with_day(rows).select("day").distinct(), "day", "left_semi").select(*rows.columns)


def clashing_reports(valid: DataFrame, stored: DataFrame, bodies: DataFrame) -> DataFrame:
    """Quarantine rows for reports that lost their record key to an earlier, different one.

    ``bodies`` are the validated payloads; a row stored by an earlier run has no body there.
    """
    key = ["payload_id", "received_at", *ingest.RECORD_KEY]
    # A stored row that this run brings again is one row, not two.
    clashes = ingest.conflicts(store.null_safe_anti(stored, valid, key).unionByName(valid))
    texts = bodies.join(clashes.select(*key).distinct(), key, "left_semi").groupBy(*key).agg(F.min("body").alias("body"))
    message = F.concat(F.lit("record key already stored by payload "), F.col("stored_payload_id").cast("string"))
    return clashes.join(texts, key, "left").select("payload_id", "received_at", "body", F.array(message).alias("errors"), "reason")


def stage_validated(spark: SparkSession, payloads: DataFrame, stage_path: str,
                    settings: Settings = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """Validate every body once and stage the result split by outcome.

    Returns (valid rows in the ingested layout with their bodies, quarantined rows). Parsing
    the JSON is the expensive part of ingest, so it happens in a single pass;
    both halves are then read back from the staged table by partition.
    """
    validated = ingest.validate(payloads, settings).withColumn("accepted", F.size("errors") == 0)
    store.write_table(validated, stage_path, ["accepted"], replace_all=True)
    staged = spark.read.schema(validated.schema).parquet(stage_path)
    valid = staged.where(F.col("accepted")).select(*INGESTED_COLUMNS, "body")
    bad = staged.where(~F.col("accepted")).select(*QUARANTINE_COLUMNS)
    return valid, bad


def run_ingest_reports(spark: SparkSession, root: str, origin_path: str | None = None,
                       quarantine_path: str | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Validate all payloads, store first arrivals by day, quarantine the rest.

    The quarantine is written before the origin store changes, so conflicts
    with rows of earlier runs are seen. Returns the stored origin rows (read
    back from the store).
    """
    prepare(spark)
    origin_path = origin_path or run_folder(spark, "origin")
    quarantine_path = quarantine_path or run_folder(spark, "quarantine")
    valid, invalid = stage_validated(spark, _payloads(spark, root), run_folder(spark, "ingest-stage"), settings)
    bad = invalid.withColumn("reason", F.lit("invalid"))
    rows = valid.drop("body")
    clashes = clashing_reports(rows, stored_on_days_of(spark, origin_path, rows), valid)
    add_to_quarantine(spark, bad.unionByName(clashes), quarantine_path)
    add_first_arrivals(spark, origin_path, valid, run_folder(spark, "origin-stage"))
    return spark.read.parquet(origin_path).select(*INGESTED_COLUMNS)


def run_quarantine_summary(spark: SparkSession, root: str, settings: Settings = DEFAULT) -> DataFrame:
    """Quarantined payloads per failed check and arrival day, to spot a client that starts sending bad bodies."""
    bad = ingest.quarantine(ingest.validate(_payloads(spark, root), settings))
    per_error = bad.select(F.to_date("received_at").alias("day"), F.explode("errors").alias("error"), "payload_id")
    return per_error.groupBy("day", "error").agg(
        F.count(F.lit(1)).alias("payloads"), F.count_distinct("payload_id").alias("distinct_ids"))
