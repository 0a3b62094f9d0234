"""Streaming jobs: continuous ingest, lateness sorting, hourly counts, quorum
alerts, rolling consensus and daily statistics.

Every job runs its stream until it has caught up with the input
(``availableNow``), keeps progress in a checkpoint under ``work_root``, and
returns the table its sink maintains. Rerunning with the same ``work_root``
resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtally.config import DEFAULT, Settings
from matchtally.functions.columns import as_date, delay_ms, window_days
from matchtally.operators import alerts, consensus, ingest, stats, store
from matchtally.plans.ingestion import INGESTED_COLUMNS, QUARANTINE_COLUMNS, stage_validated
from matchtally.plans.settlement import merge_processed, read_processed_store, write_processed
from matchtally.schemas import CHARACTER_COUNTERS, INGESTED, ORIGIN, PROCESSED
from matchtally.session import prepare, run_folder
from matchtally.sources.tables import spread
from matchtally.streaming.runner import exists, read_staged, run_until_caught_up, stage_batch, table_stream

FRESHNESS_ERROR = "datetime: older than 24 hours before arrival"


def _work(spark: SparkSession, work_root: str | None, job: str) -> str:
    return work_root or run_folder(spark, job)


def run_stream_ingest(spark: SparkSession, root: str, work_root: str | None = None,
                      max_files_per_trigger: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Validate and store reports as payloads arrive; same final origin rows as the batch ingest.

    Each batch appends the first arrival of each of its record keys to the
    origin store, by day and batch id, and its invalid rows to the quarantine.
    It reads and writes nothing of other batches, so its work does not grow
    with the store; ``stream_origin`` settles keys that several batches brought.
    """
    prepare(spark)
    work = _work(spark, work_root, "stream-ingest")
    origin_path, quarantine_path = f"{work}/origin", f"{work}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid, invalid = stage_validated(spark, spread(batch), f"{work}/stage/{batch_id}/validated", settings)
        rows = store.with_day(ingest.first_arrivals(valid.select(*INGESTED_COLUMNS)))
        store.write_table(rows.withColumn("batch", F.lit(int(batch_id))), origin_path, ["day", "batch"])
        stage_batch(invalid, quarantine_path, batch_id)

    stream = table_stream(spark, root, "report_payloads", max_files_per_trigger)
    run_until_caught_up(stream, handle, f"{work}/checkpoint")
    return stream_origin(spark, work)


def stream_origin(spark: SparkSession, work_root: str) -> DataFrame:
    """The reports a stream ingest stored under ``work_root``, the first arrival of each record key."""
    path = f"{work_root}/origin"
    if not exists(spark, path):
        return spark.createDataFrame([], INGESTED)
    return ingest.first_arrivals(spark.read.schema(INGESTED).parquet(path).select(*INGESTED_COLUMNS))


def stream_quarantine(spark: SparkSession, work_root: str) -> DataFrame:
    """The quarantine a stream ingest wrote under ``work_root``."""
    return read_staged(spark, f"{work_root}/quarantine", QUARANTINE_COLUMNS)


def late_status(validated: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Rows valid apart from freshness, with their delay and lateness status."""
    others = F.array_remove(F.col("errors"), FRESHNESS_ERROR)
    rows = validated.where(F.size(others) == 0)
    d = delay_ms(F.col("received_at"), F.col("time"))
    hours, minutes = settings.freshness_hours, settings.lookback_minutes
    status = (
        F.when(d > F.lit(hours * 3600 * 1000), F.lit("rejected"))
        .when(d >= F.lit(minutes * 60 * 1000), F.lit("late"))
        .otherwise(F.lit("on_time"))
    )
    return rows.select("payload_id", "received_at", "time", d.alias("delay_ms"), status.alias("status"))


def run_stream_late_reports(spark: SparkSession, root: str, work_root: str | None = None,
                            max_files_per_trigger: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Sort each arriving report into on time, stored but too late to vote, or rejected as stale."""
    prepare(spark)
    work = _work(spark, work_root, "stream-late")

    def handle(batch: DataFrame, batch_id: int) -> None:
        stage_batch(late_status(ingest.validate(spread(batch), settings), settings), f"{work}/out", batch_id)

    run_until_caught_up(table_stream(spark, root, "report_payloads", max_files_per_trigger), handle,
                        f"{work}/checkpoint")
    cols = ["payload_id", "received_at", "time", "delay_ms", "status"]
    if not exists(spark, f"{work}/out"):
        return spark.createDataFrame([], "payload_id bigint, received_at timestamp, time timestamp, "
                                         "delay_ms bigint, status string")
    return read_staged(spark, f"{work}/out", cols)


def run_stream_hourly_report_counts(spark: SparkSession, root: str, work_root: str | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly report counts per namespace kept current from the origin stream, late rows included.

    A streaming count per (namespace, hour) holds the running totals in the
    checkpointed state store; each batch upserts the totals that changed into
    a table partitioned by day. There is no watermark: a report may arrive a
    day after its hour, and one future-dated report must not push out the
    others, so the state keeps one small row per namespace and hour.
    """
    prepare(spark)
    work = _work(spark, work_root, "stream-hourly")
    table = f"{work}/hourly"
    counts = (
        table_stream(spark, root, "origin_reports", max_files_per_trigger)
        .groupBy("namespace", F.date_trunc("HOUR", "time").alias("hour"))
        .agg(F.count(F.lit(1)).alias("reports"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = store.with_day(batch, "hour")
        if exists(spark, table):
            existing = spark.read.parquet(table).join(changed.select("day").distinct(), "day", "left_semi")
            kept = store.null_safe_anti(existing.select("namespace", "hour", "reports", "day"), changed,
                                        ["namespace", "hour"])
            changed = kept.unionByName(changed.select(*kept.columns))
        stage = f"{work}/stage/{batch_id}"
        store.write_table(changed, stage, ["day"], replace_all=True)
        store.write_table(spark.read.parquet(stage), table, ["day"])

    query = (
        counts.writeStream.outputMode("update").foreachBatch(handle)
        .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if not exists(spark, table):
        return spark.createDataFrame([], "namespace string, hour timestamp, reports bigint")
    return spark.read.parquet(table).select("namespace", "hour", "reports")


ORIGIN_COLUMNS = [f.name for f in ORIGIN.fields]


def run_stream_quorum_alerts(spark: SparkSession, root: str, work_root: str | None = None,
                             max_files_per_trigger: int | None = None, settings: Settings = DEFAULT) -> DataFrame:
    """Each match once, when its first claim reaches the quorum, from the origin stream.

    Each batch stages its rows, then recomputes the alerts of the matches it
    touched from every row received so far and upserts them, so a batch that
    brings rows in late (or twice) leaves the same alert table.
    """
    prepare(spark)
    work = _work(spark, work_root, "stream-alerts")
    received, table = f"{work}/received", f"{work}/alerts"
    cols = ["namespace", "match_id", "winner", "received_at"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("namespace").isin(*settings.namespaces)).select(*cols)
        stage_batch(rows, received, batch_id)
        touched = rows.select("namespace", "match_id").distinct()
        everything = read_staged(spark, received, cols).join(touched, ["namespace", "match_id"], "left_semi")
        fresh = alerts.quorum_alerts(everything, settings)
        _upsert_by_match(spark, table, fresh, f"{work}/stage/{batch_id}")

    run_until_caught_up(table_stream(spark, root, "origin_reports", max_files_per_trigger), handle,
                        f"{work}/checkpoint")
    if not exists(spark, table):
        return spark.createDataFrame([], "namespace string, match_id string, claim string, quorum_at timestamp, "
                                         "reports_at_quorum bigint")
    return spark.read.parquet(table).select("namespace", "match_id", "claim", "quorum_at", "reports_at_quorum")


ALERT_BUCKETS = 64


def _upsert_by_match(spark: SparkSession, table: str, fresh: DataFrame, stage: str) -> None:
    """Replace the rows of ``table`` for the matches in ``fresh``.

    The table is partitioned by a hash bucket of the match key, so a match
    always lives in the same partition; only the buckets of the fresh alerts
    are rewritten.
    """
    bucket = F.pmod(F.xxhash64("namespace", "match_id"), F.lit(ALERT_BUCKETS)).alias("bucket")
    fresh = fresh.select("*", bucket)
    if exists(spark, table):
        old = spark.read.parquet(table).join(fresh.select("bucket").distinct(), "bucket", "left_semi")
        kept = old.join(fresh.select("namespace", "match_id"), ["namespace", "match_id"], "left_anti")
        merged = kept.unionByName(fresh.select(*kept.columns))
    else:
        merged = fresh
    store.write_table(merged, stage, ["bucket"], replace_all=True)
    store.write_table(spark.read.parquet(stage), table, ["bucket"])


def run_stream_consensus(spark: SparkSession, root: str, work_root: str | None = None,
                         max_files_per_trigger: int | None = None, cadence_minutes: int = 30,
                         settings: Settings = DEFAULT) -> DataFrame:
    """Re-settle matches over the sliding 30-minute window as reports arrive; merge into the processed table.

    Consensus runs are scheduled every ``cadence_minutes`` of arrival time.
    Each batch stages its reports and performs the runs that fall between
    the previous batch's latest arrival and its own, all in one job: a run
    sees the reports that had arrived by then and whose time lies inside the
    lookback, and a later run's rows replace earlier rows with equal keys, as
    the scheduled queries do. Replaying a batch performs the same runs.
    """
    prepare(spark)
    work = _work(spark, work_root, "stream-consensus")
    received, processed = f"{work}/received", f"{work}/processed"
    step = int(cadence_minutes) * 60 * 1_000_000

    def handle(batch: DataFrame, batch_id: int) -> None:
        stage_batch(batch, received, batch_id)
        staged = spark.read.parquet(received)
        bounds = staged.agg(
            F.max(F.when(F.col("batch") < batch_id, F.unix_micros("received_at"))).alias("prev"),
            F.max(F.when(F.col("batch") == batch_id, F.unix_micros("received_at"))).alias("cur"),
            F.min(F.when(F.col("batch") == batch_id, F.unix_micros("received_at"))).alias("lo"),
        ).collect()[0]
        if bounds["cur"] is None:
            return
        first = (bounds["prev"] // step + 1) * step if bounds["prev"] is not None else -(-bounds["lo"] // step) * step
        last = bounds["cur"] // step * step
        if first > last:
            return
        tagged = consensus.scheduled_windows(staged.select(*ORIGIN_COLUMNS), first, last, cadence_minutes, settings)
        facts = consensus.processed_facts(tagged, settings, by=("run_time",))
        rows = consensus.latest_run_facts(facts, store.PROCESSED_KEY, ["pokemon", "move1", "move2", "rate"])
        rows = rows.select(*[f.name for f in PROCESSED.fields])
        if not exists(spark, processed):
            write_processed(rows, processed)
        else:
            merge_processed(spark, processed, rows)

    run_until_caught_up(table_stream(spark, root, "origin_reports", max_files_per_trigger), handle,
                        f"{work}/checkpoint")
    if not exists(spark, processed):
        return spark.createDataFrame([], PROCESSED)
    return read_processed_store(spark, processed)


def run_stream_daily_stats(spark: SparkSession, root: str, work_root: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily character counters kept current as processed facts arrive.

    Each batch stages its rows, finds the days whose windows they touch (a
    midnight row touches two), recomputes those days from every row received
    so far and replaces them in the aggregate table.
    """
    prepare(spark)
    work = _work(spark, work_root, "stream-daily")
    received, table = f"{work}/received", f"{work}/character_stats"
    cols = [f.name for f in PROCESSED.fields]

    def handle(batch: DataFrame, batch_id: int) -> None:
        stage_batch(batch, received, batch_id)
        days = sorted(r["d"] for r in batch.select(F.explode(window_days(F.col("time"))).alias("d")).distinct()
                      .collect())
        if not days:
            return
        rows = read_staged(spark, received, cols)
        lo, hi = as_date(days[0]), as_date(days[-1])
        rows = rows.where((F.col("time") >= F.lit(lo).cast("timestamp"))
                          & (F.col("time") <= F.date_add(F.lit(hi), 1).cast("timestamp")))
        tagged = stats.daily_rows(rows).where(F.col(stats.DAY).isin(*days))
        out = stats.with_day_time(stats.character_counters(tagged))
        out = out.select("namespace", "pokemon", "time", "measure_name", *CHARACTER_COUNTERS)
        stage = f"{work}/stage/{batch_id}"
        store.write_table(store.with_day(out), stage, ["day"], replace_all=True)
        store.write_table(spark.read.parquet(stage), table, ["day"])

    run_until_caught_up(table_stream(spark, root, "processed_records", max_files_per_trigger), handle,
                        f"{work}/checkpoint")
    out_cols = ["namespace", "pokemon", "time", "measure_name", *CHARACTER_COUNTERS]
    if not exists(spark, table):
        return spark.createDataFrame([], "namespace string, pokemon string, time timestamp, measure_name string, "
                                     + ", ".join(f"{c} bigint" for c in CHARACTER_COUNTERS))
    return spark.read.parquet(table).select(*out_cols)
