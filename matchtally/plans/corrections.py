"""Settle matches again once their late reports are in.

A scheduled consensus run never sees a report that arrives after the lookback. A correction
finds the matches with such reports, settles them from all their reports, and traces the
difference: which stored facts changed, which days they belong to, and so which daily
statistics must be computed again. Days without a difference are not written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtally.config import DEFAULT, Settings
from matchtally.functions.columns import window_days
from matchtally.operators import consensus, stats, store
from matchtally.plans.settlement import read_processed_store, write_processed
from matchtally.schemas import AGGREGATE, PROCESSED
from matchtally.session import prepare, run_folder
from matchtally.sources.tables import read_aggregates, read_origin, read_processed


def late_matches(origin: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Matches with a report that arrived too late for every scheduled run."""
    late = F.col("received_at") >= F.col("time") + F.expr(f"INTERVAL {int(settings.lookback_minutes)} MINUTES")
    return consensus.consensus_window(origin, None, settings).where(late).select(*consensus.MATCH_KEY).distinct()


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows that do not occur equally often in both tables; NULL equals NULL.

    Whole rows are grouped, so they are first dealt by match over all shuffle partitions: a
    task then holds few of them however many it scans.
    """
    both = before.withColumn("_n", F.lit(1)).unionByName(after.withColumn("_n", F.lit(-1)))
    both = both.repartition(int(both.sparkSession.conf.get("spark.sql.shuffle.partitions")), *consensus.MATCH_KEY)
    return both.groupBy(*before.columns).agg(F.sum("_n").alias("_n")).where("_n != 0").drop("_n")


def correct_matches(spark: SparkSession, store_path: str, matches: DataFrame, facts: DataFrame) -> list:
    """Replace all stored facts of ``matches`` by ``facts``; the days whose statistics this changes."""
    stored = store.with_day(read_processed_store(spark, store_path))
    facts = store.with_day(facts.select(*store.PROCESSED_COLUMNS))
    stage = run_folder(spark, "correction")
    changed_rows(stored.join(matches, consensus.MATCH_KEY, "left_semi"), facts).write.parquet(f"{stage}/changed")
    changed = spark.read.schema(facts.schema).parquet(f"{stage}/changed")
    days = [r.day for r in changed.select("day").distinct().collect()]
    if days:
        kept = stored.where(F.col("day").isin(days)).join(matches, consensus.MATCH_KEY, "left_anti")
        store.replace_days(spark, store_path, kept.unionByName(facts.where(F.col("day").isin(days))), days, f"{stage}/facts")
    return [r.day for r in changed.select(F.explode(window_days(F.col("time"))).alias("day")).distinct().collect()]


def recompute_days(spark: SparkSession, processed: DataFrame, aggregates_path: str, days: list) -> None:
    """Compute the daily statistics of ``days`` again and replace what the table holds for them."""
    rows = store.with_day(stats.all_daily_aggregates(processed, days))
    store.replace_days(spark, aggregates_path, rows, days, run_folder(spark, "correction"))


def run_correct_late_matches(spark: SparkSession, root: str, store_path: str | None = None, aggregates_path: str | None = None,
                             settings: Settings = DEFAULT) -> DataFrame:
    """The processed table after settling every match with late reports again.

    Without ``store_path`` or ``aggregates_path`` the tables under ``root`` are first copied to
    a new store, which is then corrected.
    """
    origin = read_origin(prepare(spark), root)
    if store_path is None:
        store_path = run_folder(spark, "processed")
        write_processed(read_processed(spark, root), store_path)
    if aggregates_path is None:
        aggregates_path = run_folder(spark, "aggregates")
        store.write_table(store.with_day(read_aggregates(spark, root).select(*AGGREGATE.names)), aggregates_path)
    stage = run_folder(spark, "correction")
    late_matches(origin, settings).write.parquet(f"{stage}/matches")
    matches = spark.read.schema(PROCESSED).parquet(f"{stage}/matches").select(*consensus.MATCH_KEY)
    consensus.processed_facts(origin.join(matches, consensus.MATCH_KEY, "left_semi"), settings).write.parquet(f"{stage}/settled")
    days = correct_matches(spark, store_path, matches, spark.read.schema(PROCESSED).parquet(f"{stage}/settled"))
    if days:
        recompute_days(spark, read_processed_store(spark, store_path), aggregates_path, days)
    return read_processed_store(spark, store_path)
