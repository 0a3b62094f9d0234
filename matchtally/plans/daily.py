"""Daily statistics jobs over the processed table.

Each job takes the folder holding the tables and an optional day; without a
day it aggregates the last day with settled matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtally.operators import stats, store
from matchtally.plans.params import latest_match_day, match_day_range
from matchtally.schemas import AGGREGATE
from matchtally.session import prepare, run_folder
from matchtally.sources.tables import read_aggregates, read_processed

AGGREGATE_KEY = ["namespace", "time", "measure_name", "pokemon", "pokemon2", "move1", "move2"]


def _processed(spark: SparkSession, root: str) -> DataFrame:
    return read_processed(prepare(spark), root)


def _stored(spark: SparkSession, rows: DataFrame, store_path: str | None) -> DataFrame:
    """Merge one day's statistics into the aggregate table (default: a new one), replacing equal keys."""
    rows = store.computed_once(rows, run_folder(spark, "day-statistics"))
    full = stats.to_aggregate_layout(rows)
    store.upsert(spark, store_path or run_folder(spark, "aggregates"), full, run_folder(spark, "aggregate-stage"), AGGREGATE_KEY, AGGREGATE.names)
    return rows


def run_character_stats(spark: SparkSession, root: str, day=None, store_path: str | None = None) -> DataFrame:
    """Ten daily pick, win and ban counters per character and namespace."""
    processed = _processed(spark, root)
    day = day or latest_match_day(processed)
    return _stored(spark, stats.character_stats(processed, day), store_path)


def run_move_stats(spark: SparkSession, root: str, day=None, store_path: str | None = None) -> DataFrame:
    """Daily pick and win counters per character and move pair."""
    processed = _processed(spark, root)
    day = day or latest_match_day(processed)
    return _stored(spark, stats.move_stats(processed, day), store_path)


def run_pair_stats(spark: SparkSession, root: str, day=None, store_path: str | None = None) -> DataFrame:
    """Daily ally and enemy counters per ordered character pair."""
    processed = _processed(spark, root)
    day = day or latest_match_day(processed)
    return _stored(spark, stats.pair_stats(processed, day), store_path)


def run_pair_stats_ranked(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Pair counters in stored order, numbered: namespace, character, most frequent partner first."""
    processed = _processed(spark, root)
    pairs = stats.pair_stats(processed, day or latest_match_day(processed))
    from matchtally.operators.ranking import ranked_pairs

    return ranked_pairs(pairs)


def run_character_stats_range(spark: SparkSession, root: str, first_day=None, last_day=None) -> DataFrame:
    """Character counters over a range of days, each match counted once over the range.

    Without parameters the range spans every day with stored verdicts.
    """
    processed = _processed(spark, root)
    if first_day is None or last_day is None:
        lo, hi = match_day_range(processed)
        first_day, last_day = first_day or lo, last_day or hi
    rows = stats.daily_rows(processed, first_day=first_day, last_day=last_day)
    out = stats.with_day_time(stats.character_counters(rows))
    from matchtally.functions.columns import as_date

    return out.select(
        "namespace", "pokemon", "time", F.lit(as_date(last_day)).alias("last_day"), "measure_name",
        *stats.CHARACTER_COUNTERS,
    )


def run_merge_daily_statistics(spark: SparkSession, root: str, day=None, store_path: str | None = None) -> DataFrame:
    """The stored aggregate table after one day's three statistics were merged into it.

    A computed row replaces every stored row of its key. Stored rows whose key was not
    computed stay, repeated ones too. Without ``store_path`` the aggregate table under
    ``root`` is first copied to a new store.
    """
    processed = _processed(spark, root)
    day = day or latest_match_day(processed)
    if store_path is None:
        store_path = run_folder(spark, "aggregates")
        store.write_table(store.with_day(read_aggregates(spark, root)), store_path)
    stage = run_folder(spark, "aggregate-stage")
    stats.day_aggregates(processed, day).write.parquet(f"{stage}/computed")
    computed = spark.read.schema(AGGREGATE).parquet(f"{stage}/computed")
    store.merge_into(spark, store_path, computed, f"{stage}/merged", AGGREGATE_KEY, AGGREGATE.names)
    return spark.read.schema(store.with_day(computed).schema).parquet(store_path).select(*AGGREGATE.names)
