"""Consensus jobs over the origin table: verdicts, labelled user rows, bans,
vote tallies, and writing or merging the processed table.

``run_time=None`` switches the 30-minute lookback off, which is how a backfill
settles the whole table; a scheduled run passes its run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchtally.config import DEFAULT, Settings
from matchtally.operators import consensus, store
from matchtally.schemas import PROCESSED
from matchtally.session import prepare, run_folder
from matchtally.sources.tables import read_origin, read_processed


def _window(spark: SparkSession, root: str, run_time, settings: Settings) -> DataFrame:
    return consensus.consensus_window(read_origin(prepare(spark), root), run_time, settings)


def run_match_results(spark: SparkSession, root: str, run_time=None, settings: Settings = DEFAULT,
                      store_path: str | None = None) -> DataFrame:
    """One verdict per settled match, merged into the processed table at ``store_path`` (default: a new one)."""
    out = consensus.match_results(_window(spark, root, run_time, settings), settings)
    return _merged(spark, out, store_path)


def run_user_results(spark: SparkSession, root: str, run_time=None, settings: Settings = DEFAULT,
                     store_path: str | None = None) -> DataFrame:
    """Every report of a settled match labelled win or lose for its reporter."""
    out = consensus.user_results(_window(spark, root, run_time, settings), settings)
    return _merged(spark, out, store_path)


def run_ban_results(spark: SparkSession, root: str, run_time=None, settings: Settings = DEFAULT,
                    store_path: str | None = None) -> DataFrame:
    """Distinct first bans of each side for every settled match."""
    out = consensus.ban_results(_window(spark, root, run_time, settings), settings)
    return _merged(spark, out, store_path)


def _merged(spark: SparkSession, rows: DataFrame, store_path: str | None) -> DataFrame:
    """Merge one kind of facts into the processed table, and return them."""
    rows = store.computed_once(rows, run_folder(spark, "facts"))
    merge_processed(spark, store_path or run_folder(spark, "processed"), consensus.to_processed_layout(rows))
    return rows


def run_vote_tally(spark: SparkSession, root: str, run_time=None, settings: Settings = DEFAULT) -> DataFrame:
    """Reports and players behind each claimed winner of each match, and whether it meets the quorum."""
    tally = consensus.claim_tally(_window(spark, root, run_time, settings))
    return tally.select(
        "namespace", "match_id", "winner", "reports", "players",
        (F.col("reports") >= settings.quorum).alias("meets_quorum"),
    )


def run_first_report_times(spark: SparkSession, root: str, run_time=None, settings: Settings = DEFAULT) -> DataFrame:
    """Earliest report time and report count of each match in the consensus window."""
    window = _window(spark, root, run_time, settings)
    return window.groupBy("namespace", "match_id").agg(
        F.min("time").alias("first_time"), F.count(F.lit(1)).alias("reports")
    )


def merge_processed(spark: SparkSession, store_path: str, new_rows: DataFrame) -> None:
    """Upsert processed facts into the processed table at ``store_path``."""
    store.upsert(
        spark,
        store_path,
        new_rows,
        stage_path=run_folder(spark, "merge-stage"),
        key=store.PROCESSED_KEY,
        columns=store.PROCESSED_COLUMNS,
        tiebreak=["pokemon", "move1", "move2", "rate"],
    )


def write_processed(df: DataFrame, store_path: str, replace_all: bool = False) -> None:
    """Write processed facts partitioned by measure_name and day, replacing the partitions written, or all."""
    store.write_table(store.with_day(df.select(*store.PROCESSED_COLUMNS)), store_path, replace_all=replace_all)


def read_processed_store(spark: SparkSession, store_path: str) -> DataFrame:
    schema = T.StructType(PROCESSED.fields + [T.StructField("day", T.DateType())])
    return store.read_table(spark, store_path, store.PROCESSED_COLUMNS, schema)


def run_settle_origin_backfill(spark: SparkSession, root: str, store_path: str | None = None,
                               settings: Settings = DEFAULT) -> DataFrame:
    """Rebuild the whole processed table from the origin table, lookback off.

    The table is written partitioned by measure_name and day, and what it held
    before goes, days without new facts included, and the
    returned rows are read back from it.
    """
    store_path = store_path or run_folder(spark, "processed")
    facts = consensus.processed_facts(_window(spark, root, None, settings), settings)
    write_processed(facts, store_path, replace_all=True)
    return read_processed_store(spark, store_path)


def run_merge_processed_run(spark: SparkSession, root: str, run_time=None, store_path: str | None = None,
                            settings: Settings = DEFAULT) -> DataFrame:
    """Upsert one consensus run's match, user and ban rows into the processed table.

    Without ``store_path`` the stored processed table under ``root`` is first
    written to a new store folder, which then receives the merge.
    """
    prepare(spark)
    if store_path is None:
        store_path = run_folder(spark, "processed")
        write_processed(read_processed(spark, root), store_path)
    facts = consensus.processed_facts(_window(spark, root, run_time, settings), settings)
    merge_processed(spark, store_path, facts)
    return read_processed_store(spark, store_path)
