"""Settle matches by quorum vote and derive the processed facts.

Each player reports who won a match. A match is settled when some claimed
winner has at least ``quorum`` reports (rows, not distinct players) inside the
consensus window; the claim with most reports wins, ties broken first, then
second, then invalid, and an ``invalid`` verdict drops the match. The vote is
computed once and shared by the match, user and ban facts.

Plan shape: the tally is a two-level aggregation (claim, then match) with
map-side partial aggregation, so a match that holds a huge share of the rows
collapses to a few claim rows before any shuffle. User facts join the verdicts
back to the window rows on the match key; AQE splits a skewed match partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchtally.config import BAN_RESULT, DEFAULT, MATCH_RESULT, USER_RESULT, Settings
from matchtally.functions.columns import as_timestamp, ban_key, claim_rank, result_label, side_label
from matchtally.schemas import PROCESSED

MATCH_KEY = ["namespace", "match_id"]


def consensus_window(origin: DataFrame, run_time=None, settings: Settings = DEFAULT,
                     all_namespaces: bool = False) -> DataFrame:
    """Origin rows a consensus run at ``run_time`` sees.

    Rows of the processed namespaces (exact match) whose time is strictly after
    ``run_time`` minus the lookback, with no upper bound. ``run_time=None``
    switches the lookback off, as a backfill does.
    """
    rows = origin
    if not all_namespaces:
        rows = rows.where(F.col("namespace").isin(*settings.namespaces))
    if run_time is not None:
        lo = as_timestamp(run_time) - F.expr(f"INTERVAL {int(settings.lookback_minutes)} MINUTES")
        rows = rows.where(F.col("time") > lo)
    return rows


def claim_tally(window: DataFrame, keys: list[str] = MATCH_KEY) -> DataFrame:
    """Per match and claimed winner: reports (rows), players and earliest time."""
    return window.groupBy(*keys, "winner").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_distinct("user_id").alias("players"),
        F.min("time").alias("first_time"),
    )


def _claim_counts(window: DataFrame, keys: list[str] = MATCH_KEY) -> DataFrame:
    return window.groupBy(*keys, "winner").agg(
        F.count(F.lit(1)).alias("reports"), F.min("time").alias("first_time")
    )


def elect(tally: DataFrame, settings: Settings = DEFAULT, keys: list[str] = MATCH_KEY) -> DataFrame:
    """One row per match of the tally: earliest time, top claim and its report count.

    ``top`` is NULL when no claim reaches the quorum.
    """
    competing = F.when(
        F.col("reports") >= settings.quorum,
        F.struct(F.col("reports"), claim_rank(F.col("winner")).alias("rank"), F.col("winner")),
    )
    return tally.groupBy(*keys).agg(
        F.min("first_time").alias("time"),
        F.max(competing).alias("top"),
        F.max("reports").alias("top_claim_reports"),
        F.sum("reports").alias("reports"),
    )


def match_outcomes(window: DataFrame, settings: Settings = DEFAULT, keys: list[str] = MATCH_KEY) -> DataFrame:
    """Every match of the window with its status.

    Columns: namespace, match_id, time (earliest report), reports,
    top_claim_reports, top_claim (NULL without quorum), status in
    'settled', 'no_quorum', 'vetoed'; winner is set only when settled.
    """
    elected = elect(_claim_counts(window, keys), settings, keys)
    top = F.col("top.winner")
    status = (
        F.when(F.col("top").isNull(), F.lit("no_quorum"))
        .when(top == "invalid", F.lit("vetoed"))
        .otherwise(F.lit("settled"))
    )
    return elected.select(
        *keys,
        "time",
        "reports",
        "top_claim_reports",
        top.alias("top_claim"),
        status.alias("status"),
        F.when(status == "settled", top).alias("winner"),
    )


def settle(window: DataFrame, settings: Settings = DEFAULT, keys: list[str] = MATCH_KEY) -> DataFrame:
    """Verdicts of settled matches: namespace, match_id, time, winner."""
    outcomes = match_outcomes(window, settings, keys)
    return outcomes.where(F.col("status") == "settled").select(*keys, "time", "winner")


def match_results(window: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    v = settle(window, settings)
    return v.select(*MATCH_KEY, "time", F.lit(MATCH_RESULT).alias("measure_name"), "winner")


def user_results_from(verdicts: DataFrame, window: DataFrame, keys: list[str] = MATCH_KEY) -> DataFrame:
    """Each window row of a settled match, labelled win or lose by the verdict."""
    rows = window.select(*keys, "user_id", "time", "is_first_pick", "pokemon", "move1", "move2", "rate")
    joined = rows.join(verdicts.select(*keys, "winner"), keys, "inner")
    pick = side_label(F.col("is_first_pick"))
    return joined.select(
        *keys,
        "user_id",
        "time",
        F.lit(USER_RESULT).alias("measure_name"),
        pick.alias("pick_order"),
        result_label(pick, F.col("winner")).alias("result"),
        "pokemon",
        "move1",
        "move2",
        "rate",
    )


def user_results(window: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return user_results_from(settle(window, settings), window)


def ban_results_from(verdicts: DataFrame, window: DataFrame, settings: Settings = DEFAULT,
                     keys: list[str] = MATCH_KEY) -> DataFrame:
    """Distinct first bans per side for every settled match.

    The per-match ban set is built with ``collect_set`` (partial aggregation,
    bounded by the distinct bans of one match) and joined to the verdicts on
    the same partitioning; a match without bans keeps one all-NULL ban row.
    """
    bans = (
        window.where(
            F.col("banned_pokemon_0").isNotNull() & (F.col("banned_pokemon_0") != settings.ban_placeholder)
        )
        .groupBy(*keys)
        .agg(
            F.collect_set(
                F.struct(
                    side_label(F.col("is_first_pick")).alias("pick_order"),
                    F.col("banned_pokemon_0").alias("banned_pokemon"),
                )
            ).alias("bans")
        )
    )
    joined = verdicts.select(*keys, "time").join(bans, keys, "left")
    exploded = joined.select(*keys, "time", F.explode_outer("bans").alias("ban"))
    return exploded.select(
        *keys,
        ban_key(F.col("ban.pick_order"), F.col("ban.banned_pokemon")).alias("ban_key"),
        "time",
        F.lit(BAN_RESULT).alias("measure_name"),
        F.col("ban.pick_order").alias("pick_order"),
        F.col("ban.banned_pokemon").alias("banned_pokemon"),
    )


def ban_results(window: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    return ban_results_from(settle(window, settings), window, settings)


PROCESSED_COLUMNS = [
    "namespace", "match_id", "time", "measure_name", "user_id", "ban_key", "winner",
    "pick_order", "result", "pokemon", "move1", "move2", "rate", "banned_pokemon",
]


def to_processed_layout(df: DataFrame, extra: list | None = None) -> DataFrame:
    """Project a match, user or ban fact set onto the shared processed layout (plus ``extra`` columns)."""
    present = set(df.columns)
    return df.select(
        *(extra or []),
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in PROCESSED.fields
        ],
    )


def processed_facts(window: DataFrame, settings: Settings = DEFAULT, by: tuple[str, ...] = ()) -> DataFrame:
    """The union of match, user and ban facts of one consensus run.

    ``by`` adds grouping columns in front of the match key, so several runs
    (for example one per run time) are settled in one job; they are kept in
    the output.
    """
    keys = [*by, *MATCH_KEY]
    verdicts = settle(window, settings, keys)
    matches = verdicts.select(*keys, "time", F.lit(MATCH_RESULT).alias("measure_name"), "winner")
    users = user_results_from(verdicts, window, keys)
    bans = ban_results_from(verdicts, window, settings, keys)
    extra = [F.col(c) for c in by]
    return (
        to_processed_layout(matches, extra)
        .unionByName(to_processed_layout(users, extra))
        .unionByName(to_processed_layout(bans, extra))
    )


def scheduled_windows(origin: DataFrame, first_run, last_run, cadence_minutes: int,
                      settings: Settings = DEFAULT) -> DataFrame:
    """Origin rows tagged with every scheduled run (every ``cadence_minutes``) whose window holds them.

    A run at R sees a row when the row has arrived (received_at <= R) and its
    time is inside the lookback (time > R - lookback). Only runs from
    ``first_run`` to ``last_run`` (epoch-aligned multiples of the cadence) are
    considered. A row that arrived after its time plus the lookback is in no
    window, as with the scheduled queries; a future-dated row is in every
    window until it ages out.
    """
    step = int(cadence_minutes) * 60 * 1_000_000
    look = int(settings.lookback_minutes) * 60 * 1_000_000
    rows = origin.where(F.col("namespace").isin(*settings.namespaces))
    recv, t = F.unix_micros("received_at"), F.unix_micros("time")
    lo = F.greatest(F.ceil(recv / step) * step, F.lit(int(first_run)))
    hi = F.least((F.ceil((t + look) / step) - 1) * step, F.lit(int(last_run)))
    runs = F.when(lo <= hi, F.sequence(lo.cast("long"), hi.cast("long"), F.lit(step).cast("long")))
    return rows.withColumn("run_time", F.explode(runs)).withColumn("run_time", F.timestamp_micros("run_time"))


def latest_run_facts(facts: DataFrame, key: list[str], tiebreak: list[str]) -> DataFrame:
    """Facts of several runs reduced to what upserting them run by run leaves.

    Within a run, rows with equal keys collapse to the least by ``tiebreak``;
    across runs, the latest run's row replaces earlier ones.
    """
    rest = [c for c in facts.columns if c not in key and c not in tiebreak and c != "run_time"]
    within = facts.groupBy("run_time", *key).agg(F.min(F.struct(*tiebreak, *rest)).alias("_r"))
    latest = within.groupBy(*key).agg(F.max(F.struct("run_time", "_r")).alias("_l"))
    return latest.select(*key, *[F.col(f"_l._r.{c}").alias(c) for c in tiebreak + rest])
