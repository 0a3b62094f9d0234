"""League play: what teams do when they meet again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtally.config import BAN_RESULT, MATCH_RESULT, USER_RESULT
from matchtally.functions.columns import ratio
from matchtally.operators.consensus import MATCH_KEY
from matchtally.operators.sequence import scan
from matchtally.session import prepare
from matchtally.sources.tables import read_league


def team_matches(league: DataFrame) -> DataFrame:
    """Matches with both teams known: ``namespace, match_id, time, first, second``.

    A team is the sorted list of its players. Matches with an empty team or with a player on
    both sides are left out.
    """
    times = league.where(F.col("measure_name") == MATCH_RESULT).groupBy(*MATCH_KEY).agg(F.min("time").alias("time"))

    def team(side: str) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col("pick_order") == side, F.col("user_id")))).alias(side)

    teams = league.where(F.col("measure_name") == USER_RESULT).groupBy(*MATCH_KEY).agg(team("first"), team("second"))
    apart = (F.size("first") > 0) & (F.size("second") > 0) & ~F.arrays_overlap("first", "second")
    return times.join(teams.where(apart), MATCH_KEY)


def rematches(matches: DataFrame) -> DataFrame:
    """``matches`` with the previous match of the same two teams and the team that picked first there.

    The matches are sorted by pair of teams and time, so two teams that meet very often are
    spread over several tasks.
    """
    pair = F.sort_array(F.array("first", "second"))
    order = [F.col(c) for c in ("namespace", "pair", "time", "match_id")]
    found = scan(matches.withColumn("pair", pair), order, carry=["namespace", "pair", "match_id", "first"])
    return found.where((F.col("prev_namespace") == F.col("namespace")) & (F.col("prev_pair") == F.col("pair")))


def ban_responses(league: DataFrame) -> DataFrame:
    """Per banned character: how often the banned team had the chance to pick it next time, and did."""
    again = rematches(team_matches(league))
    # Each side of a match, with the side its opponent had in the match before.
    opponent_first = F.when(F.col("prev_first") == F.col("second"), "first").otherwise("second")
    opponent_second = F.when(F.col("prev_first") == F.col("first"), "first").otherwise("second")
    sides = again.select("namespace", "match_id", "prev_match_id", F.inline(F.array(
        F.struct(F.lit("first").alias("side"), opponent_first.alias("ban_side")), F.struct(F.lit("second").alias("side"), opponent_second.alias("ban_side")))))
    bans = league.where((F.col("measure_name") == BAN_RESULT) & F.col("banned_pokemon").isNotNull()).select(
        "namespace", F.col("match_id").alias("prev_match_id"), F.col("pick_order").alias("ban_side"), "banned_pokemon").distinct()
    picks = league.where(F.col("measure_name") == USER_RESULT).select(
        *MATCH_KEY, F.col("pick_order").alias("side"), F.col("pokemon").alias("banned_pokemon"), F.lit(1).alias("hit")).distinct()
    chances = sides.join(bans, ["namespace", "prev_match_id", "ban_side"]).join(picks, [*MATCH_KEY, "side", "banned_pokemon"], "left")
    out = chances.groupBy("namespace", "banned_pokemon").agg(F.count(F.lit(1)).alias("chances"), F.count("hit").alias("picked"))
    return out.withColumn("response_rate", ratio(F.col("picked"), F.col("chances")))


def run_ban_response_rate(spark: SparkSession, root: str) -> DataFrame:
    """How often a side picks what the other side banned in their previous match."""
    return ban_responses(read_league(prepare(spark), root))
