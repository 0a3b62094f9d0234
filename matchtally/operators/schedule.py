"""Replay of the consensus schedule without replaying its runs.

A run takes place every half hour and sees the reports that have arrived and whose time is
still inside the lookback. So each report enters the vote at one run and leaves it at a later
one, and the counts of a match change only at those runs. Adding up the changes in order
gives the vote at every run of the schedule, at a cost per report that does not depend on how
long the report stays in view.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchtally.config import DEFAULT, WINNER_CLAIMS, Settings
from matchtally.operators.consensus import MATCH_KEY

CADENCE_MINUTES = 30


def _next_run(micros: Column, step: int) -> Column:
    """The first run at or after a time."""
    return micros + F.pmod(-micros, F.lit(step))


def vote_changes(origin: DataFrame, lookbacks: list[int], settings: Settings = DEFAULT, cadence_minutes: int = CADENCE_MINUTES) -> DataFrame:
    """Votes per match and lookback from each run at which they change, until the next such run.

    Columns: namespace, match_id, lookback_minutes, run_time and the number of reports for
    each claim. Reports are added up per run first, so a match has at most a row per run.
    """
    step = cadence_minutes * 60_000_000
    rows = origin.where(F.col("namespace").isin(*settings.namespaces)).withColumn("lookback_minutes", F.explode(F.array(*map(F.lit, lookbacks))))
    enters = _next_run(F.unix_micros("received_at"), step)
    leaves = _next_run(F.unix_micros("time") + F.col("lookback_minutes").cast("long") * 60_000_000, step)
    seen = rows.select(*MATCH_KEY, "lookback_minutes", "winner", enters.alias("enters"), leaves.alias("leaves")).where("enters < leaves")
    moves = seen.select(*MATCH_KEY, "lookback_minutes", "winner", F.inline(F.array(
        F.struct(F.col("enters").alias("run"), F.lit(1).alias("votes")), F.struct(F.col("leaves").alias("run"), F.lit(-1).alias("votes")))))
    sums = [F.sum(F.when(F.col("winner") == claim, F.col("votes")).otherwise(0)).alias(claim) for claim in WINNER_CLAIMS]
    changes = moves.groupBy(*MATCH_KEY, "lookback_minutes", "run").agg(*sums)
    so_far = Window.partitionBy(*MATCH_KEY, "lookback_minutes").orderBy("run")
    return changes.select(*MATCH_KEY, "lookback_minutes", F.timestamp_micros("run").alias("run_time"), *[F.sum(c).over(so_far).alias(c) for c in WINNER_CLAIMS])


def verdict(quorum: Column | int) -> Column:
    """The claim that wins a vote counted per claim; NULL if none has the quorum."""
    most = F.greatest(*WINNER_CLAIMS)
    out = F.when(most < quorum, F.lit(None).cast("string"))
    for claim in WINNER_CLAIMS:
        out = out.when(F.col(claim) == most, claim)
    return out
