"""Quorum alerts: the moment a match's first claim reaches the quorum.

Rows are counted per (match, claim, received_at); a running count per claim
in arrival order is a prefix sum over a global sort (no window holding a whole
match in one task), and the alert time is the earliest arrival at which a
claim's running count reaches the quorum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchtally.config import DEFAULT, Settings
from matchtally.functions.columns import claim_rank
from matchtally.operators.sequence import prefix_sum

K = ["namespace", "match_id"]


def quorum_alerts(rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per match that ever reaches the quorum: claim, quorum_at, reports_at_quorum."""
    per_instant = rows.groupBy(*K, "winner", "received_at").agg(F.count(F.lit(1)).alias("n"))
    order = [F.col(c).asc() for c in (*K, "winner", "received_at")]
    running = prefix_sum(per_instant, order, "n", "_p")
    base = running.groupBy(*K, "winner").agg(F.min(F.col("_p") - F.col("n")).alias("_base"))
    running = running.join(base, [*K, "winner"]).withColumn("cum", F.col("_p") - F.col("_base"))
    reached = running.where(F.col("cum") >= settings.quorum).groupBy(*K, "winner").agg(
        F.min("received_at").alias("at"))
    first = reached.groupBy(*K).agg(
        F.min(F.struct(F.col("at"), (-claim_rank(F.col("winner"))).alias("r"), F.col("winner"))).alias("_a"))
    alerts = first.select(*K, F.col("_a.winner").alias("claim"), F.col("_a.at").alias("quorum_at"))
    arrivals = rows.groupBy(*K, "received_at").agg(F.count(F.lit(1)).alias("n"))
    upto = arrivals.join(alerts, K).where(F.col("received_at") <= F.col("quorum_at"))
    counted = upto.groupBy(*K).agg(F.sum("n").cast("long").alias("reports_at_quorum"))
    return alerts.join(counted, K).select(*K, "claim", "quorum_at", "reports_at_quorum")
