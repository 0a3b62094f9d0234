"""Column expressions shared by the jobs. All of them are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchtally.config import WINNER_CLAIMS


def side_label(is_first_pick: Column) -> Column:
    """'first' for the side that picked first, else 'second'."""
    return F.when(is_first_pick, F.lit("first")).otherwise(F.lit("second"))


def result_label(pick_order: Column, winner: Column) -> Column:
    """'win' when the side equals the agreed winner, else 'lose'."""
    return F.when(pick_order == winner, F.lit("win")).otherwise(F.lit("lose"))


def claim_rank(winner: Column) -> Column:
    """Tie-break rank of a claimed winner: higher wins a tie of report counts."""
    expr = F.lit(0)
    for rank, claim in enumerate(reversed(WINNER_CLAIMS), start=1):
        expr = F.when(winner == claim, F.lit(rank)).otherwise(expr)
    return expr


def ban_key(pick_order: Column, banned: Column) -> Column:
    """Side and banned character joined without separator; NULL if either is NULL."""
    return F.concat(pick_order, banned)


def day_start(ts: Column) -> Column:
    """Start of the UTC day of a timestamp (the session runs in UTC)."""
    return F.date_trunc("DAY", ts)


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)


def window_days(ts: Column) -> Column:
    """Every daily window a row belongs to, as an array of dates.

    A day's window runs from its midnight to the next midnight with both ends
    included, so a row stamped exactly at midnight belongs to two days.
    """
    d = F.to_date(ts)
    return F.when(ts == F.date_trunc("DAY", ts), F.array(d, F.date_sub(d, 1))).otherwise(F.array(d))


def as_timestamp(value) -> Column:
    """A literal timestamp from a datetime, date or ISO string (UTC)."""
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ") if value.tzinfo is None else (
            value.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
        )
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp")


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def delay_ms(received_at: Column, time: Column) -> Column:
    """Milliseconds from the event time to the arrival time."""
    return F.unix_millis(received_at) - F.unix_millis(time)


def ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when the divisor is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
