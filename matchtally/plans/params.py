"""Default run parameters derived from the tables themselves.

A scheduled job is told its day or run time. When a job is started by hand
without one, these rules pick the natural default from the data: one scalar
aggregate each, so only a single value reaches the Spark driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchtally.config import MATCH_RESULT


def _scalar(df: DataFrame, expr):
    return df.agg(expr.alias("v")).collect()[0]["v"]


def latest_match_day(processed: DataFrame) -> dt.date:
    """The UTC day of the latest stored match verdict: the last day with settled play."""
    day = _scalar(processed.where(F.col("measure_name") == MATCH_RESULT), F.max(F.to_date("time")))
    if day is None:
        day = _scalar(processed, F.max(F.to_date("time")))
    return day


def match_day_range(processed: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last UTC day of the stored match verdicts."""
    row = (
        processed.where(F.col("measure_name") == MATCH_RESULT)
        .agg(F.min(F.to_date("time")).alias("lo"), F.max(F.to_date("time")).alias("hi"))
        .collect()[0]
    )
    return row["lo"], row["hi"]


def latest_aggregate_day(aggregates: DataFrame) -> dt.date:
    """The latest stored aggregate day: what a daily export run would write next."""
    return _scalar(aggregates, F.max(F.to_date("time")))


def yesterday_of_latest_arrival(origin: DataFrame) -> dt.date:
    """The day before the latest arrival: the last complete day of reports."""
    latest = _scalar(origin, F.max(F.to_date("received_at")))
    return latest - dt.timedelta(days=1)


def latest_arrival(df: DataFrame) -> dt.datetime:
    """The latest received_at: the clock of a run that has seen every row."""
    return _scalar(df, F.max("received_at"))


def tenth_day(first_day: dt.date) -> dt.date:
    return first_day + dt.timedelta(days=9)
