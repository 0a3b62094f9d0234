"""Daily counters per character, per character and move pair, and per
character pair, computed from the processed match facts.

Every counter counts distinct matches. Instead of one join per counter, the
rows are reduced to one row per (key, match) carrying one bit per condition
(``bit_or``), then to one row per key with ``count_if``: two
aggregations with map-side combine, no ``Expand`` and no per-counter join.

All functions work on rows tagged with a ``stat_day`` date column, so one day,
a range of days folded into its first day, or every day of a backfill share
the same plan; ``daily_rows`` does the tagging.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchtally.config import AGG_CHARACTER, AGG_MOVE, AGG_PAIR, BAN_RESULT, MATCH_RESULT, USER_RESULT
from matchtally.functions.columns import as_date, as_timestamp, window_days
from matchtally.schemas import AGGREGATE, CHARACTER_COUNTERS, MOVE_COUNTERS, PAIR_COUNTERS

DAY = "stat_day"


def daily_rows(processed: DataFrame, day=None, first_day=None, last_day=None) -> DataFrame:
    """Tag processed rows with the day (or day range) whose window holds them.

    A day's window is its midnight to the next midnight, both ends included.
    ``day`` keeps one day; ``first_day``/``last_day`` keep a range, tagged with
    its first day; with neither, every row is tagged with each day it falls in
    (a midnight row belongs to two days).
    """
    if day is not None:
        first_day = last_day = day
    if first_day is not None:
        d1, d2 = as_date(first_day), as_date(last_day if last_day is not None else first_day)
        lo = as_timestamp(d1)
        hi = as_timestamp(d2) + F.expr("INTERVAL 1 DAY")
        rows = processed.where((F.col("time") >= lo) & (F.col("time") <= hi))
        return rows.withColumn(DAY, F.lit(d1))
    return processed.withColumn(DAY, F.explode(window_days(F.col("time"))))


def _kind(rows: DataFrame, measure: str) -> DataFrame:
    return rows.where(F.col("measure_name") == measure)


def match_totals(rows: DataFrame) -> DataFrame:
    """Distinct settled matches per namespace and day."""
    return (
        _kind(rows, MATCH_RESULT)
        .groupBy("namespace", DAY)
        .agg(F.count_distinct("match_id").alias("match_total"))
    )


def _packed(names: list[str]) -> Column:
    """The flags ``names`` of a row as the bits of one number, so that a (key, match) group holds a single value."""
    bits = [F.when(F.col(name), F.lit(1 << i)).otherwise(F.lit(0)) for i, name in enumerate(names)]
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def _bit(flags: str, names: list[str], name: str) -> Column:
    return F.col(flags).bitwiseAND(F.lit(1 << names.index(name))) != 0


def _count_flags(flags: DataFrame, keys: list[str], names: list[str], presence: str | None = None) -> DataFrame:
    """(keys, match_id, flag...) rows -> per key, the matches where each flag holds."""
    packed = flags.select(*keys, "match_id", _packed(names).alias("flags"))
    per_match = packed.groupBy(*keys, "match_id").agg(F.bit_or("flags").alias("flags"))
    aggs = [F.count_if(_bit("flags", names, n)).alias(n) for n in names if n != presence]
    if presence:
        aggs.append(F.bool_or(_bit("flags", names, presence)).alias(presence))
    return per_match.groupBy(*keys).agg(*aggs)


def _finish(counted: DataFrame, rows: DataFrame, keys: list[str], counters: tuple[str, ...], measure: str) -> DataFrame:
    totals = match_totals(rows)
    out = counted.join(totals, ["namespace", DAY], "left")
    return out.select(
        *keys,
        F.col(DAY),
        F.lit(measure).alias("measure_name"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counters],
    )


def character_counters(rows: DataFrame) -> DataFrame:
    """Ten counters per (namespace, stat_day, pokemon) of the user rows.

    Bans count only when the ban row's (namespace, match_id, time) equals a
    match row's, and a ban is won when the banning side won that match.
    A character that was only banned has no row; a NULL character gets a row
    with zero counters.
    """
    users = _kind(rows, USER_RESULT)
    p, first, win = F.col("pokemon").isNotNull(), F.col("pick_order") == "first", F.col("result") == "win"
    second = F.col("pick_order") == "second"
    false = F.lit(False)
    user_flags = users.select(
        "namespace", DAY, "pokemon", "match_id",
        F.lit(True).alias("present"),
        (p & first).alias("first_picked"),
        (p & first & win).alias("first_picked_win"),
        (p & second).alias("second_picked"),
        (p & second & win).alias("second_picked_win"),
        false.alias("first_banned"), false.alias("first_banned_win"),
        false.alias("second_banned"), false.alias("second_banned_win"),
        false.alias("banned"),
    )
    matches = _kind(rows, MATCH_RESULT).select("namespace", DAY, "match_id", "time", "winner")
    bans = (
        _kind(rows, BAN_RESULT)
        .where(F.col("banned_pokemon").isNotNull())
        .select("namespace", DAY, "match_id", "time", "pick_order", "banned_pokemon")
        .join(matches, ["namespace", DAY, "match_id", "time"], "inner")
    )
    won = F.col("pick_order") == F.col("winner")
    ban_flags = bans.select(
        "namespace", DAY, F.col("banned_pokemon").alias("pokemon"), "match_id",
        false.alias("present"),
        false.alias("first_picked"), false.alias("first_picked_win"),
        false.alias("second_picked"), false.alias("second_picked_win"),
        first.alias("first_banned"), (first & won).alias("first_banned_win"),
        second.alias("second_banned"), (second & won).alias("second_banned_win"),
        F.lit(True).alias("banned"),
    )
    names = ["present", *[c for c in CHARACTER_COUNTERS if c != "match_total"]]
    counted = _count_flags(user_flags.unionByName(ban_flags), ["namespace", DAY, "pokemon"], names, "present")
    counted = counted.where(F.col("present")).drop("present")
    return _finish(counted, rows, ["namespace", "pokemon"], CHARACTER_COUNTERS, AGG_CHARACTER)


def move_counters(rows: DataFrame) -> DataFrame:
    """Five counters per (namespace, stat_day, pokemon, move1, move2) of the user rows.

    A key with any NULL part matches nothing, so its four pick counters are 0.
    """
    users = _kind(rows, USER_RESULT)
    full = F.col("pokemon").isNotNull() & F.col("move1").isNotNull() & F.col("move2").isNotNull()
    first, second, win = F.col("pick_order") == "first", F.col("pick_order") == "second", F.col("result") == "win"
    keys = ["namespace", DAY, "pokemon", "move1", "move2"]
    flags = users.select(
        *keys, "match_id",
        (full & first).alias("first_picked"),
        (full & second).alias("second_picked"),
        (full & first & win).alias("first_picked_win"),
        (full & second & win).alias("second_picked_win"),
    )
    names = ["first_picked", "second_picked", "first_picked_win", "second_picked_win"]
    counted = _count_flags(flags, keys, names)
    return _finish(counted, rows, ["namespace", "pokemon", "move1", "move2"], MOVE_COUNTERS, AGG_MOVE)


def pair_counters(rows: DataFrame) -> DataFrame:
    """Ally and enemy counters per ordered character pair (pokemon, pokemon2).

    The user rows are first reduced to one row per (match, character) that says
    on which sides it played and won. The self-join on the match then emits
    each pair once per match, so the pairs are counted as they come and no
    task holds them match by match. Pairs of a character with itself never appear.
    """
    users = _kind(rows, USER_RESULT).where(F.col("pokemon").isNotNull() & F.col("pick_order").isNotNull())
    first, second, win = F.col("pick_order") == "first", F.col("pick_order") == "second", F.col("result") == "win"
    names = ["first", "second", "first_won", "second_won"]
    users = users.select("namespace", DAY, "match_id", "pokemon", first.alias("first"), second.alias("second"),
                         (first & win).alias("first_won"), (second & win).alias("second_won"))
    sides = users.groupBy("namespace", DAY, "match_id", "pokemon").agg(F.bit_or(_packed(names)).alias("flags"))
    sides = sides.select("namespace", DAY, "match_id", "pokemon", *[_bit("flags", names, n).alias(n) for n in names])
    a, b = sides.alias("a"), sides.alias("b")
    pairs = a.join(
        b,
        (F.col("a.namespace") == F.col("b.namespace"))
        & (F.col(f"a.{DAY}") == F.col(f"b.{DAY}"))
        & (F.col("a.match_id") == F.col("b.match_id"))
        & (F.col("a.pokemon") != F.col("b.pokemon")),
        "inner",
    )

    def allies(a_first: str, a_second: str) -> Column:
        return (F.col(a_first) & F.col("b.first")) | (F.col(a_second) & F.col("b.second"))

    def enemies(a_first: str, a_second: str) -> Column:
        return (F.col(a_first) & F.col("b.second")) | (F.col(a_second) & F.col("b.first"))

    counted = pairs.groupBy(
        F.col("a.namespace").alias("namespace"), F.col(f"a.{DAY}").alias(DAY),
        F.col("a.pokemon").alias("pokemon"), F.col("b.pokemon").alias("pokemon2"),
    ).agg(
        F.count_if(allies("a.first_won", "a.second_won")).alias("ally_win_total"),
        F.count_if(allies("a.first", "a.second")).alias("ally_match_total"),
        F.count_if(enemies("a.first_won", "a.second_won")).alias("enemy_win_total"),
        F.count_if(enemies("a.first", "a.second")).alias("enemy_match_total"),
    )
    counted = counted.where((F.col("ally_match_total") > 0) | (F.col("enemy_match_total") > 0))
    return counted.select(
        "namespace", "pokemon", "pokemon2", DAY,
        F.lit(AGG_PAIR).alias("measure_name"),
        *[F.col(c).cast("long").alias(c) for c in PAIR_COUNTERS],
    )


def with_day_time(df: DataFrame) -> DataFrame:
    """Replace ``stat_day`` with ``time`` = the day's midnight (UTC)."""
    return df.withColumn("time", F.col(DAY).cast("timestamp")).drop(DAY)


def character_stats(processed: DataFrame, day) -> DataFrame:
    out = with_day_time(character_counters(daily_rows(processed, day=day)))
    return out.select("namespace", "pokemon", "time", "measure_name", *CHARACTER_COUNTERS)


def move_stats(processed: DataFrame, day) -> DataFrame:
    out = with_day_time(move_counters(daily_rows(processed, day=day)))
    return out.select("namespace", "pokemon", "move1", "move2", "time", "measure_name", *MOVE_COUNTERS)


def pair_stats(processed: DataFrame, day) -> DataFrame:
    out = with_day_time(pair_counters(daily_rows(processed, day=day)))
    return out.select("namespace", "pokemon", "pokemon2", "time", "measure_name", *PAIR_COUNTERS)


def to_aggregate_layout(df: DataFrame) -> DataFrame:
    """Project any of the three aggregates onto the shared aggregate layout."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in AGGREGATE.fields
        ]
    )


def all_daily_aggregates(processed: DataFrame, days: list | None = None) -> DataFrame:
    """All three aggregates for every day of the processed table, or for ``days``, in the aggregate layout."""
    rows = daily_rows(processed)
    if days is not None:
        rows = rows.where(F.col(DAY).isin(days))
    return _all_kinds(rows)


def day_aggregates(processed: DataFrame, day) -> DataFrame:
    """All three aggregates of one day, in the aggregate layout."""
    return _all_kinds(daily_rows(processed, day=day))


def _all_kinds(rows: DataFrame) -> DataFrame:
    kinds = [to_aggregate_layout(with_day_time(counters(rows))) for counters in (character_counters, move_counters, pair_counters)]
    return kinds[0].unionByName(kinds[1]).unionByName(kinds[2])


def presence(first_picked: Column, second_picked: Column, banned: Column) -> Column:
    """Picks on both sides plus bans: the export's ordering weight."""
    return first_picked + second_picked + banned
