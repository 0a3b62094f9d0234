"""Analytics over the processed facts and the origin reports: rates, trends,
rankings, lineups, traffic, delays and sketches.

Per-group top-k lists are two-phase (see ``ranking.top_k``); exact
percentiles use a global sort instead of collecting a namespace's delays in one
task; approximate answers use Spark's mergeable sketches.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchtally.config import AGG_PAIR, MATCH_RESULT, USER_RESULT
from matchtally.functions.columns import delay_ms, ratio, window_days
from matchtally.operators import stats
from matchtally.operators.ranking import top_k
from matchtally.operators.sequence import join_null_safe, prefix_sum, scan
from matchtally.plans.params import latest_match_day
from matchtally.session import prepare
from matchtally.sources.tables import read_aggregates, read_origin, read_processed

K = ["namespace", "match_id"]


def _processed(spark, root):
    return read_processed(prepare(spark), root)


def _origin(spark, root):
    return read_origin(prepare(spark), root)


def _users(processed: DataFrame) -> DataFrame:
    return processed.where(F.col("measure_name") == USER_RESULT)


def run_character_win_rates(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Win, pick and ban rates per character for one day, from the daily counters."""
    processed = _processed(spark, root)
    cs = stats.character_stats(processed, day or latest_match_day(processed))
    picks = F.col("first_picked") + F.col("second_picked")
    wins = F.col("first_picked_win") + F.col("second_picked_win")
    return cs.select(
        "namespace", "pokemon", picks.alias("picks"), wins.alias("wins"),
        ratio(wins, picks).alias("win_rate"), ratio(picks, F.col("match_total")).alias("pick_rate"),
        ratio(F.col("banned"), F.col("match_total")).alias("ban_rate"),
    )


def every_day_character_stats(processed: DataFrame) -> DataFrame:
    """Character counters for every day whose window holds user rows, with a ``day`` column."""
    out = stats.character_counters(stats.daily_rows(processed))
    return out.withColumnRenamed(stats.DAY, "day")


def run_character_trend(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change of each character's picks."""
    cs = every_day_character_stats(_processed(spark, root)).select(
        "namespace", "pokemon", "day", (F.col("first_picked") + F.col("second_picked")).alias("picks")
    )
    prev = cs.select("namespace", "pokemon", F.date_add("day", 1).alias("day"), F.col("picks").alias("prev_picks"))
    out = cs.join(prev, ["namespace", "pokemon", "day"], "left")
    out = out.withColumn("prev_picks", F.coalesce("prev_picks", F.lit(0)).cast("long"))
    return out.select("namespace", "pokemon", "day", "picks", "prev_picks",
                      (F.col("picks") - F.col("prev_picks")).alias("change"))


def _seven_day_windows(ts) -> F.Column:
    """Days D whose window D-6 00:00 .. D+1 00:00 (both ends) holds a row at ``ts``."""
    d = F.to_date(ts)
    later = F.sequence(d, F.date_add(d, 6))
    return F.when(ts == F.date_trunc("DAY", ts), F.concat(F.array(F.date_sub(d, 1)), later)).otherwise(later)


def run_rolling_7day_pick_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of the namespace's matches in the seven days ending each day in which a character was picked."""
    processed = _processed(spark, root)
    users = _users(processed)
    days = users.select(F.explode(window_days(F.col("time"))).alias("day")).distinct()
    picked = (
        users.where(F.col("pokemon").isNotNull())
        .select("namespace", "pokemon", "match_id", F.explode(_seven_day_windows(F.col("time"))).alias("day"))
        .groupBy("namespace", "pokemon", "day").agg(F.count_distinct("match_id").alias("picked_matches"))
    )
    matches = (
        processed.where(F.col("measure_name") == MATCH_RESULT)
        .select("namespace", "match_id", F.explode(_seven_day_windows(F.col("time"))).alias("day"))
        .groupBy("namespace", "day").agg(F.count_distinct("match_id").alias("matches"))
    )
    out = picked.join(days, "day", "left_semi").join(matches, ["namespace", "day"], "left")
    out = out.withColumn("matches", F.coalesce("matches", F.lit(0)).cast("long"))
    return out.select("namespace", "pokemon", "day", "picked_matches", "matches",
                      ratio(F.col("picked_matches"), F.col("matches")).alias("pick_share"))


def run_top_characters_daily(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten most present characters (picks plus bans) per namespace and day."""
    cs = every_day_character_stats(_processed(spark, root))
    presence = (F.col("first_picked") + F.col("second_picked") + F.col("banned")).alias("presence")
    rows = cs.select("namespace", "day", "pokemon", presence)
    out = top_k(rows, ["namespace", "day"], [F.col("presence").desc(), F.col("pokemon").asc()], k)
    return out.select("namespace", "day", F.col("rank").cast("int"), "pokemon", "presence")


def _on_day(spark: SparkSession, root: str, day, counters: Callable) -> DataFrame:
    """One day's counters, by default of the last day with settled matches."""
    processed = _processed(spark, root)
    return counters(processed, day or latest_match_day(processed))


def run_top_allies(spark: SparkSession, root: str, day=None, k: int = 5) -> DataFrame:
    """For each character, the five partners it most often played alongside on one day."""
    pairs = _on_day(spark, root, day, stats.pair_stats).where(F.col("ally_match_total") > 0)
    order = [F.col("ally_match_total").desc(), F.col("ally_win_total").desc(), F.col("pokemon2").asc()]
    out = top_k(pairs, ["namespace", "pokemon"], order, k)
    return out.select(
        "namespace", "pokemon", F.col("rank").cast("int"), "pokemon2", "ally_match_total", "ally_win_total",
        ratio(F.col("ally_win_total"), F.col("ally_match_total")).alias("ally_win_share"),
    )


def run_counter_characters(spark: SparkSession, root: str, day=None, k: int = 5) -> DataFrame:
    """For each character, the five opponents it most often lost against on one day."""
    pairs = _on_day(spark, root, day, stats.pair_stats).withColumn(
        "losses", F.col("enemy_match_total") - F.col("enemy_win_total")
    ).where(F.col("losses") > 0)
    order = [F.col("losses").desc(), F.col("enemy_match_total").desc(), F.col("pokemon2").asc()]
    out = top_k(pairs, ["namespace", "pokemon"], order, k)
    return out.select("namespace", "pokemon", F.col("rank").cast("int"), "pokemon2", "losses", "enemy_match_total")


def run_move_set_share(spark: SparkSession, root: str, day=None) -> DataFrame:
    """How each character's picks split over its move pairs on one day."""
    ms = _on_day(spark, root, day, stats.move_stats).where(F.col("move1").isNotNull() & F.col("move2").isNotNull())
    ms = ms.withColumn("picks", F.col("first_picked") + F.col("second_picked")).where(F.col("picks") > 0)
    totals = ms.groupBy("namespace", "pokemon").agg(F.sum("picks").alias("_total"))
    ranked = top_k(ms, ["namespace", "pokemon"],
                   [F.col("picks").desc(), F.col("move1").asc(), F.col("move2").asc()], k=None)
    out = ranked.join(totals, ["namespace", "pokemon"])
    return out.select("namespace", "pokemon", "move1", "move2", "picks",
                      ratio(F.col("picks"), F.col("_total")).alias("share"), F.col("rank").cast("int"))


def match_lineups(processed: DataFrame) -> DataFrame:
    """One row per match with a verdict: time, winner, both sides' characters and report count."""
    matches = (
        processed.where(F.col("measure_name") == MATCH_RESULT)
        .groupBy(*K).agg(F.min(F.struct("time", "winner")).alias("_m"))
        .select(*K, F.col("_m.time").alias("match_time"), F.col("_m.winner").alias("winner"))
    )
    users = _users(processed).groupBy(*K).agg(
        F.array_sort(F.collect_set(F.when(F.col("pick_order") == "first", F.col("pokemon")))).alias("first_side"),
        F.array_sort(F.collect_set(F.when(F.col("pick_order") == "second", F.col("pokemon")))).alias("second_side"),
        F.count(F.lit(1)).alias("reports"),
    )
    out = matches.join(users, K, "left")
    empty = F.array().cast("array<string>")
    return out.select(
        *K, "match_time", F.to_date("match_time").alias("day"), "winner",
        F.coalesce("first_side", empty).alias("first_side"), F.coalesce("second_side", empty).alias("second_side"),
        F.coalesce("reports", F.lit(0)).cast("long").alias("reports"),
    )


def run_match_lineups(spark: SparkSession, root: str) -> DataFrame:
    """One row per settled match with both sides' characters and the winner."""
    return match_lineups(_processed(spark, root))


def run_rating_band_win_rates(spark: SparkSession, root: str) -> DataFrame:
    """Win share per character and rating band of 100 points, over all stored results."""
    users = _users(_processed(spark, root)).where(F.col("rate").isNotNull() & F.col("pokemon").isNotNull())
    band = (F.floor(F.col("rate") / 100) * 100).cast("long").alias("band")
    per_match = users.groupBy("namespace", "pokemon", band, "match_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.bool_or(F.col("result") == "win").alias("_won")
    )
    out = per_match.groupBy("namespace", "pokemon", "band").agg(
        F.sum("_rows").cast("long").alias("reports"), F.count(F.lit(1)).alias("matches"),
        F.count_if("_won").alias("wins"),
    )
    return out.withColumn("win_share", ratio(F.col("wins"), F.col("matches")))


def run_first_side_advantage(spark: SparkSession, root: str) -> DataFrame:
    """Share of settled matches won by the side that picked first, per namespace and day."""
    matches = _processed(spark, root).where(F.col("measure_name") == MATCH_RESULT)
    per_match = matches.select(*K, "winner", F.explode(window_days(F.col("time"))).alias("day")).groupBy(
        "namespace", "day", "match_id"
    ).agg(F.bool_or(F.col("winner") == "first").alias("_first"))
    out = per_match.groupBy("namespace", "day").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if("_first").alias("first_wins")
    )
    return out.withColumn("first_win_share", ratio(F.col("first_wins"), F.col("matches")))


def run_mirror_match_counts(spark: SparkSession, root: str, day=None) -> DataFrame:
    """Per character, matches it was picked in and matches where both sides picked it, on one day."""
    processed = _processed(spark, root)
    rows = stats.daily_rows(processed, day=day or latest_match_day(processed))
    users = _users(rows).where(F.col("pokemon").isNotNull())
    per_match = users.groupBy("namespace", "pokemon", "match_id").agg(
        F.bool_or(F.col("pick_order") == "first").alias("_f"), F.bool_or(F.col("pick_order") == "second").alias("_s")
    )
    return per_match.groupBy("namespace", "pokemon").agg(
        F.count(F.lit(1)).alias("picked_matches"), F.count_if(F.col("_f") & F.col("_s")).alias("mirror_matches")
    )


def run_rerun_time_drift(spark: SparkSession, root: str) -> DataFrame:
    """Settled matches stored with several match times by different consensus runs."""
    matches = _processed(spark, root).where(F.col("measure_name") == MATCH_RESULT)
    out = matches.groupBy(*K).agg(
        F.array_sort(F.collect_set("time")).alias("times"),
        F.array_sort(F.collect_set("winner")).alias("winners"),
        F.count_distinct(F.to_date("time")).alias("days"),
    ).where(F.size("times") > 1)
    return out.select(*K, "times", F.col("times")[0].alias("first_time"),
                      F.element_at("times", -1).alias("last_time"), "days", "winners")


def run_hourly_report_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reports, players and matches per namespace and hour of event time."""
    return _origin(spark, root).groupBy("namespace", F.date_trunc("HOUR", "time").alias("hour")).agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("user_id").alias("players"),
        F.count_distinct("match_id").alias("matches"),
    )


def exact_quantiles(df: DataFrame, group: str, value: str, quantiles: dict[str, float]) -> DataFrame:
    """Per group, the smallest value with at least q of the group's rows at or below it.

    The values are sorted globally, so a group with a large share of the rows
    is spread over many tasks; the rows at the target ranks are then picked by
    an equi-join on their global position.
    """
    numbered = scan(df.select(group, value), [F.col(group).asc(), F.col(value).asc()], carry=[])
    groups = numbered.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), F.min("pos").alias("_start"))
    targets = groups.select(
        group, "_n",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("q"), (F.col("_start") - 1 + F.greatest(F.lit(1), F.ceil(F.col("_n") * q)))
                     .cast("long").alias("pos"))
            for name, q in quantiles.items()
        ])).alias("_t"),
    ).select(group, "_n", "_t.q", "_t.pos")
    picked = targets.join(numbered.select(group, "pos", value), [group, "pos"])
    out = picked.groupBy(group, "_n").pivot("q", list(quantiles)).agg(F.first(value))
    return out.withColumnRenamed("_n", "n")


def run_report_delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact p50, p90, p99 and maximum of the arrival delay per namespace."""
    rows = _origin(spark, root).select("namespace", delay_ms(F.col("received_at"), F.col("time")).alias("d"))
    q = exact_quantiles(rows, "namespace", "d", {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99})
    mx = rows.groupBy("namespace").agg(F.max("d").alias("max_delay_ms"))
    out = q.join(mx, "namespace")
    return out.select("namespace", F.col("n").alias("reports"), "p50_ms", "p90_ms", "p99_ms", "max_delay_ms")


def run_approx_daily_players(spark: SparkSession, root: str, registers_log2: int = 14) -> DataFrame:
    """Distinct reporting players per namespace and day, from one sketch each.

    The sketch lists small sets and turns to registers as they grow, so it is
    near exact for few players and within about one percent for many.
    """
    rows = _origin(spark, root).select("namespace", F.to_date("time").alias("day"), "user_id")
    sketch = F.hll_sketch_agg("user_id", F.lit(registers_log2))
    return rows.groupBy("namespace", "day").agg(F.hll_sketch_estimate(sketch).cast("double").alias("players_estimate"))


def run_approx_report_delay_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate delay percentiles per namespace and arrival day (mergeable quantile sketch)."""
    rows = _origin(spark, root).select(
        "namespace", F.to_date("received_at").alias("day"), delay_ms(F.col("received_at"), F.col("time")).alias("d")
    )
    out = rows.groupBy("namespace", "day").agg(
        F.count(F.lit(1)).alias("reports"),
        F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return out.select("namespace", "day", "reports", *[
        F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(["p50_ms", "p90_ms", "p99_ms"])
    ])


def run_approx_heavy_characters(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Characters with at least one percent of a namespace's reports on a day.

    Counts per (namespace, day, character) are combined map-side, so the
    result costs one small shuffle; the counts are exact, well inside the
    allowed error.
    """
    rows = _origin(spark, root).select("namespace", F.to_date("time").alias("day"), "pokemon")
    counts = rows.groupBy("namespace", "day", "pokemon").agg(F.count(F.lit(1)).alias("c"))
    totals = counts.groupBy("namespace", "day").agg(F.sum("c").alias("n"))
    out = counts.join(totals, ["namespace", "day"]).where(F.col("c") >= F.col("n") * share)
    return out.select("namespace", "day", "pokemon", F.col("c").cast("double").alias("count_estimate"))


def run_sampled_report_audit(spark: SparkSession, root: str, seed: int = 20260301, rate: float = 0.01,
                             chunk: int = 1024) -> DataFrame:
    """A repeatable sample of about one percent of the origin rows.

    Each row is kept when a hash of the seed, its content and its copy number
    falls under the rate, so identical copies are drawn independently and the
    same seed always gives the same sample, whatever the partitioning.
    Identical rows are first counted (map-side), then their copies are drawn
    in chunks of ``chunk``, so no row ever holds more than one chunk of draws.
    """
    origin = _origin(spark, root)
    cols = origin.columns
    copies = origin.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    copies = copies.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]))
    chunks = copies.withColumn(
        "_c", F.explode(F.sequence(F.lit(0), ((F.col("_n") - 1) / chunk).cast("int"))))
    scale = 1_000_000
    threshold = int(rate * scale)
    first = F.col("_c") * chunk + 1
    size = F.least(F.lit(chunk), F.col("_n") - F.col("_c") * chunk).cast("int")
    kept = F.aggregate(
        F.sequence(F.lit(0), size - 1), F.lit(0),
        lambda acc, i: acc + F.when(F.pmod(F.xxhash64(F.col("_h"), first + i), F.lit(scale)) < threshold, 1)
        .otherwise(0),
    )
    drawn = chunks.withColumn("_k", kept).where(F.col("_k") > 0)
    return drawn.select(F.explode(F.array_repeat(F.struct(*cols), F.col("_k"))).alias("r")).select("r.*")


def run_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Character and namespace names typed in spellings that differ only in case or outer white space."""
    origin = _origin(spark, root)
    values = origin.select(F.explode(F.array(
        F.struct(F.lit("pokemon").alias("field"), F.col("pokemon").alias("raw")),
        F.struct(F.lit("namespace").alias("field"), F.col("namespace").alias("raw")),
    )).alias("v")).select("v.*").where(F.col("raw").isNotNull())
    per_raw = values.groupBy("field", "raw").agg(F.count(F.lit(1)).alias("n"))
    normalized = F.lower(F.regexp_replace("raw", r"(?U)^\s+|\s+$", ""))
    out = per_raw.groupBy("field", normalized.alias("normalized")).agg(
        F.array_sort(F.collect_list("raw")).alias("variants"), F.sum("n").cast("long").alias("rows")
    )
    return out.where(F.size("variants") >= 2)


def run_top_reporters(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The twenty players with the most reports in each namespace."""
    per_user = _origin(spark, root).groupBy("namespace", "user_id").agg(
        F.count(F.lit(1)).alias("reports"), F.count_distinct("match_id").alias("matches")
    )
    out = top_k(per_user, ["namespace"], [F.col("reports").desc(), F.col("user_id").asc()], k)
    return out.select("namespace", F.col("rank").cast("int"), "user_id", "reports", "matches")


def run_aggregate_law_violations(spark: SparkSession, root: str) -> DataFrame:
    """Stored aggregate rows that break a law their counters must keep.

    The rows are reduced to one per identity first; pairs are then held against
    their mirror by the least and greatest totals of both.
    """
    aggs = read_aggregates(prepare(spark), root)
    ident = ["namespace", "time", "measure_name", "pokemon", "pokemon2", "move1", "move2"]
    c = F.col

    def gt(a, b):
        return F.coalesce(c(a) > c(b), F.lit(False))

    counters = ["first_picked", "first_picked_win", "second_picked", "second_picked_win", "first_banned",
                "first_banned_win", "second_banned", "second_banned_win", "banned", "match_total",
                "ally_win_total", "ally_match_total", "enemy_win_total", "enemy_match_total"]
    negative = F.lit(False)
    for x in counters:
        negative = negative | F.coalesce(c(x) < 0, F.lit(False))
    win_exceeds = (gt("first_picked_win", "first_picked") | gt("second_picked_win", "second_picked")
                   | gt("first_banned_win", "first_banned") | gt("second_banned_win", "second_banned")
                   | gt("ally_win_total", "ally_match_total") | gt("enemy_win_total", "enemy_match_total"))
    exceeds_total = F.lit(False)
    for x in ["first_picked", "second_picked", "first_banned", "second_banned", "banned"]:
        exceeds_total = exceeds_total | gt(x, "match_total")
    banned_range = F.coalesce(
        (c("banned") < F.when(c("first_banned").isNotNull() & c("second_banned").isNotNull(), F.greatest("first_banned", "second_banned")))
        | (c("banned") > c("first_banned") + c("second_banned")), F.lit(False))
    totals = ["ally_match_total", "enemy_match_total"]
    found = aggs.groupBy(*ident).agg(
        F.count(F.lit(1)).alias("rows"),
        F.bool_or(negative).alias("negative"), F.bool_or(win_exceeds).alias("win_exceeds_count"),
        F.bool_or(exceeds_total).alias("count_exceeds_total"), F.bool_or(banned_range).alias("banned_out_of_range"),
        *[f(x).alias(f"{name}_{x}") for x in totals for name, f in (("least", F.min), ("most", F.max))],
    ).withColumn("repeated_identity", c("rows") > 1)

    def broken(rows, laws):
        names = F.array_compact(F.array(*[F.when(c(x), F.lit(x)) for x in laws]))
        return rows.select(*ident, F.explode(names).alias("law"), "rows")

    pairs = found.where(c("measure_name") == AGG_PAIR).select(
        *ident, "rows", *[f"{name}_{x}" for x in totals for name in ("least", "most")])
    mirror = pairs.select(*[c(x).alias(f"m_{x}") for x in pairs.columns])
    opposite = {"pokemon": "pokemon2", "pokemon2": "pokemon"}
    same = reduce(lambda a, b: a & b, [c(x).eqNullSafe(c(f"m_{opposite.get(x, x)}")) for x in ident])
    differs = F.lit(False)
    for x in totals:
        # Both sides need a total: comparing with a NULL breaks no law.
        differs = differs | F.coalesce(
            (c(f"least_{x}") != c(f"m_most_{x}")) | (c(f"most_{x}") != c(f"m_least_{x}")), F.lit(False))
    matched = pairs.join(mirror, same, "left").select(
        *ident, "rows", c("m_rows").isNull().alias("pair_missing_mirror"), differs.alias("pair_asymmetric"))
    return broken(found, ["negative", "win_exceeds_count", "count_exceeds_total", "banned_out_of_range", "repeated_identity"]).unionByName(
        broken(matched, ["pair_missing_mirror", "pair_asymmetric"]))


def run_new_players_daily(spark: SparkSession, root: str) -> DataFrame:
    """New and active players per namespace and day."""
    users = _users(_processed(spark, root)).select("namespace", "user_id", F.to_date("time").alias("day"))
    active = users.distinct()
    first = users.groupBy("namespace", "user_id").agg(F.min("day").alias("first_day"))
    out = active.join(first, ["namespace", "user_id"])
    return out.groupBy("namespace", "day").agg(
        F.count(F.lit(1)).alias("active_players"), F.count_if(F.col("day") == F.col("first_day")).alias("new_players")
    )


def run_player_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Players of each first-day cohort that come back on each later day."""
    users = _users(_processed(spark, root)).select("namespace", "user_id", F.to_date("time").alias("day"))
    active = users.distinct()
    first = users.groupBy("namespace", "user_id").agg(F.min("day").alias("cohort_day"))
    rows = active.join(first, ["namespace", "user_id"])
    sizes = first.groupBy("namespace", "cohort_day").agg(F.count(F.lit(1)).alias("cohort_size"))
    retained = rows.groupBy("namespace", "cohort_day", F.datediff("day", "cohort_day").alias("day_offset")).agg(
        F.count(F.lit(1)).alias("retained"))
    out = retained.join(sizes, ["namespace", "cohort_day"])
    return out.select("namespace", "cohort_day", F.col("day_offset").cast("int"), "cohort_size", "retained")


def run_player_summary(spark: SparkSession, root: str) -> DataFrame:
    """Career summary per player: matches, wins, characters played and main character."""
    users = _users(_processed(spark, root))
    per_match = users.groupBy("namespace", "user_id", "match_id").agg(
        F.bool_or(F.col("result") == "win").alias("_won"), F.min("time").alias("_lo"), F.max("time").alias("_hi"))
    career = per_match.groupBy("namespace", "user_id").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if("_won").alias("wins"),
        F.min("_lo").alias("first_seen"), F.max("_hi").alias("last_seen"))
    per_char = users.where(F.col("pokemon").isNotNull()).groupBy("namespace", "user_id", "pokemon").agg(
        F.count_distinct("match_id").alias("_m"))
    chars = per_char.groupBy("namespace", "user_id").agg(
        F.count(F.lit(1)).alias("characters"),
        F.min(F.struct((-F.col("_m")).alias("neg"), F.col("pokemon"))).alias("_main"))
    out = career.join(chars, ["namespace", "user_id"], "left")
    return out.select("namespace", "user_id", "matches", "wins",
                      F.coalesce("characters", F.lit(0)).cast("long").alias("characters"),
                      F.col("_main.pokemon").alias("main_character"), "first_seen", "last_seen")


def player_matches(processed: DataFrame) -> DataFrame:
    """One row per (namespace, user_id, match_id): the player's earliest time there and the outcome."""
    return _users(processed).groupBy("namespace", "user_id", "match_id").agg(
        F.min("time").alias("time"),
        F.coalesce(F.bool_or(F.col("result") == "win"), F.lit(False)).alias("won"))


def _player_order():
    return [F.col("namespace").asc(), F.col("user_id").asc(), F.col("time").asc(), F.col("match_id").asc()]


def run_player_win_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest runs of consecutive wins and losses per player, and the final run."""
    pm = player_matches(_processed(spark, root))
    s = scan(pm, _player_order(), carry=["namespace", "user_id", "won"])
    new_player = ~(F.col("prev_namespace").eqNullSafe(F.col("namespace")) & F.col("prev_user_id").eqNullSafe(
        F.col("user_id")))
    starts = s.where(new_player | (F.col("won") != F.col("prev_won"))).select(
        "namespace", "user_id", "won", F.col("pos").alias("start"))
    ends = scan(starts, [F.col("start").asc()], carry=[], position="run_no")
    nxt = ends.select((F.col("run_no") - 1).alias("run_no"), F.col("start").alias("next_start"))
    last_pos = s.groupBy("namespace", "user_id").agg(F.max("pos").alias("_end"), F.count(F.lit(1)).alias("matches"))
    runs = join_null_safe(ends.join(nxt, "run_no", "left"), last_pos, ["namespace", "user_id"])
    # A run ends where the next run starts, or at its player's last match.
    stop = F.least(F.coalesce(F.col("next_start"), F.col("_end") + 1), F.col("_end") + 1)
    runs = runs.withColumn("length", stop - F.col("start"))
    out = runs.groupBy("namespace", "user_id", "matches").agg(
        F.max(F.when(F.col("won"), F.col("length"))).alias("longest_win_streak"),
        F.max(F.when(~F.col("won"), F.col("length"))).alias("longest_loss_streak"),
        F.max(F.struct("start", F.when(F.col("won"), F.col("length")).otherwise(-F.col("length")).alias("v")))
        .alias("_last_run"),
    )
    return out.select(
        "namespace", "user_id", "matches",
        F.coalesce("longest_win_streak", F.lit(0)).cast("long").alias("longest_win_streak"),
        F.coalesce("longest_loss_streak", F.lit(0)).cast("long").alias("longest_loss_streak"),
        F.col("_last_run.v").cast("long").alias("last_streak"),
    )


def run_player_sessions(spark: SparkSession, root: str, gap_minutes: int = 60) -> DataFrame:
    """Each player's matches split into sessions separated by gaps longer than ``gap_minutes``."""
    pm = player_matches(_processed(spark, root))
    s = scan(pm, _player_order(), carry=["namespace", "user_id", "time"])
    same_player = F.col("prev_namespace").eqNullSafe(F.col("namespace")) & F.col("prev_user_id").eqNullSafe(
        F.col("user_id"))
    gap = F.col("time") > F.col("prev_time") + F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    s = s.withColumn("_start", (~same_player | gap).cast("long"))
    s = prefix_sum(s, [F.col("pos").asc()], "_start", "_session_global")
    first = s.groupBy("namespace", "user_id").agg(F.min("_session_global").alias("_first"))
    s = join_null_safe(s, first, ["namespace", "user_id"])
    out = s.groupBy("namespace", "user_id", (F.col("_session_global") - F.col("_first") + 1).alias("session_no")).agg(
        F.min("time").alias("session_start"), F.max("time").alias("session_end"),
        F.count(F.lit(1)).alias("matches"), F.count_if("won").alias("wins"))
    return out.select("namespace", "user_id", F.col("session_no").cast("int"), "session_start", "session_end",
                      "matches", "wins")

