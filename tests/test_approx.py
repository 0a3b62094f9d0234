"""Approximate and sampling queries stay within their stated error bounds."""

import math
from collections import Counter

from pyspark.sql import functions as F

from matchtally.plans import analytics
from matchtally.sources.tables import read_origin


def test_daily_players_within_five_percent(spark, sf001):
    origin = read_origin(spark, sf001)
    exact = {(r["namespace"], r["day"]): r["n"] for r in origin.groupBy("namespace", F.to_date("time").alias("day"))
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    est = {(r["namespace"], r["day"]): r["players_estimate"]
           for r in analytics.run_approx_daily_players(spark, sf001).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n + 1e-9, (k, est[k], n)


def test_delay_quantiles_within_one_percent_rank(spark, sf001):
    origin = read_origin(spark, sf001)
    rows = origin.select("namespace", F.to_date("received_at").alias("day"),
                         (F.unix_millis("received_at") - F.unix_millis("time")).alias("d")).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r["namespace"], r["day"]), []).append(r["d"])
    out = analytics.run_approx_report_delay_quantiles(spark, sf001).collect()
    assert len(out) == len(groups)
    for r in out:
        values = sorted(groups[(r["namespace"], r["day"])])
        n = len(values)
        assert r["reports"] == n
        for q, col in [(0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")]:
            est = r[col]
            lo = sum(v < est for v in values)
            hi = sum(v <= est for v in values)
            exact_value = values[max(0, math.ceil(q * n) - 1)]
            rank_ok = lo - 0.01 * n <= q * n <= hi + 0.01 * n
            value_ok = abs(est - exact_value) <= 0.01 * abs(exact_value)
            assert rank_ok or value_ok, (r["namespace"], r["day"], col)


def test_heavy_characters_thresholds(spark, sf001):
    origin = read_origin(spark, sf001).select("namespace", F.to_date("time").alias("day"), "pokemon").collect()
    n, c = Counter(), Counter()
    for r in origin:
        n[(r["namespace"], r["day"])] += 1
        c[(r["namespace"], r["day"], r["pokemon"])] += 1
    got = {(r["namespace"], r["day"], r["pokemon"]): r["count_estimate"]
           for r in analytics.run_approx_heavy_characters(spark, sf001).collect()}
    for key, count in c.items():
        total = n[key[:2]]
        if count >= 0.011 * total:
            assert key in got
        if count < 0.009 * total:
            assert key not in got
        if key in got:
            assert abs(got[key] - count) <= 0.001 * total


def test_sample_is_repeatable_and_sized(spark, sf001):
    origin = read_origin(spark, sf001)
    first = analytics.run_sampled_report_audit(spark, sf001, seed=11).collect()
    again = analytics.run_sampled_report_audit(spark, sf001, seed=11).collect()
    assert Counter(map(tuple, first)) == Counter(map(tuple, again))
    population = Counter(map(tuple, origin.collect()))
    picked = Counter(map(tuple, first))
    assert all(picked[r] <= population[r] for r in picked)
    per_ns = Counter(r[0] for r in population.elements())
    drawn = Counter(r[0] for r in picked.elements())
    for ns, size in per_ns.items():
        expected = 0.01 * size
        assert abs(drawn.get(ns, 0) - expected) <= 4 * math.sqrt(expected) + 1, ns
