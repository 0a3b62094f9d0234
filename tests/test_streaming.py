"""Streams give the batch result whatever the batching, also across a restart."""

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import spark_rows
from matchtally.operators import ingest
from matchtally.plans import analytics, daily, ingestion
from matchtally.sources.tables import read_origin, read_payloads, read_processed
from matchtally.streaming import jobs


def split_table(df, name, column, parts, upto=None):
    """Write ``df`` as ``parts`` files ordered by ``column`` under a new root; return (root, writer)."""
    root = tempfile.mkdtemp(prefix="stream-src-")
    ordered = df.withColumn("_k", F.ntile(parts).over(Window.orderBy(column, *df.columns)))

    def write(i):
        ordered.where(F.col("_k") == i + 1).drop("_k").coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")

    for i in range(upto if upto is not None else parts):
        write(i)
    return root, write


@pytest.fixture(scope="module")
def small_payloads(spark, sf0001):
    return read_payloads(spark, sf0001)


def test_stream_ingest_equals_batch_with_restart(spark, sf0001, small_payloads):
    root, write = split_table(small_payloads, "report_payloads", "received_at", 4, upto=2)
    work = tempfile.mkdtemp(prefix="stream-work-")
    jobs.run_stream_ingest(spark, root, work_root=work, max_files_per_trigger=1)
    write(2)
    write(3)
    streamed = jobs.run_stream_ingest(spark, root, work_root=work, max_files_per_trigger=1)
    expected = ingest.first_arrivals(ingest.valid_rows(ingest.validate(small_payloads)))
    assert spark_rows(streamed)[1] == spark_rows(expected.select(*streamed.columns))[1]
    quarantined = jobs.stream_quarantine(spark, work)
    assert spark_rows(quarantined)[1] == spark_rows(ingestion.run_quarantine_reports(spark, sf0001))[1]


def test_stream_late_reports_cover_each_valid_row_once(spark, sf0001, small_payloads):
    root, _ = split_table(small_payloads, "report_payloads", "received_at", 3)
    out = jobs.run_stream_late_reports(spark, root, max_files_per_trigger=1)
    assert out.count() == out.select("payload_id", "received_at").count()
    statuses = {r["status"] for r in out.select("status").distinct().collect()}
    assert statuses <= {"on_time", "late", "rejected"}
    rejected = out.where(F.col("status") == "rejected").count()
    valid = ingest.valid_rows(ingest.validate(small_payloads)).count()
    assert out.count() - rejected == valid


def test_stream_hourly_counts_equal_batch(spark, sf0001):
    origin = read_origin(spark, sf0001)
    root, _ = split_table(origin, "origin_reports", "received_at", 3)
    streamed = jobs.run_stream_hourly_report_counts(spark, root, max_files_per_trigger=1)
    batch = analytics.run_hourly_report_counts(spark, sf0001).select("namespace", "hour", "reports")
    assert spark_rows(streamed)[1] == spark_rows(batch)[1]


def test_stream_daily_stats_equal_batch_days(spark, sf0001):
    processed = read_processed(spark, sf0001)
    root, _ = split_table(processed, "processed_records", "time", 3)
    streamed = jobs.run_stream_daily_stats(spark, root, max_files_per_trigger=1)
    day = streamed.agg(F.max("time")).collect()[0][0]
    one_day = streamed.where(F.col("time") == day)
    assert spark_rows(one_day)[1] == spark_rows(daily.run_character_stats(spark, sf0001, day=day.date()))[1]


def test_quorum_alerts_by_brute_force(spark, sf0001):
    origin = read_origin(spark, sf0001)
    root, _ = split_table(origin, "origin_reports", "received_at", 2)
    streamed = {(r["namespace"], r["match_id"]): (r["claim"], r["quorum_at"], r["reports_at_quorum"])
                for r in jobs.run_stream_quorum_alerts(spark, root, max_files_per_trigger=1).collect()}
    rows = origin.where(F.col("namespace").isin("default", "default_free")).select(
        "namespace", "match_id", "winner", "received_at").collect()
    by_match = {}
    for r in rows:
        by_match.setdefault((r["namespace"], r["match_id"]), []).append(r)
    rank = {"first": 0, "second": 1, "invalid": 2}
    expected = {}
    for key, rs in by_match.items():
        for t in sorted({r["received_at"] for r in rs}):
            upto = [r for r in rs if r["received_at"] <= t]
            counts = {}
            for r in upto:
                counts[r["winner"]] = counts.get(r["winner"], 0) + 1
            hit = sorted((rank.get(c, 3), c) for c, n in counts.items() if n >= 5)
            if hit:
                expected[key] = (hit[0][1], t, len(upto))
                break
    assert streamed == expected


def test_stream_consensus_independent_of_batching(spark, sf0001):
    origin = read_origin(spark, sf0001)
    whole, _ = split_table(origin, "origin_reports", "received_at", 1)
    parts, _ = split_table(origin, "origin_reports", "received_at", 3)
    one = jobs.run_stream_consensus(spark, whole)
    three = jobs.run_stream_consensus(spark, parts, max_files_per_trigger=1)
    assert one.count() > 0
    assert spark_rows(one)[1] == spark_rows(three)[1]


def test_scheduled_windows_follow_the_lookback(spark):
    import datetime as dt

    from matchtally.operators import consensus
    from matchtally.schemas import ORIGIN

    base = dt.datetime(2026, 3, 1, 12, 0)

    def row(offset_min, late_min):
        t = base + dt.timedelta(minutes=offset_min)
        return ("default", "u", "m", "user_result", t, "first", "A", True, None, None, None, None, None, None,
                t + dt.timedelta(minutes=late_min))
    df = spark.createDataFrame([row(5, 1), row(0, 1), row(0, 45), row(0, -90)], ORIGIN)
    step = 30 * 60 * 1_000_000
    lo = int(dt.datetime(2026, 3, 1, 0, 0, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    tagged = consensus.scheduled_windows(df, lo, lo + 48 * step, 30).collect()
    runs = sorted((r["time"], r["received_at"] - r["time"], r["run_time"]) for r in tagged)
    # At 12:05, arrived a minute later: only the 12:30 run sees it.
    on_time = [rt for t, d, rt in runs if d == dt.timedelta(minutes=1) and t.minute == 5]
    assert on_time == [dt.datetime(2026, 3, 1, 12, 30)]
    # Exactly 30 minutes before the next run: outside every window (strictly after the window start only).
    assert [rt for t, d, rt in runs if d == dt.timedelta(minutes=1) and t.minute == 0] == []
    # 45 minutes late: no run sees it.
    assert [rt for _, d, rt in runs if d == dt.timedelta(minutes=45)] == []
    # Arrived 90 minutes before its time: every run from arrival until 30 minutes after its time.
    early = [rt for _, d, rt in runs if d == dt.timedelta(minutes=-90)]
    assert early[0] == dt.datetime(2026, 3, 1, 10, 30) and early[-1] == dt.datetime(2026, 3, 1, 12, 0)
