"""Bodies that once stopped a run or slipped through, stored statistics, and scans over many partitions."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from matchtally.operators import ingest, sequence
from matchtally.plans import daily, ingestion
from matchtally.schemas import AGGREGATE
from matchtally.sources.tables import read_table

ARRIVAL = dt.datetime(2026, 3, 2, 12)
# Made up for the test.
GOOD = {"match_id": "m", "user_id": "u", "winner": "first", "datetime": "2026-03-02T11:00:00Z", "pokemon": "A", "is_first_pick": True}


@pytest.mark.parametrize("body, valid", [
    (json.dumps(GOOD), True),
    (json.dumps(GOOD) + "  \n", True),
    (json.dumps(GOOD) + " junk", False),
    (json.dumps(GOOD) + "] junk", False),
    (json.dumps(GOOD) + json.dumps(GOOD), False),
    (json.dumps(GOOD | {"rate": "1500.5"}), True),
    (json.dumps(GOOD | {"rate": "1500f"}), False),
    (json.dumps(GOOD | {"rate": 1e300}), False),
    (json.dumps(GOOD | {"datetime": 1e29}), False),
])
def test_each_body_is_judged_without_stopping_the_run(spark, body, valid):
    rows = spark.createDataFrame([(1, ARRIVAL, body)], "payload_id long, received_at timestamp, body string")
    (row,) = ingest.validate(rows).collect()
    assert (not row.errors) == valid


def test_scan_keeps_every_row_when_partitions_are_merged(spark):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "1m")
    try:
        n = 1_000_000
        rows = spark.range(n).select((F.xxhash64("id") % 1000).alias("k"), "id", F.repeat(F.lit("x"), 20).alias("pad"))
        got = sequence.scan(rows, [F.col("k"), F.col("id")], ["id"]).agg(F.count("*"), F.count_distinct("pos"), F.max("pos"), F.count("prev_id")).first()
        assert tuple(got) == (n, n, n, n - 1)
    finally:
        spark.conf.set(size, before)


def test_a_second_run_of_daily_statistics_changes_nothing(spark, sf0001, tmp_path):
    path = str(tmp_path / "aggregates")
    columns = [f.name for f in AGGREGATE.fields]
    stored = []
    for _ in range(2):
        daily.run_character_stats(spark, sf0001, store_path=path)
        daily.run_pair_stats(spark, sf0001, store_path=path)
        stored.append(sorted(map(str, spark.read.parquet(path).select(*columns).collect())))
    assert stored[0] == stored[1] and stored[0]
    assert read_table(spark, sf0001, "aggregate_records").columns == columns


def test_repeated_ingest_keeps_the_quarantine_and_sees_stored_reports(spark, tmp_path):
    def ingest_run(name, *rows):
        # Bodies made up for the test.
        table = spark.createDataFrame([(i, ARRIVAL + dt.timedelta(seconds=i), b) for i, b in rows], "payload_id long, received_at timestamp, body string")
        table.write.mode("overwrite").parquet(str(tmp_path / name / "report_payloads.parquet"))
        origin = ingestion.run_ingest_reports(spark, str(tmp_path / name), str(tmp_path / "origin"), str(tmp_path / "quarantine"))
        kept = sorted((r.payload_id, r.winner) for r in origin.collect())
        bad = spark.read.parquet(str(tmp_path / "quarantine")).collect()
        return kept, sorted((r.payload_id, r.reason, r.body) for r in bad)

    good, other = json.dumps(GOOD), json.dumps(GOOD | {"winner": "second"})
    assert ingest_run("a", (1, good), (2, "broken")) == ([(1, "first")], [(2, "invalid", "broken")])
    both = ([(1, "first")], [(2, "invalid", "broken"), (3, "conflict", other), (4, "invalid", "worse")])
    for _ in range(2):
        assert ingest_run("b", (3, other), (4, "worse"), (5, good)) == both
