"""Jobs that change stored tables: what they return, what they store, and that a rerun changes nothing."""

import datetime as dt
import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from matchtally.operators import ingest, stats, store, versions
from matchtally.plans import corrections, daily, next_day, settlement, tables
from matchtally.plans.ingestion import QUARANTINE_SCHEMA
from matchtally.schemas import AGGREGATE, ORIGIN
from matchtally.sources.tables import read_aggregates, read_origin, read_payloads, read_processed


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def files(folder) -> set[str]:
    return {str(p) for p in Path(folder).rglob("*.parquet")}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_next_day_accounts_for_every_payload(spark, root, tmp_path):
    day = dt.date(2026, 3, 8)
    store_root = str(tmp_path)
    for run in (day - dt.timedelta(days=1), day):
        found = next_day.run_ingest_next_day(spark, root, run, store_root)
    checked = ingest.validate(read_payloads(spark, root)).where(F.to_date("received_at").between("2026-03-07", "2026-03-08")).collect()
    checked.sort(key=lambda r: (r.received_at, r.payload_id))
    holders, expected = {}, Counter()
    for r in checked:
        key, values = tuple(r[c] for c in ingest.RECORD_KEY), [r[c] for c in ingest.VALUE_COLUMNS]
        if r.errors:
            out = (r.payload_id, r.received_at, None, None, None, None, "invalid", None)
        elif key not in holders:
            holders[key] = (r.payload_id, values)
            out = (r.payload_id, r.received_at, *key, "stored", r.payload_id)
        else:
            holder, held = holders[key]
            out = (r.payload_id, r.received_at, *key, "repeat" if held == values else "conflict", holder)
        expected[out] += r.received_at.date() == day
    assert rows(found) == +expected
    assert {o[6] for o in +expected} >= {"stored", "repeat", "invalid"}

    stored = next_day.read_store(spark, store_root)
    quarantined = spark.read.parquet(f"{store_root}/quarantine")
    assert stored.count() == len(holders)
    before = rows(stored.withColumn("banned_pokemons", F.to_json("banned_pokemons"))), rows(quarantined.withColumn("errors", F.to_json("errors")))
    assert rows(next_day.run_ingest_next_day(spark, root, day, store_root)) == +expected
    again = next_day.read_store(spark, store_root).withColumn("banned_pokemons", F.to_json("banned_pokemons"))
    assert (rows(again), rows(spark.read.parquet(f"{store_root}/quarantine").withColumn("errors", F.to_json("errors")))) == before


def test_a_clash_with_an_earlier_day_reaches_the_quarantine(spark, tmp_path):
    # Report bodies made up for the test.
    body = {"match_id": "m", "user_id": "u", "winner": "first", "datetime": "2026-03-01T23:59:00Z", "pokemon": "A", "is_first_pick": True}
    other = json.dumps(body | {"winner": "second"})
    late = dt.datetime(2026, 3, 2, 0, 5)
    payloads = [(1, dt.datetime(2026, 3, 1, 23, 59, 30), json.dumps(body)), (2, late, other), (3, late, json.dumps(body)), (3, late, json.dumps(body)), (4, late, "no report")]
    spark.createDataFrame(payloads, "payload_id long, received_at timestamp, body string").write.parquet(f"{tmp_path}/report_payloads.parquet")
    next_day.run_ingest_next_day(spark, str(tmp_path), "2026-03-01", f"{tmp_path}/store")
    found = next_day.run_ingest_next_day(spark, str(tmp_path), "2026-03-02", f"{tmp_path}/store")
    assert sorted((r.payload_id, r.outcome, r.stored_payload_id) for r in found.collect()) == [
        (2, "conflict", 1), (3, "repeat", 1), (3, "repeat", 1), (4, "invalid", None)]
    kept = {(r.payload_id, r.reason, r.body) for r in spark.read.parquet(f"{tmp_path}/store/quarantine").collect()}
    assert kept == {(2, "conflict", other), (4, "invalid", "no report")}


def test_late_matches_are_settled_again(spark, root, tmp_path):
    facts, aggregates = str(tmp_path / "facts"), str(tmp_path / "aggregates")
    settlement.write_processed(read_processed(spark, root), facts)
    store.write_table(store.with_day(stats.all_daily_aggregates(read_processed(spark, root))), aggregates)
    found = rows(corrections.run_correct_late_matches(spark, root, facts, aggregates))
    late = {(r.namespace, r.match_id) for r in read_origin(spark, root).where(
        "received_at >= time + INTERVAL 30 MINUTES AND namespace IN ('default', 'default_free')").collect()}
    stored, fresh = rows(read_processed(spark, root)), rows(settlement.run_settle_origin_backfill(spark, root))
    assert found == Counter({r: n for r, n in stored.items() if r[:2] not in late}) + Counter({r: n for r, n in fresh.items() if r[:2] in late})

    corrected = spark.read.schema(AGGREGATE).parquet(aggregates).select(*AGGREGATE.names)
    assert rows(corrected) == rows(stats.all_daily_aggregates(settlement.read_processed_store(spark, facts)))
    before = files(facts) | files(aggregates)
    assert rows(corrections.run_correct_late_matches(spark, root, facts, aggregates)) == found
    assert files(facts) | files(aggregates) == before


def test_compaction_publishes_a_version_and_keeps_what_it_drops(spark, root, tmp_path):
    table, quarantine = str(tmp_path / "origin"), str(tmp_path / "quarantine")
    kept = rows(tables.run_compact_origin_table(spark, root, table, quarantine))
    first = versions.current(spark, table)
    everything = rows(read_origin(spark, root))
    at = [ORIGIN.names.index(c) for c in (*tables.ORIGIN_KEY, *tables.ORIGIN_VALUES)]
    claims = Counter()
    for r, n in everything.items():
        claims[tuple(r[i] for i in at)] += n
    held = {tuple(r[i] for i in at) for r in kept}
    assert spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine).count() == sum(n for claim, n in claims.items() if claim not in held)
    assert rows(tables.run_compact_origin_table(spark, root, table, quarantine)) == kept
    assert versions.current(spark, table) == first


def test_readers_see_only_complete_versions(spark, tmp_path):
    table = str(tmp_path / "table")
    assert versions.current(spark, table) is None
    old = versions.publish(spark.range(3).withColumn("day", F.lit(1)), table, ["day"])
    # A version whose writer stopped halfway has no mark of completion.
    (tmp_path / "table" / "version-000002").mkdir()
    assert versions.current(spark, table) == old
    assert versions.publish(spark.range(2).withColumn("day", F.lit(1)), table, ["day"]) == versions.current(spark, table) != old


def test_merged_statistics_keep_what_was_not_computed(spark, root, tmp_path):
    path, day = str(tmp_path / "aggregates"), dt.date(2026, 3, 10)
    store.write_table(store.with_day(read_aggregates(spark, root)), path)
    found = rows(daily.run_merge_daily_statistics(spark, root, day, path))
    key = [AGGREGATE.names.index(c) for c in store.AGGREGATE_KEY]
    computed = Counter()
    for job in (daily.run_character_stats, daily.run_move_stats, daily.run_pair_stats):
        computed += rows(stats.to_aggregate_layout(job(spark, root, day)))
    keys = {tuple(r[i] for i in key) for r in computed}
    stored = rows(read_aggregates(spark, root))
    assert found == Counter({r: n for r, n in stored.items() if tuple(r[i] for i in key) not in keys}) + computed
    assert any(n > 1 for n in found.values())
    assert rows(daily.run_merge_daily_statistics(spark, root, day, path)) == found
