"""Ingest rules on hand-built payloads (all bodies are made up for the test)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from matchtally.operators import ingest
from matchtally.schemas import PAYLOADS

ARRIVAL = dt.datetime(2026, 3, 2, 12, 0, 0)


def report(**over):
    body = {
        "match_id": "g1", "user_id": "u1", "winner": "first", "datetime": "2026-03-02T11:59:00Z",
        "pokemon": "A", "moves": {"move1": "x", "move2": "y"}, "is_first_pick": True,
        "banned_pokemons": ["Z"], "rate": 1500.9,
    }
    for k, v in over.items():
        if v is KeyError:
            body.pop(k, None)
        else:
            body[k] = v
    return json.dumps(body)


def run(spark, bodies, received=ARRIVAL):
    rows = [(i, received, b) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, PAYLOADS)
    return ingest.validate(df).orderBy("payload_id").collect()


def test_accepted_variants(spark):
    out = run(spark, [
        report(namespace=KeyError, extra_key=1, is_first_pick="true"),
        report(is_first_pick="Off"),
        report(is_first_pick=1),
        report(datetime="2026-03-02T20:59:00+09:00"),
        "  " + report() + "\n",
        report(datetime=1772452740),
        report(moves=None, banned_pokemons=None, rate=None),
        report(rate="1500.5"),
        report(banned_pokemons=[]),
    ])
    assert all(r["errors"] == [] for r in out), [r["errors"] for r in out]
    assert out[0]["namespace"] == "default" and out[0]["is_first_pick"] is True
    assert out[1]["is_first_pick"] is False and out[2]["is_first_pick"] is True
    assert out[3]["time"] == dt.datetime(2026, 3, 2, 11, 59)
    assert out[5]["time"] == dt.datetime(2026, 3, 2, 11, 59)
    assert out[6]["move1"] is None and out[6]["banned_pokemon_0"] is None and out[6]["rate"] is None
    assert out[7]["rate"] == 1500
    assert out[8]["banned_pokemons"] is None and out[8]["banned_pokemon_0"] is None


@pytest.mark.parametrize("body", [
    report(user_id=KeyError),
    report(match_id=1),
    report(namespace=None),
    report(winner="draw"),
    report(winner="First"),
    report(moves={"move1": "x"}),
    report(datetime="2026-03-02T11:59:00"),
    report(rate="NaN"),
    report(banned_pokemons="Z"),
    report(banned_pokemons=["Z", 3]),
    report(is_first_pick="maybe"),
    report(pokemon=None),
    "{bad",
    "[]",
    '{"match_id": "g1", "match_id": "g2"}',
    '{"rate": NaN}',
])
def test_quarantined(spark, body):
    (row,) = run(spark, [body])
    assert row["errors"], body


def test_freshness_limit(spark):
    exact = report(datetime="2026-03-01T12:00:00Z")
    older = report(datetime="2026-03-01T11:59:59.999Z")
    future = report(datetime="2026-03-03T12:00:00Z")
    out = run(spark, [exact, older, future])
    assert [bool(r["errors"]) for r in out] == [False, True, False]


@pytest.mark.parametrize("rate,stored", [(0, None), (0.5, 0), (1500.9, 1500), (-1.9, -1)])
def test_rate_truncation(spark, rate, stored):
    (row,) = run(spark, [report(rate=rate)])
    assert row["errors"] == [] and row["rate"] == stored


def test_first_arrival_and_conflicts(spark):
    same = report()
    other = report(pokemon="B")
    rows = [
        (10, ARRIVAL, same),
        (11, ARRIVAL + dt.timedelta(seconds=5), same),
        (10, ARRIVAL, same),
        (12, ARRIVAL + dt.timedelta(seconds=9), other),
    ]
    df = spark.createDataFrame(rows, PAYLOADS)
    valid = ingest.valid_rows(ingest.validate(df))
    kept = ingest.first_arrivals(valid).collect()
    assert len(kept) == 1 and kept[0]["payload_id"] == 10 and kept[0]["pokemon"] == "A"
    clashes = ingest.conflicts(valid).collect()
    assert [(r["payload_id"], r["stored_payload_id"], r["reason"]) for r in clashes] == [(12, 10, "conflict")]


def test_parse_flags(spark):
    rows = [(1, ARRIVAL, report(extra=1, match_id=7)), (2, ARRIVAL, '{"a": 1, "a": 2}'), (3, ARRIVAL, "nope")]
    df = spark.createDataFrame(rows, PAYLOADS)
    out = ingest.parse_fields(ingest.decode(df)).orderBy("payload_id").collect()
    assert out[0]["parsed"] and out[0]["match_id"] is None and out[0]["has_unknown_keys"]
    assert out[0]["rate"] == pytest.approx(1500.9) and out[0]["banned_pokemons"] == ["Z"]
    assert not out[1]["parsed"] and out[1]["match_id"] is None
    assert not out[2]["parsed"]


def test_every_payload_row_is_accounted_for(spark, sf001):
    from matchtally.sources.tables import read_payloads

    payloads = read_payloads(spark, sf001)
    validated = ingest.validate(payloads)
    bad = ingest.quarantine(validated).count()
    good = ingest.valid_rows(validated).count()
    assert bad + good == payloads.count()
    kept = ingest.first_arrivals(ingest.valid_rows(validated)).count()
    assert 0 < kept <= good
    assert validated.where(F.col("errors").isNull()).count() == 0
