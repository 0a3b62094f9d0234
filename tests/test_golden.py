"""A hand-worked case: four matches, expected facts and counters (all rows made up for the test)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchtally.operators import consensus, stats
from matchtally.schemas import ORIGIN

T1 = dt.datetime(2024, 1, 1, 12, 0)
T2 = dt.datetime(2024, 1, 2, 0, 0)

# match, user, first side?, claimed winner, character, move1, move2, first ban
REPORTS = [
    ("g1", "u1", True, "first", "A", "x", "y", "Z"),
    ("g1", "u2", True, "first", "B", "x", "y", "Z"),
    ("g1", "u3", True, "first", "B", None, None, "C"),
    ("g1", "u4", False, "first", "A", "x", "y", "C"),
    ("g1", "u5", False, "first", "C", "x", "z", "empty"),
    ("g1", "u6", False, "second", "C", "x", "z", None),
    ("g2", "u1", True, "second", "A", "x", "y", None),
    ("g2", "u2", True, "second", "A", "x", "y", None),
    ("g2", "u3", False, "second", "B", "x", "y", None),
    ("g2", "u4", False, "second", "B", "x", "y", None),
    ("g2", "u5", False, "second", "C", "x", "z", None),
    *[("g3", f"u{i}", True, "first", "A", "x", "y", "B") for i in range(1, 5)],
    *[("g4", f"u{i}", True, "invalid", "A", "x", "y", "B") for i in range(1, 6)],
]


@pytest.fixture(scope="module")
def origin(spark):
    rows = [
        ("default", u, m, "user_result", T2 if m == "g2" else T1, w, p, fp, m1, m2, b, None, None, None,
         (T2 if m == "g2" else T1) + dt.timedelta(seconds=5))
        for m, u, fp, w, p, m1, m2, b in REPORTS
    ]
    return spark.createDataFrame(rows, ORIGIN)


@pytest.fixture(scope="module")
def processed(origin):
    window = consensus.consensus_window(origin, "2024-01-01 12:10:00")
    return consensus.processed_facts(window).cache()


def test_verdicts(origin):
    window = consensus.consensus_window(origin, "2024-01-01 12:10:00")
    got = {(r["match_id"], r["winner"]) for r in consensus.match_results(window).collect()}
    assert got == {("g1", "first"), ("g2", "second")}


def test_user_rows(origin):
    window = consensus.consensus_window(origin, "2024-01-01 12:10:00")
    rows = consensus.user_results(window).collect()
    assert len(rows) == 11
    winners = {(r["match_id"], r["user_id"]) for r in rows if r["result"] == "win"}
    assert winners == {("g1", "u1"), ("g1", "u2"), ("g1", "u3"), ("g2", "u3"), ("g2", "u4"), ("g2", "u5")}


def test_ban_rows(origin):
    window = consensus.consensus_window(origin, "2024-01-01 12:10:00")
    rows = consensus.ban_results(window).collect()
    assert sorted((r["match_id"], r["ban_key"] or "") for r in rows) == [
        ("g1", "firstC"), ("g1", "firstZ"), ("g1", "secondC"), ("g2", "")]


def test_character_counters(processed):
    out = stats.character_stats(processed, dt.date(2024, 1, 1)).orderBy("pokemon").collect()
    cols = ["first_picked", "first_picked_win", "second_picked", "second_picked_win", "first_banned",
            "first_banned_win", "second_banned", "second_banned_win", "banned", "match_total"]
    got = {r["pokemon"]: [r[c] for c in cols] for r in out}
    assert got == {
        "A": [2, 1, 1, 0, 0, 0, 0, 0, 0, 2],
        "B": [1, 1, 1, 1, 0, 0, 0, 0, 0, 2],
        "C": [0, 0, 2, 1, 1, 1, 1, 0, 1, 2],
    }


def test_move_counters(processed):
    out = stats.move_stats(processed, dt.date(2024, 1, 1)).collect()
    got = {(r["pokemon"], r["move1"], r["move2"]): (r["first_picked"], r["second_picked"], r["first_picked_win"],
                                                    r["second_picked_win"], r["match_total"]) for r in out}
    assert got == {
        ("A", "x", "y"): (2, 1, 1, 0, 2),
        ("B", None, None): (0, 0, 0, 0, 2),
        ("B", "x", "y"): (1, 1, 1, 1, 2),
        ("C", "x", "z"): (0, 2, 0, 1, 2),
    }


def test_pair_counters(processed):
    out = stats.pair_stats(processed, dt.date(2024, 1, 1)).collect()
    got = {(r["pokemon"], r["pokemon2"]): (r["ally_win_total"], r["ally_match_total"], r["enemy_win_total"],
                                           r["enemy_match_total"]) for r in out}
    assert got == {
        ("A", "B"): (1, 1, 0, 2), ("A", "C"): (0, 1, 1, 2), ("B", "A"): (1, 1, 2, 2),
        ("B", "C"): (1, 1, 1, 1), ("C", "A"): (0, 1, 1, 2), ("C", "B"): (1, 1, 0, 1),
    }


def test_midnight_row_counts_in_both_days(processed):
    both = stats.character_stats(processed, dt.date(2024, 1, 2)).where(F.col("pokemon") == "A").collect()
    assert both[0]["match_total"] == 1 and both[0]["first_picked"] == 1


def test_merge_is_idempotent_and_replaces_equal_keys(spark, origin, processed):
    import tempfile

    from matchtally.plans.settlement import merge_processed, read_processed_store, write_processed

    path = tempfile.mkdtemp(prefix="merge-test-") + "/processed"
    write_processed(processed, path)
    before = read_processed_store(spark, path).count()
    later = consensus.processed_facts(consensus.consensus_window(origin, "2024-01-02 00:10:00"))
    merge_processed(spark, path, later)
    once = sorted(map(tuple, read_processed_store(spark, path).collect()), key=str)
    merge_processed(spark, path, later)
    twice = sorted(map(tuple, read_processed_store(spark, path).collect()), key=str)
    assert once == twice
    # The later run only sees g2, whose keys equal the stored ones: nothing is added.
    assert len(once) == before
