"""CSV files match Python's csv writer byte for byte (names are made up for the test)."""

import csv
import datetime as dt
import io
import tempfile
from pathlib import Path

from matchtally.operators import stats
from matchtally.plans.exports import export_kind
from matchtally.schemas import AGGREGATE, EXPORT_COLUMNS

DAY = dt.date(2026, 3, 5)
T = dt.datetime(2026, 3, 5)


def agg_row(ns, kind, pokemon, **counters):
    row = {f.name: None for f in AGGREGATE.fields}
    row.update(namespace=ns, time=T, measure_name=kind, pokemon=pokemon, **counters)
    return tuple(row[f.name] for f in AGGREGATE.fields)


def layout(spark):
    rows = [
        ("aggregate_by_pokemon", i, c, lab)
        for i, (c, lab) in enumerate([
            ("pokemon", "Character"), ("date", "Date"), ("first_picked", "Picks, first"),
            ("first_picked_win", 'Wins "first"'), ("second_picked", "P2"), ("second_picked_win", "W2"),
            ("first_banned", "B1"), ("first_banned_win", "BW1"), ("second_banned", "B2"),
            ("second_banned_win", "BW2"), ("banned", "B"), ("match_total", "M"),
        ])
    ]
    return spark.createDataFrame(rows, EXPORT_COLUMNS)


def counters(fp, sp, b):
    return dict(first_picked=fp, first_picked_win=0, second_picked=sp, second_picked_win=0, first_banned=0,
                first_banned_win=0, second_banned=0, second_banned_win=0, banned=b, match_total=9)


def test_character_export_bytes(spark):
    rows = [
        agg_row("ns, one", "aggregate_by_pokemon", 'Quo"te', **counters(1, 1, 0)),
        agg_row("ns, one", "aggregate_by_pokemon", " Spaced ", **counters(3, 0, 1)),
        agg_row("ns, one", "aggregate_by_pokemon", "Comma,Name", **counters(1, 1, 0)),
        agg_row("ns, one", "aggregate_by_pokemon", "Comma,Name", **counters(1, 1, 0)),
        agg_row("empty_ns", "aggregate_by_pokemon_move", "A"),
    ]
    aggregates = spark.createDataFrame(rows, AGGREGATE)
    out = tempfile.mkdtemp(prefix="export-test-")
    lines = export_kind(spark, aggregates, layout(spark), "aggregate_by_pokemon", DAY, out)
    got = lines.orderBy("namespace", "line").collect()
    assert [(r["namespace"], r["line"], r["pokemon"]) for r in got] == [
        ("ns, one", 1, " Spaced "), ("ns, one", 2, "Comma,Name"), ("ns, one", 3, "Comma,Name"),
        ("ns, one", 4, 'Quo"te'),
    ]
    buf = io.StringIO()
    w = csv.writer(buf)
    w.writerow(["Character", "Date", "Picks, first", 'Wins "first"', "P2", "W2", "B1", "BW1", "B2", "BW2", "B", "M"])
    for r in got:
        w.writerow([r["pokemon"], "2026-03-05", r["first_picked"], 0, r["second_picked"], 0, 0, 0, 0, 0,
                    r["banned"], 9])
    written = Path(out, "ns, one", "aggregate_by_pokemon", "2026-03-05.csv").read_bytes()
    assert written == buf.getvalue().encode("utf-8")
    header_only = Path(out, "empty_ns", "aggregate_by_pokemon", "2026-03-05.csv").read_bytes()
    assert header_only == buf.getvalue().encode("utf-8").split(b"\r\n")[0] + b"\r\n"
    # A rerun replaces the same files with the same bytes.
    export_kind(spark, aggregates, layout(spark), "aggregate_by_pokemon", DAY, out)
    assert Path(out, "ns, one", "aggregate_by_pokemon", "2026-03-05.csv").read_bytes() == written


def test_null_moves_are_empty_fields(spark):
    rows = [agg_row("n", "aggregate_by_pokemon_move", "A", first_picked=0, second_picked=0, first_picked_win=0,
                    second_picked_win=0, match_total=2)]
    aggregates = spark.createDataFrame(rows, AGGREGATE)
    labels = ["Character", "Move 1", "Move 2", "Date", "a", "b", "c", "d", "Matches"]
    cols = ["pokemon", "move1", "move2", "date", "first_picked", "first_picked_win", "second_picked",
            "second_picked_win", "match_total"]
    layout_df = spark.createDataFrame(
        [("aggregate_by_pokemon_move", i, c, lab) for i, (c, lab) in enumerate(zip(cols, labels))], EXPORT_COLUMNS
    )
    out = tempfile.mkdtemp(prefix="export-test-")
    export_kind(spark, aggregates, layout_df, "aggregate_by_pokemon_move", DAY, out)
    text = Path(out, "n", "aggregate_by_pokemon_move", "2026-03-05.csv").read_bytes()
    assert text.split(b"\r\n")[1] == b"A,,,2026-03-05,0,0,0,0,2"


def test_stats_rows_fit_the_aggregate_layout(spark, sf001):
    from matchtally.sources.tables import read_processed

    out = stats.to_aggregate_layout(stats.with_day_time(stats.character_counters(
        stats.daily_rows(read_processed(spark, sf001), day=DAY))))
    assert [f.name for f in out.schema.fields] == [f.name for f in AGGREGATE.fields]
