"""Explicit schemas of every stored table.

Tables are always read with these schemas, never inferred, so a scan only
decodes the columns a query asks for and a drifting file fails loudly.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, B, L, I, D = (
    T.StringType(),
    T.TimestampType(),
    T.BooleanType(),
    T.LongType(),
    T.IntegerType(),
    T.DateType(),
)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


PAYLOADS = _struct(("payload_id", L), ("received_at", TS), ("body", S))

ORIGIN = _struct(
    ("namespace", S),
    ("user_id", S),
    ("match_id", S),
    ("measure_name", S),
    ("time", TS),
    ("winner", S),
    ("pokemon", S),
    ("is_first_pick", B),
    ("move1", S),
    ("move2", S),
    ("banned_pokemon_0", S),
    ("banned_pokemon_1", S),
    ("banned_pokemon_2", S),
    ("rate", L),
    ("received_at", TS),
)

# Rows written by ingest: the origin layout plus the full ban list and the
# payload that produced the row.
INGESTED = _struct(
    ("namespace", S),
    ("user_id", S),
    ("match_id", S),
    ("measure_name", S),
    ("time", TS),
    ("winner", S),
    ("pokemon", S),
    ("is_first_pick", B),
    ("move1", S),
    ("move2", S),
    ("banned_pokemons", T.ArrayType(S)),
    ("banned_pokemon_0", S),
    ("rate", L),
    ("received_at", TS),
    ("payload_id", L),
)

PROCESSED = _struct(
    ("namespace", S),
    ("match_id", S),
    ("time", TS),
    ("measure_name", S),
    ("user_id", S),
    ("ban_key", S),
    ("winner", S),
    ("pick_order", S),
    ("result", S),
    ("pokemon", S),
    ("move1", S),
    ("move2", S),
    ("rate", L),
    ("banned_pokemon", S),
)

CHARACTER_COUNTERS = (
    "first_picked",
    "first_picked_win",
    "second_picked",
    "second_picked_win",
    "first_banned",
    "first_banned_win",
    "second_banned",
    "second_banned_win",
    "banned",
    "match_total",
)

MOVE_COUNTERS = (
    "first_picked",
    "second_picked",
    "first_picked_win",
    "second_picked_win",
    "match_total",
)

PAIR_COUNTERS = ("ally_win_total", "ally_match_total", "enemy_win_total", "enemy_match_total")

AGGREGATE = _struct(
    ("namespace", S),
    ("time", TS),
    ("measure_name", S),
    ("pokemon", S),
    ("pokemon2", S),
    ("move1", S),
    ("move2", S),
    *[(c, L) for c in CHARACTER_COUNTERS],
    *[(c, L) for c in PAIR_COUNTERS],
)

EXPORT_COLUMNS = _struct(
    ("spec_name", S), ("position", I), ("column_name", S), ("label", S)
)

TABLES = {
    "report_payloads": PAYLOADS,
    "origin_reports": ORIGIN,
    "processed_records": PROCESSED,
    "league_records": PROCESSED,
    "aggregate_records": AGGREGATE,
    "export_columns": EXPORT_COLUMNS,
}
