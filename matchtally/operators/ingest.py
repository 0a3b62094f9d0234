"""Turn raw report bodies into validated, flattened origin rows.

Everything up to the record-key step is a narrow projection: each payload row
is decoded and checked on its own, so ingest scales with the executors and
never shuffles. Keeping the first arrival of each record key is one
aggregation with map-side combine (``min`` over a struct ordered by arrival),
so a key that many retries share collapses before the shuffle.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchtally.config import DEFAULT, WINNER_CLAIMS, Settings
from matchtally.functions import report_json as J
from matchtally.schemas import INGESTED

RECORD_KEY = ["namespace", "user_id", "match_id", "time"]
VALUE_COLUMNS = ["winner", "pokemon", "is_first_pick", "move1", "move2", "banned_pokemons", "rate"]


def decode(payloads: DataFrame) -> DataFrame:
    """Payload rows with the parsed body ``_v`` and its raw fields ``_f_<key>``.

    Only bodies that did not parse are read again, to look for duplicate keys.
    """
    body, parsed = F.col("body"), F.col("_v").isNotNull()
    repeats = J.has_duplicate_keys(body)
    out = payloads.select("payload_id", "received_at", "body", J.variant(body).alias("_v")).select(
        "*",
        F.when(parsed, J.opens_object(body)).otherwise(repeats).alias("_is_object"),
        F.when(parsed, F.lit(False)).otherwise(repeats).alias("_dup_keys"))
    return out.select(
        "*",
        *[J.field(F.col("_v"), k).alias(f"_f_{k}") for k in
          ("namespace", "match_id", "user_id", "winner", "datetime", "pokemon", "moves",
           "is_first_pick", "banned_pokemons", "rate")],
    )


def _f(name: str) -> Column:
    return F.col(f"_f_{name}")


def parse_fields(decoded: DataFrame) -> DataFrame:
    """Typed fields without coercion or defaults; NULL unless the body is a duplicate-free object."""
    parsed = F.col("_v").isNotNull() & F.col("_is_object") & ~F.col("_dup_keys")
    moves = _f("moves")

    def move(member: str) -> Column:
        return J.as_string(F.variant_get(moves, f"$.{member}", "variant"))

    fields = {
        "namespace": J.as_string(_f("namespace")),
        "match_id": J.as_string(_f("match_id")),
        "user_id": J.as_string(_f("user_id")),
        "winner": J.as_string(_f("winner")),
        "datetime_text": J.as_string(_f("datetime")),
        "pokemon": J.as_string(_f("pokemon")),
        "is_first_pick": J.as_boolean(_f("is_first_pick")),
        "move1": move("move1"),
        "move2": move("move2"),
        "banned_pokemons": J.as_string_list(_f("banned_pokemons")),
        "rate": J.as_double(_f("rate")),
    }
    known = F.size(J.unknown_keys(F.col("body"))) > 0
    return decoded.select(
        "payload_id", "received_at", parsed.alias("parsed"),
        *[F.when(parsed, c).alias(n) for n, c in fields.items()],
        F.when(parsed, known).alias("has_unknown_keys"),
    )


FIELDS = ("namespace", "match_id", "user_id", "winner", "datetime", "pokemon", "moves", "is_first_pick",
          "banned_pokemons", "rate")


def _typed(decoded: DataFrame) -> DataFrame:
    """Each raw field's JSON type and string value, computed once per row."""
    moves = _f("moves")
    m1, m2 = F.variant_get(moves, "$.move1", "variant"), F.variant_get(moves, "$.move2", "variant")
    return decoded.select(
        "payload_id", "received_at", "body", "_v", "_is_object", "_dup_keys",
        *[_f(k) for k in FIELDS],
        *[J.json_type(_f(k)).alias(f"_t_{k}") for k in FIELDS],
        J.json_type(m1).alias("_t_move1"), J.json_type(m2).alias("_t_move2"),
        F.try_variant_get(m1, "$", "string").alias("_s_move1"),
        F.try_variant_get(m2, "$", "string").alias("_s_move2"),
        *[F.try_variant_get(_f(k), "$", "string").alias(f"_s_{k}") for k in FIELDS
          if k not in ("moves", "banned_pokemons")],
    )


def _t(name: str) -> Column:
    return F.col(f"_t_{name}")


def _str(name: str) -> Column:
    """The field as a string only when its JSON type is string."""
    return F.when(_t(name) == "STRING", F.col(f"_s_{name}"))


def _num(name: str) -> Column:
    t = _t(name)
    return F.when(t.isin(*J.NUMBER_TYPES) | t.startswith("DECIMAL"), F.try_variant_get(_f(name), "$", "double"))


def validate(payloads: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Every payload row with its flattened report and the list of failed checks.

    ``errors`` is empty for a valid body. Columns: payload_id, received_at,
    body, errors, and the origin columns of ``INGESTED`` (NULL where invalid).
    The work is split into projections (raw fields, their types, parsed
    values, checks) so that each value is decoded once per row. The parsed
    rows are counted by ``observe``, which also keeps Spark from moving a
    filter on the checks before the parsing, where every mention of a value
    in the filter would parse the body again.
    """
    typed = _typed(decode(payloads))
    absent = {k: _t(k).isNull() | (_t(k) == "VOID") for k in FIELDS}
    pick_word = F.lower(_str("is_first_pick"))
    pick_num = _num("is_first_pick")
    pick = F.coalesce(
        F.when(_t("is_first_pick") == "BOOLEAN", F.try_variant_get(_f("is_first_pick"), "$", "boolean")),
        F.when(pick_word.isin(*J.TRUE_WORDS), F.lit(True)).when(pick_word.isin(*J.FALSE_WORDS), F.lit(False)),
        F.when(pick_num == 1, F.lit(True)).when(pick_num == 0, F.lit(False)),
    )
    dt_text = _str("datetime")
    iso = F.when(dt_text.rlike(J.ISO_WITH_OFFSET), dt_text.try_cast("timestamp"))
    t_dt = _t("datetime")
    secs = F.when(t_dt.isin(*J.NUMBER_TYPES) | t_dt.startswith("DECIMAL"),
                  F.try_variant_get(_f("datetime"), "$", "decimal(38,6)"))
    epoch = F.timestamp_micros(F.try_multiply(secs, F.lit(1000000)).try_cast("long"))
    rate_n = F.coalesce(_num("rate"), F.when(_str("rate").rlike(J.NUMERIC_TEXT), _str("rate").try_cast("double")))
    bans_t = _t("banned_pokemons")
    bans_arr = F.try_variant_get(_f("banned_pokemons"), "$", "array<string>")
    parsed = typed.select(
        "payload_id", "received_at", "body", "_v", "_is_object", "_dup_keys",
        F.when(absent["namespace"] & _t("namespace").isNull(), F.lit(settings.default_namespace))
        .otherwise(_str("namespace")).alias("namespace"),
        _t("namespace").alias("_t_namespace"),
        _str("match_id").alias("match_id"), _str("user_id").alias("user_id"), _str("pokemon").alias("pokemon"),
        F.when(_str("winner").isin(*WINNER_CLAIMS), _str("winner")).alias("winner"),
        pick.alias("is_first_pick"),
        F.coalesce(iso, epoch).alias("_time"),
        absent["moves"].alias("_moves_absent"),
        (F.coalesce(_t("moves").startswith("OBJECT"), F.lit(False)) & (F.coalesce(_t("move1"), F.lit("")) == "STRING")
         & (F.coalesce(_t("move2"), F.lit("")) == "STRING")).alias("_moves_ok"),
        F.when(_t("move1") == "STRING", F.col("_s_move1")).alias("_move1"),
        F.when(_t("move2") == "STRING", F.col("_s_move2")).alias("_move2"),
        absent["banned_pokemons"].alias("_bans_absent"),
        F.when(F.coalesce(bans_t.isin("ARRAY<STRING>", "ARRAY<VOID>"), F.lit(False))
               & F.coalesce(F.size(bans_arr) == F.size(F.array_compact(bans_arr)), F.lit(False)), bans_arr)
        .alias("_bans"),
        absent["rate"].alias("_rate_absent"),
        F.when(~F.isnan(rate_n) & (F.abs(rate_n) < F.lit(2.0 ** 63)), rate_n).alias("_rate"),
    )
    parsed = parsed.observe(f"checked-{uuid.uuid4().hex}", F.count(F.lit(1)).alias("payloads"))
    c = F.col
    fresh = c("_time") >= c("received_at") - F.expr(f"INTERVAL {int(settings.freshness_hours)} HOURS")
    checks = [
        (c("match_id").isNull(), "match_id: required string"),
        (c("user_id").isNull(), "user_id: required string"),
        (c("pokemon").isNull(), "pokemon: required string"),
        (c("winner").isNull(), "winner: must be first, second or invalid"),
        (c("is_first_pick").isNull(), "is_first_pick: required boolean"),
        (c("_time").isNull(), "datetime: required ISO-8601 time with offset or epoch seconds"),
        (c("_time").isNotNull() & ~fresh, "datetime: older than 24 hours before arrival"),
        (c("namespace").isNull(), "namespace: must be a string"),
        (~(c("_moves_absent") | c("_moves_ok")), "moves: must hold string move1 and move2"),
        (~(c("_bans_absent") | c("_bans").isNotNull()), "banned_pokemons: must be a list of strings"),
        (~(c("_rate_absent") | c("_rate").isNotNull()), "rate: must be a finite number that fits 64 bits"),
    ]
    parse_errors = F.array(
        F.when(~c("_is_object") & c("_v").isNotNull(), F.lit("body: not a JSON object")),
        F.when(c("_v").isNull() & ~c("_dup_keys"), F.lit("body: not valid JSON")),
        F.when(c("_dup_keys"), F.lit("body: duplicate keys")),
    )
    field_errors = F.array(*[F.when(F.coalesce(cond, F.lit(True)), F.lit(msg)) for cond, msg in checks])
    ok_object = c("_v").isNotNull() & c("_is_object")
    errors = F.array_compact(F.when(ok_object, field_errors).otherwise(parse_errors))
    bans_value = F.when(F.size("_bans") > 0, c("_bans"))
    return parsed.select(
        "payload_id", "received_at", "body", errors.alias("errors"),
        "namespace", "user_id", "match_id", F.lit("user_result").alias("measure_name"),
        J.truncate_to_millis(c("_time")).alias("time"), "winner", "pokemon", "is_first_pick",
        F.when(~c("_moves_absent"), c("_move1")).alias("move1"),
        F.when(~c("_moves_absent"), c("_move2")).alias("move2"),
        bans_value.alias("banned_pokemons"), F.get(bans_value, 0).alias("banned_pokemon_0"),
        F.when(c("_rate") != 0, c("_rate").cast("long")).alias("rate"),
    )


def valid_rows(validated: DataFrame) -> DataFrame:
    """Rows of valid bodies in the ingested layout."""
    return validated.where(F.size("errors") == 0).select(*[f.name for f in INGESTED.fields])


def quarantine(validated: DataFrame) -> DataFrame:
    """Rows of invalid bodies with their errors."""
    return validated.where(F.size("errors") > 0).select("payload_id", "received_at", "body", "errors")


def first_arrivals(rows: DataFrame) -> DataFrame:
    """One row per record key: earliest received_at, then smallest payload_id."""
    others = [c for c in rows.columns if c not in RECORD_KEY and c not in ("received_at", "payload_id")]
    best = F.min(F.struct("received_at", "payload_id", *others)).alias("_first")
    picked = rows.groupBy(*RECORD_KEY).agg(best)
    return picked.select(*RECORD_KEY, "_first.*").select(*rows.columns)


def conflicts(rows: DataFrame) -> DataFrame:
    """Later arrivals of a stored record key whose values differ from the stored row.

    ``rows`` may include rows stored by earlier runs.

    Identical resends (client retries, double deliveries) are silent repeats
    and are not listed. The stored rows are joined back on the record key; AQE
    splits a key that holds a large share of the rows.
    """
    stored = first_arrivals(rows).select(
        *RECORD_KEY,
        F.col("payload_id").alias("stored_payload_id"),
        F.col("received_at").alias("_stored_at"),
        *[F.col(c).alias(f"_s_{c}") for c in VALUE_COLUMNS],
    )
    joined = rows.join(stored, RECORD_KEY, "inner")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in VALUE_COLUMNS])
    return joined.where(~same).select(
        "payload_id", "received_at", "namespace", "user_id", "match_id", "time", "stored_payload_id",
        F.lit("conflict").alias("reason"),
    )


def to_origin(rows: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Ingested rows in the origin layout, one column per ban position."""
    bans = [F.get(F.col("banned_pokemons"), i).alias(c) for i, c in enumerate(settings.ban_columns)]
    return rows.select(
        "namespace", "user_id", "match_id", "measure_name", "time", "winner", "pokemon", "is_first_pick",
        "move1", "move2", *bans, "rate", "received_at",
    )
