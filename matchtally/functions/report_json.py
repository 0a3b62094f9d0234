"""Column expressions that decode and check one JSON report body.

The body is parsed once into a VARIANT (``try_parse_json``), which keeps each
value's JSON type, so a number where a string is due, a JSON null and an absent
key can all be told apart. Checks run as plain column expressions on the
executors: no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchtally.config import REPORT_KEYS, WINNER_CLAIMS

# Lax boolean spellings accepted in strings (compared lower-cased).
TRUE_WORDS = ("true", "1", "yes", "on", "t", "y")
FALSE_WORDS = ("false", "0", "no", "off", "f", "n")

# ISO-8601 date-time that carries an explicit UTC offset (Z or +hh:mm / -hh:mm).
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})$"

# A number written as text; type suffixes such as 1500f do not count.
NUMERIC_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def variant(body: Column) -> Column:
    """The parsed body as the one element of a list; NULL unless it is one JSON value without duplicate keys.

    The parser stops after the first value, so the body is parsed inside a list
    and inside an object: no trailing text is valid in both.
    """
    in_list = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}")))
    return F.when(in_object.isNotNull(), in_list)


def top_keys(body: Column) -> Column:
    """Top-level keys as written (duplicates kept); NULL unless the body is a JSON object."""
    return F.json_object_keys(body)


def is_object(body: Column) -> Column:
    return top_keys(body).isNotNull() & (variant(body).isNotNull() | has_duplicate_keys(body))


def opens_object(body: Column) -> Column:
    """Whether a body that is known to be valid JSON is an object."""
    return body.rlike(r"^\s*\{")


def has_duplicate_keys(body: Column) -> Column:
    keys = top_keys(body)
    return keys.isNotNull() & (F.size(keys) > F.size(F.array_distinct(keys)))


def field(v: Column, name: str) -> Column:
    """The raw VARIANT value of a top-level key of a body parsed by ``variant``; SQL NULL when the key is absent."""
    return F.variant_get(v, f"$[0].{name}", "variant")


def json_type(value: Column) -> Column:
    """JSON type name of a VARIANT value ('STRING', 'BIGINT', 'OBJECT<...>', 'VOID' for null...)."""
    return F.schema_of_variant(value)




def is_string(value: Column) -> Column:
    return F.coalesce(json_type(value) == "STRING", F.lit(False))


def is_number(value: Column) -> Column:
    t = json_type(value)
    return F.coalesce(t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def is_boolean(value: Column) -> Column:
    return F.coalesce(json_type(value) == "BOOLEAN", F.lit(False))


def as_string(value: Column) -> Column:
    """The value as a string only when it is a JSON string."""
    return F.when(is_string(value), F.try_variant_get(value, "$", "string"))


def as_double(value: Column) -> Column:
    return F.when(is_number(value), F.try_variant_get(value, "$", "double"))


def as_boolean(value: Column) -> Column:
    return F.when(is_boolean(value), F.try_variant_get(value, "$", "boolean"))


def as_string_list(value: Column) -> Column:
    """The value as array<string> only when it is a JSON list of strings."""
    t = json_type(value)
    is_list = F.coalesce(t.isin("ARRAY<STRING>", "ARRAY<VOID>"), F.lit(False))
    arr = F.try_variant_get(value, "$", "array<string>")
    no_nulls = F.coalesce(F.size(arr) == F.size(F.array_compact(arr)), F.lit(False))
    return F.when(is_list & no_nulls, arr)





def truncate_to_millis(ts: Column) -> Column:
    return F.timestamp_millis(F.unix_millis(ts))


def unknown_keys(body: Column) -> Column:
    """Distinct top-level keys outside the report schema."""
    keys = F.array_distinct(top_keys(body))
    known = F.array(*[F.lit(k) for k in REPORT_KEYS])
    return F.array_except(keys, known)
