"""Pipeline settings shared by batch and streaming jobs.

Every rule that the match-report pipeline hard-codes (quorum, lookback,
processed namespaces, freshness limit, ban placeholder, retention) lives in one
immutable object, so a job takes its rules as an argument instead of reading
globals.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Claimed winners a report may carry, in tie-break order: when two claims reach
# the quorum with the same number of reports, the earlier one in this list wins.
WINNER_CLAIMS = ("first", "second", "invalid")

# The two sides of a match, named by pick order.
SIDES = ("first", "second")

# Measure names of the three processed record kinds.
MATCH_RESULT = "match_result"
USER_RESULT = "user_result"
BAN_RESULT = "ban_result"

# Measure names of the three daily aggregates; they double as export spec names.
AGG_CHARACTER = "aggregate_by_pokemon"
AGG_MOVE = "aggregate_by_pokemon_move"
AGG_PAIR = "aggregate_by_pokemon_combination"
AGGREGATE_KINDS = (AGG_CHARACTER, AGG_MOVE, AGG_PAIR)

# Top-level keys of a report body; anything else is an unknown key.
REPORT_KEYS = (
    "namespace",
    "match_id",
    "user_id",
    "winner",
    "datetime",
    "pokemon",
    "moves",
    "is_first_pick",
    "banned_pokemons",
    "rate",
)


@dataclass(frozen=True)
class Settings:
    """Rules of validation, settlement and retention."""

    quorum: int = 5
    lookback_minutes: int = 30
    namespaces: tuple[str, ...] = ("default", "default_free")
    default_namespace: str = "default"
    freshness_hours: int = 24
    ban_placeholder: str = "empty"
    retention_days: int = 90
    ban_columns: tuple[str, ...] = field(
        default=("banned_pokemon_0", "banned_pokemon_1", "banned_pokemon_2")
    )


DEFAULT = Settings()
