"""Declared schemas for every table the library reads or writes.

Nothing is inferred: raw tables, landed documents and published marts all pass a
declared ``StructType`` at the boundary, so a drifting source fails loudly instead
of turning into silent NULLs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    DateType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw league tables.
TEAMS = _struct(
    ("team_id", LongType()),
    ("abbreviation", StringType()),
    ("display_name", StringType()),
    ("location", StringType()),
    ("nickname", StringType()),
    ("conference", StringType()),
    ("division", StringType()),
)

GAMES = _struct(
    ("game_id", LongType()),
    ("season", IntegerType()),
    ("week", IntegerType()),
    ("game_date", DateType()),
    ("home_team_id", LongType()),
    ("away_team_id", LongType()),
    ("home_score", IntegerType()),
    ("away_score", IntegerType()),
)

# Raw stroke-play tables.
TOURNAMENTS = _struct(
    ("tournament_id", LongType()),
    ("tournament_name", StringType()),
    ("season", IntegerType()),
    ("end_date", DateType()),
)

PLAYERS = _struct(
    ("player_id", LongType()),
    ("player_name", StringType()),
)

RESULTS = _struct(
    ("tournament_id", LongType()),
    ("player_id", LongType()),
    ("finish_position", IntegerType()),
    ("total_strokes", IntegerType()),
    ("total_to_par", IntegerType()),
)

ROUNDS = _struct(
    ("tournament_id", LongType()),
    ("player_id", LongType()),
    ("round_number", IntegerType()),
    ("strokes", IntegerType()),
    ("score_to_par", IntegerType()),
)

# Where games were played and when rounds started.
GAME_SITES = _struct(
    ("game_id", LongType()),
    ("neutral_site", BooleanType()),
)

TEE_TIMES = _struct(
    ("tournament_id", LongType()),
    ("player_id", LongType()),
    ("round_number", IntegerType()),
    ("tee_time", TimestampNTZType()),
)

# Landed source documents: one row per fetch, request context beside the payload.
_TEAM_ENTRY = _struct(
    ("team", _struct(
        ("id", StringType()),
        ("abbreviation", StringType()),
        ("displayName", StringType()),
        ("location", StringType()),
        ("nickname", StringType()),
        ("name", StringType()),
    )),
)

STANDINGS_DOCS = _struct(
    ("doc_id", LongType()),
    ("league_id", LongType()),
    ("season", IntegerType()),
    ("fetched_at", TimestampType()),
    ("content", _struct(
        ("standings", _struct(
            ("groups", ArrayType(_struct(
                ("name", StringType()),
                ("groups", ArrayType(_struct(
                    ("name", StringType()),
                    ("standings", _struct(("entries", ArrayType(_TEAM_ENTRY, True)))),
                ), True)),
            ), True)),
        )),
    )),
)

SCOREBOARD_EVENTS = ArrayType(_struct(
    ("id", StringType()),
    ("date", StringType()),
    ("competitions", ArrayType(_struct(
        ("status", _struct(("type", _struct(("name", StringType()))))),
        ("competitors", ArrayType(_struct(
            ("homeAway", StringType()),
            ("score", StringType()),
            ("team", _struct(("id", StringType()))),
        ), True)),
    ), True)),
), True)

SCOREBOARD_DOCS = _struct(
    ("doc_id", LongType()),
    ("league_id", LongType()),
    ("season", IntegerType()),
    ("week", IntegerType()),
    ("fetched_at", TimestampType()),
    ("events", SCOREBOARD_EVENTS),
)

LINESCORE = _struct(
    ("period", StringType()),
    ("value", DoubleType()),
    ("displayValue", StringType()),
)

LEADERBOARD_EVENTS = ArrayType(_struct(
    ("id", StringType()),
    ("name", StringType()),
    ("date", StringType()),
    ("competitions", ArrayType(_struct(
        ("competitors", ArrayType(_struct(
            ("order", IntegerType()),
            ("score", StringType()),
            ("athlete", _struct(("displayName", StringType()))),
            ("linescores", ArrayType(LINESCORE, True)),
        ), True)),
    ), True)),
), True)

LEADERBOARD_DOCS = _struct(
    ("doc_id", LongType()),
    ("season", IntegerType()),
    ("expected_name", StringType()),
    ("fetched_at", TimestampType()),
    ("events", LEADERBOARD_EVENTS),
)

RAW_TABLES: dict[str, StructType] = {
    "league_teams": TEAMS,
    "league_games": GAMES,
    "golf_tournaments": TOURNAMENTS,
    "golf_players": PLAYERS,
    "golf_results": RESULTS,
    "golf_round_scores": ROUNDS,
    "league_game_sites": GAME_SITES,
    "golf_tee_times": TEE_TIMES,
}

DOCUMENT_TABLES: dict[str, StructType] = {
    "standings_docs": STANDINGS_DOCS,
    "scoreboard_docs": SCOREBOARD_DOCS,
    "leaderboard_docs": LEADERBOARD_DOCS,
}
