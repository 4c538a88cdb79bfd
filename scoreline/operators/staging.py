"""Typed 1:1 projections of the raw tables.

Staging never filters, deduplicates, trims or re-cases: repeated rows stay and NULL
stays NULL. A value that does not fit its declared type fails the cast (ANSI mode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline import schemas


def _typed(raw: DataFrame, schema) -> DataFrame:
    return raw.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def stage_teams(raw: DataFrame) -> DataFrame:
    return _typed(raw, schemas.TEAMS)


def stage_games(raw: DataFrame) -> DataFrame:
    return _typed(raw, schemas.GAMES)


def stage_tournaments(raw: DataFrame) -> DataFrame:
    return _typed(raw, schemas.TOURNAMENTS)


def stage_players(raw: DataFrame) -> DataFrame:
    return _typed(raw, schemas.PLAYERS)


def stage_results(raw: DataFrame) -> DataFrame:
    return _typed(raw, schemas.RESULTS)


def stage_rounds(raw: DataFrame) -> DataFrame:
    """Round scores with the implied course par of each round (strokes minus to-par)."""
    typed = _typed(raw, schemas.ROUNDS)
    return typed.withColumn("round_par", F.col("strokes") - F.col("score_to_par"))
