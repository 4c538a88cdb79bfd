"""Rating, sketch and model jobs over a warehouse root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreline.operators import forecast, least_squares, models, ratings, sketches, staging
from scoreline.session import checkpoint_dir
from scoreline.sources.tables import read_table


def _games(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_games(read_table(spark, root, "league_games"))


def _rounds(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_rounds(read_table(spark, root, "golf_round_scores")).drop("round_par")


def _tournaments(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_tournaments(read_table(spark, root, "golf_tournaments"))


def elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Final Elo rating of every team over all games in date order."""
    return ratings.elo_ratings(ratings.elo_games(_games(spark, root)))


def elo_game_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Both teams' Elo before and after every rated game."""
    return ratings.elo_game_ratings(ratings.elo_games(_games(spark, root)))


def season_elo_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per season and team: Elo at the start and end of its season, the change and the peak."""
    return ratings.season_elo_summary(ratings.elo_games(_games(spark, root)))


def simple_rating_system(spark: SparkSession, root: str) -> DataFrame:
    """Per season, margin-based team ratings adjusted for opponent strength."""
    return ratings.simple_rating_system(_games(spark, root))


def approx_round_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of round strokes per tournament."""
    return sketches.approx_round_quantiles(_rounds(spark, root))


def approx_distinct_players(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct players with a round per season."""
    return sketches.approx_distinct_players(_rounds(spark, root), _tournaments(spark, root))


def approx_top_players(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The players with the most round rows."""
    return sketches.approx_top_players(_rounds(spark, root), k)


def win_probability_model(spark: SparkSession, root: str) -> DataFrame:
    """Home-win probability for the last season's games from prior form."""
    return models.win_probability_model(_games(spark, root))


def round_strokes_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted strokes for the last season's plausible rounds."""
    return models.round_strokes_model(_rounds(spark, root), _tournaments(spark, root))


def player_style_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Players grouped into scoring-style clusters."""
    return models.player_style_clusters(_rounds(spark, root))


def difficulty_adjusted_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Players' scoring averages freed from how hard their rounds were."""
    return least_squares.difficulty_adjusted_scoring(_rounds(spark, root))


def home_advantage(spark: SparkSession, root: str) -> DataFrame:
    """Points that playing at home is worth, per season."""
    return least_squares.home_advantage(_games(spark, root), read_table(spark, root, "league_game_sites"))


def tee_wave_effect(spark: SparkSession, root: str) -> DataFrame:
    """Strokes that an afternoon start cost, per tournament."""
    return least_squares.tee_wave_effect(_rounds(spark, root), read_table(spark, root, "golf_tee_times"))


def division_title_odds(spark: SparkSession, root: str) -> DataFrame:
    """Each team's chance of winning its division, as seen after week 9."""
    return forecast.division_title_odds(_games(spark, root), staging.stage_teams(read_table(spark, root, "league_teams")))


def tournament_win_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Every entrant's chance of winning each tournament, from the rounds of earlier seasons."""
    checkpoint_dir(spark)
    return forecast.tournament_win_forecast(_tournaments(spark, root), read_table(spark, root, "golf_results"), _rounds(spark, root))
