"""Data-check jobs over a warehouse root, and the check suites run before publishing.

The league suite checks the raw league tables; the full suite covers every staged,
intermediate and mart model of both domains (43 checks). Each suite returns one
row per check with its violation count and a pass flag, and callers publish only
when every row passed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.operators import league, quality, staging, strokeplay
from scoreline.operators.quality import accepted_values, in_range, key, not_null, references, unique
from scoreline.session import checkpoint_dir
from scoreline.sources.tables import read_table

# Conference names the league data uses; a re-cased or padded name is a violation.
CONFERENCES = ("Coastal Conference", "Inland Conference")
LAST_WEEK = 18


def _games(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_games(read_table(spark, root, "league_games"))


def _teams(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_teams(read_table(spark, root, "league_teams"))


def _rounds(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_rounds(read_table(spark, root, "golf_round_scores"))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Team ids that occur more than once in the raw teams table."""
    return quality.check_unique(_teams(spark, root), "team_id")


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Games whose home score is NULL."""
    return quality.check_not_null(_games(spark, root), "home_score")


def check_values(spark: SparkSession, root: str, values: Sequence[str] = CONFERENCES) -> DataFrame:
    """Conference values outside the allowed set."""
    return quality.check_values(_teams(spark, root), "conference", values)


def check_range(spark: SparkSession, root: str, lo: int | None = 1, hi: int | None = LAST_WEEK) -> DataFrame:
    """Games whose week lies outside the season's weeks."""
    return quality.check_range(_games(spark, root), "week", lo, hi)


def check_references(spark: SparkSession, root: str) -> DataFrame:
    """Games whose away team is missing from the teams table."""
    return quality.check_references(_games(spark, root), "away_team_id", _teams(spark, root), "team_id")


def check_unique_key(spark: SparkSession, root: str) -> DataFrame:
    """(tournament, player, round) combinations that repeat in the round scores."""
    return quality.check_unique_key(_rounds(spark, root), ["tournament_id", "player_id", "round_number"])


def points_reconcile(team_games: DataFrame, games: DataFrame) -> DataFrame:
    """Points at team-game grain against points at game grain."""
    return quality.check_totals(
        team_games, F.sum("points_for"),
        games, F.sum("home_score") + F.sum("away_score"),
        names=("team_grain_points", "game_grain_points"),
    )


def check_totals(spark: SparkSession, root: str) -> DataFrame:
    """Both point totals when team-game grain and game grain disagree."""
    games = _games(spark, root)
    return points_reconcile(league.team_game_results(games), games)


def four_rounds(rounds: DataFrame, expected: int = 4) -> DataFrame:
    return quality.check_group_complete(rounds, ["tournament_id"], "round_number", expected, "distinct_rounds")


def check_group_complete(spark: SparkSession, root: str, expected: int = 4) -> DataFrame:
    """Tournaments whose rounds do not hold exactly four distinct round numbers."""
    return four_rounds(_rounds(spark, root), expected)


def league_checks(teams: DataFrame, games: DataFrame, conferences: Sequence[str] = CONFERENCES) -> DataFrame:
    """The nine raw league checks, each table's checks evaluated together."""
    return run_suite([
        ("teams", teams, [
            unique("teams_team_id_unique", "team_id"),
            not_null("teams_team_id_not_null", "team_id"),
            accepted_values("teams_conference_values", "conference", conferences),
        ]),
        ("games", games, [
            unique("games_game_id_unique", "game_id"),
            not_null("games_game_id_not_null", "game_id"),
            in_range("games_week_range", "week", 1, LAST_WEEK),
            references("games_home_team_exists", "home_team_id", teams, "team_id"),
            references("games_away_team_exists", "away_team_id", teams, "team_id"),
            in_range("games_home_score_min", "home_score", 0, None),
        ]),
    ])


def run_suite(models: Sequence[tuple[str, DataFrame, list]]) -> DataFrame:
    return reduce(DataFrame.unionByName, [quality.run_checks(m, df, checks) for m, df, checks in models])


def league_quality_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per raw league check with its violations and pass flag, stored for whoever decides on publishing."""
    path = out or f"{checkpoint_dir(spark).rstrip('/')}/league-reports/{uuid.uuid4().hex}"
    league_checks(_teams(spark, root), _games(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def league_model_checks(teams, games, team_games, dim_teams, facts, ranked,
                        conferences: Sequence[str] = CONFERENCES,
                        last_week: int = LAST_WEEK) -> list[tuple[str, DataFrame, list]]:
    """Checks of every league model: staged, intermediate and marts (25 checks)."""
    return [
        ("stg_teams", teams, key("stg_teams", "team_id")
         + [accepted_values("stg_teams_conference_values", "conference", conferences)]),
        ("stg_games", games, key("stg_games", "game_id") + [
            in_range("stg_games_week_range", "week", 1, last_week),
            references("stg_games_home_team_exists", "home_team_id", teams, "team_id"),
            references("stg_games_away_team_exists", "away_team_id", teams, "team_id"),
            in_range("stg_games_home_score_min", "home_score", 0, None),
        ]),
        ("team_game_results", team_games, [
            unique("team_game_results_game_team_unique", "game_id", "team_id"),
            accepted_values("team_game_results_result_values", "result", ("W", "L", "T")),
        ]),
        ("dim_teams", dim_teams, key("dim_teams", "team_id")),
        ("fct_games", facts, key("fct_games", "game_id")
         + [accepted_values("fct_games_outcome_values", "outcome", ("home_win", "away_win", "tie"))]),
        ("standings", ranked, [
            unique("standings_season_team_unique", "season", "team_id"),
            in_range("standings_win_pct_range", "win_pct", 0.0, 1.0),
            not_null("standings_division_rank_not_null", "division_rank"),
        ]),
    ]


def strokeplay_model_checks(tournaments, players, results, rounds, scoring, dim_players, dim_tournaments,
                            facts, summary) -> list[tuple[str, DataFrame, list]]:
    """Checks of every stroke-play model: staged, intermediate and marts (16 checks)."""
    return [
        ("stg_tournaments", tournaments, key("stg_tournaments", "tournament_id")),
        ("stg_players", players, key("stg_players", "player_id")),
        ("stg_results", results, [
            unique("stg_results_entry_unique", "tournament_id", "player_id"),
            references("stg_results_tournament_exists", "tournament_id", tournaments, "tournament_id"),
            references("stg_results_player_exists", "player_id", players, "player_id"),
        ]),
        ("stg_rounds", rounds, [
            unique("stg_rounds_round_unique", "tournament_id", "player_id", "round_number"),
            in_range("stg_rounds_round_number_range", "round_number", 1, 4),
            in_range("stg_rounds_strokes_range", "strokes", 55, 100),
            in_range("stg_rounds_round_par_range", "round_par", 68, 74),
        ]),
        ("player_tournament_scoring", scoring, [
            unique("player_tournament_scoring_entry_unique", "tournament_id", "player_id"),
            in_range("player_tournament_scoring_rounds_range", "rounds_played", 1, 4),
        ]),
        ("dim_players", dim_players, key("dim_players", "player_id")),
        ("dim_tournaments", dim_tournaments, key("dim_tournaments", "tournament_id")),
        ("fct_rounds", facts, [unique("fct_rounds_round_unique", "tournament_id", "player_id", "round_number")]),
        ("scoring_summary", summary, key("scoring_summary", "player_id") + key("scoring_summary", "scoring_rank")),
    ]


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All 43 checks over both domains' staged, intermediate and mart models."""
    teams, games = _teams(spark, root), _games(spark, root)
    team_games = league.team_game_results(games)
    ranked = league.standings(team_games, teams)
    tournaments = staging.stage_tournaments(read_table(spark, root, "golf_tournaments"))
    players = staging.stage_players(read_table(spark, root, "golf_players"))
    results = staging.stage_results(read_table(spark, root, "golf_results"))
    rounds = _rounds(spark, root)
    scoring = strokeplay.player_tournament_scoring(rounds, results)
    suite = league_model_checks(
        teams, games, team_games, league.team_dimension(teams), league.game_facts(games, teams), ranked
    ) + strokeplay_model_checks(
        tournaments, players, results, rounds, scoring,
        strokeplay.player_dimension(players), strokeplay.tournament_dimension(tournaments),
        strokeplay.round_facts(rounds, players, tournaments), strokeplay.scoring_summary(scoring, players),
    )
    return run_suite(suite).unionByName(
        quality.violations_row("team_game_results", "points_reconcile", points_reconcile(team_games, games))
    ).unionByName(
        quality.violations_row("stg_rounds", "tournaments_have_four_rounds", four_rounds(rounds))
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over tables registered under their raw names.

CHECK_UNIQUE_SQL = """
SELECT team_id, count(*) AS n FROM league_teams WHERE team_id IS NOT NULL
GROUP BY team_id HAVING count(*) > 1"""

CHECK_NOT_NULL_SQL = "SELECT * FROM league_games WHERE home_score IS NULL"

CHECK_VALUES_SQL = """
SELECT conference, count(*) AS n FROM league_teams
WHERE conference IS NOT NULL AND conference NOT IN ('Coastal Conference', 'Inland Conference')
GROUP BY conference"""

CHECK_RANGE_SQL = "SELECT * FROM league_games WHERE week IS NOT NULL AND (week < 1 OR week > 18)"

CHECK_REFERENCES_SQL = """
SELECT * FROM league_games g
WHERE g.away_team_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM league_teams t WHERE t.team_id = g.away_team_id)"""

CHECK_UNIQUE_KEY_SQL = """
SELECT tournament_id, player_id, round_number, count(*) AS n FROM golf_round_scores
GROUP BY tournament_id, player_id, round_number HAVING count(*) > 1"""

CHECK_TOTALS_SQL = """
WITH t AS (
    SELECT (SELECT sum(p) FROM (SELECT home_score AS p FROM league_games
                                UNION ALL SELECT away_score FROM league_games)) AS team_grain_points,
           (SELECT sum(home_score) FROM league_games) + (SELECT sum(away_score) FROM league_games)
               AS game_grain_points
)
SELECT * FROM t WHERE team_grain_points IS NOT NULL AND game_grain_points IS NOT NULL
  AND team_grain_points <> game_grain_points"""

CHECK_GROUP_COMPLETE_SQL = """
SELECT tournament_id, count(DISTINCT round_number) AS distinct_rounds FROM golf_round_scores
GROUP BY tournament_id HAVING count(DISTINCT round_number) <> 4"""

LEAGUE_QUALITY_REPORT_SQL = """
WITH c AS (
    SELECT 'teams' AS model, 'teams_team_id_unique' AS check_name,
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM league_teams WHERE team_id IS NOT NULL
                                            GROUP BY team_id HAVING count(*) > 1)) AS violations
    UNION ALL SELECT 'teams', 'teams_team_id_not_null', (SELECT count(*) FROM league_teams WHERE team_id IS NULL)
    UNION ALL SELECT 'teams', 'teams_conference_values',
           (SELECT count(*) FROM league_teams WHERE conference NOT IN ('Coastal Conference', 'Inland Conference'))
    UNION ALL SELECT 'games', 'games_game_id_unique',
           (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM league_games WHERE game_id IS NOT NULL
                                            GROUP BY game_id HAVING count(*) > 1))
    UNION ALL SELECT 'games', 'games_game_id_not_null', (SELECT count(*) FROM league_games WHERE game_id IS NULL)
    UNION ALL SELECT 'games', 'games_week_range', (SELECT count(*) FROM league_games WHERE week < 1 OR week > 18)
    UNION ALL SELECT 'games', 'games_home_team_exists',
           (SELECT count(*) FROM league_games g WHERE home_team_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM league_teams t WHERE t.team_id = g.home_team_id))
    UNION ALL SELECT 'games', 'games_away_team_exists',
           (SELECT count(*) FROM league_games g WHERE away_team_id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM league_teams t WHERE t.team_id = g.away_team_id))
    UNION ALL SELECT 'games', 'games_home_score_min', (SELECT count(*) FROM league_games WHERE home_score < 0)
)
SELECT model, check_name, violations, violations = 0 AS passed FROM c"""
