"""League jobs over a warehouse root: each reads the raw tables and returns a DataFrame.

Every job takes ``(spark, root)``, where ``root`` holds ``league_teams.parquet`` and
``league_games.parquet``. The ``*_SQL`` constants state the same results in plain
SQL over tables registered under their raw names; the test suite runs them in
DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreline.operators import league, ratings, staging
from scoreline.sources.tables import read_table


def _games(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_games(read_table(spark, root, "league_games"))


def _teams(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_teams(read_table(spark, root, "league_teams"))


def stage_teams(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging view of the raw teams table."""
    return _teams(spark, root)


def stage_games(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging view of the raw games table."""
    return _games(spark, root)


def team_game_results(spark: SparkSession, root: str) -> DataFrame:
    """Each game unpivoted into one row per side."""
    return league.team_game_results(_games(spark, root))


def standings(spark: SparkSession, root: str) -> DataFrame:
    """Season standings with win rate, points and rank within division."""
    ranked = league.standings(league.team_game_results(_games(spark, root)), _teams(spark, root))
    return ranked.drop("rate")


def division_leaders(spark: SparkSession, root: str) -> DataFrame:
    """The rank-one team of every season and division."""
    ranked = league.standings(league.team_game_results(_games(spark, root)), _teams(spark, root))
    return league.division_leaders(ranked)


def team_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The team dimension as stored."""
    return league.team_dimension(_teams(spark, root))


def game_facts(spark: SparkSession, root: str) -> DataFrame:
    """Game facts with team names, total points, margin and outcome."""
    return league.game_facts(_games(spark, root), _teams(spark, root))


def points_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Points scored over points allowed per season and team."""
    return league.points_ratio(league.team_game_results(_games(spark, root)))


def home_win_percent(spark: SparkSession, root: str) -> DataFrame:
    """Percentage of games won by the home side per season."""
    return league.home_win_percent(_games(spark, root))


def standings_by_week(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative standings after each week a team played."""
    return league.standings_by_week(league.team_game_results(_games(spark, root)))


def division_title_races(spark: SparkSession, root: str) -> DataFrame:
    """The week since which each division's eventual leader held first place for good."""
    return league.division_title_races(league.team_game_results(_games(spark, root)), _teams(spark, root))


def head_to_head_records(spark: SparkSession, root: str) -> DataFrame:
    """Record of each team against each opponent per season."""
    return league.head_to_head_records(league.team_game_results(_games(spark, root)))


def longest_win_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of consecutive wins per season and team."""
    return league.longest_win_streaks(_games(spark, root))


def weekly_scoring_summary(spark: SparkSession, root: str) -> DataFrame:
    """Games, points, ties and home wins per season and week."""
    return league.weekly_scoring_summary(_games(spark, root))


def biggest_margins_top_k(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k largest winning margins of each season."""
    return league.biggest_margins_top_k(_games(spark, root), k)


def standings_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Standings totals rolled up by season, conference and division."""
    rows = league.standings_rows(league.team_game_results(_games(spark, root)), _teams(spark, root))
    return league.standings_rollup(rows)


def strength_of_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Mean opponent season rate per season and team."""
    return league.strength_of_schedule(league.team_game_results(_games(spark, root)))


def home_away_splits(spark: SparkSession, root: str) -> DataFrame:
    """Home and away records per season and team."""
    return league.home_away_splits(league.game_sides(_games(spark, root)))


def close_game_records(spark: SparkSession, root: str, threshold: int = 7) -> DataFrame:
    """Record in close games per season and team."""
    return league.close_game_records(league.team_game_results(_games(spark, root)), threshold)


def rank_tie_groups(spark: SparkSession, root: str) -> DataFrame:
    """Standings groups decided only by the team-id tie-break."""
    ranked = league.standings(league.team_game_results(_games(spark, root)), _teams(spark, root))
    return league.rank_tie_groups(ranked)


def rest_day_splits(spark: SparkSession, root: str) -> DataFrame:
    """Per season, home-win rate by which side had more days of rest since its previous game."""
    return league.rest_day_splits(ratings.rated_games(_games(spark, root)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over tables registered under their raw names.

_SIDES = """
sides AS (
    SELECT game_id, season, week, game_date, home_team_id AS team_id, away_team_id AS opponent_id,
           home_score AS points_for, away_score AS points_against, TRUE AS is_home
    FROM league_games
    UNION ALL
    SELECT game_id, season, week, game_date, away_team_id, home_team_id,
           away_score, home_score, FALSE
    FROM league_games
), tg AS (
    SELECT *, points_for - points_against AS point_differential,
           CASE WHEN points_for > points_against THEN 'W'
                WHEN points_for < points_against THEN 'L' ELSE 'T' END AS result
    FROM sides
)"""

_STANDING_ROWS = _SIDES + """,
totals AS (
    SELECT season, team_id, count(*) AS games_played,
           count(*) FILTER (WHERE result = 'W') AS wins,
           count(*) FILTER (WHERE result = 'L') AS losses,
           count(*) FILTER (WHERE result = 'T') AS ties,
           sum(points_for) AS points_for, sum(points_against) AS points_against,
           sum(point_differential) AS point_differential
    FROM tg GROUP BY season, team_id
), srows AS (
    SELECT t.*, (t.wins + 0.5 * t.ties)::DOUBLE / t.games_played AS rate,
           tm.display_name, tm.conference, tm.division
    FROM totals t JOIN league_teams tm ON tm.team_id = t.team_id
), ranked AS (
    SELECT *, round(CAST(printf('%.30f', rate) AS DECIMAL(38,30)), 3)::DOUBLE AS win_pct,
           row_number() OVER (PARTITION BY season, division
                              ORDER BY rate DESC NULLS LAST, point_differential DESC NULLS LAST, team_id)
               AS division_rank
    FROM srows
)"""

TEAM_GAME_RESULTS_SQL = "WITH " + _SIDES + """
SELECT game_id, season, week, game_date, team_id, opponent_id, points_for, points_against,
       point_differential, result
FROM tg"""

STANDINGS_SQL = "WITH " + _STANDING_ROWS + """
SELECT season, team_id, display_name, conference, division, games_played, wins, losses, ties,
       win_pct, points_for, points_against, point_differential, division_rank
FROM ranked"""

DIVISION_LEADERS_SQL = "WITH " + _STANDING_ROWS + """
SELECT season, division, team_id, display_name, win_pct, point_differential
FROM ranked WHERE division_rank = 1"""

STAGE_TEAMS_SQL = """
SELECT team_id, abbreviation, display_name, location, nickname, conference, division FROM league_teams"""

STAGE_GAMES_SQL = """
SELECT game_id, season, week, game_date, home_team_id, away_team_id, home_score, away_score
FROM league_games"""

TEAM_DIMENSION_SQL = STAGE_TEAMS_SQL

GAME_FACTS_SQL = """
SELECT g.game_id, g.season, g.week, g.game_date, g.home_team_id, h.display_name AS home_team,
       g.away_team_id, a.display_name AS away_team, g.home_score, g.away_score,
       g.home_score + g.away_score AS total_points, abs(g.home_score - g.away_score) AS margin,
       CASE WHEN g.home_score > g.away_score THEN 'home_win'
            WHEN g.home_score < g.away_score THEN 'away_win' ELSE 'tie' END AS outcome
FROM league_games g
JOIN league_teams h ON h.team_id = g.home_team_id
JOIN league_teams a ON a.team_id = g.away_team_id"""

POINTS_RATIO_SQL = "WITH " + _SIDES + """
SELECT season, team_id, sum(points_for) AS points_for, sum(points_against) AS points_against,
       sum(points_for)::DOUBLE / nullif(sum(points_against), 0) AS ratio
FROM tg GROUP BY season, team_id"""

HOME_WIN_PERCENT_SQL = """
SELECT season, count(*) AS games, count(*) FILTER (WHERE home_score > away_score) AS home_wins,
       100.0 * (count(*) FILTER (WHERE home_score > away_score))::DOUBLE / nullif(count(*), 0)
           AS home_win_pct
FROM league_games GROUP BY season"""

STANDINGS_BY_WEEK_SQL = "WITH " + _SIDES + """,
weekly AS (
    SELECT season, team_id, week, count(*) AS games,
           count(*) FILTER (WHERE result = 'W') AS wins,
           count(*) FILTER (WHERE result = 'L') AS losses,
           count(*) FILTER (WHERE result = 'T') AS ties,
           sum(points_for) AS points_for, sum(points_against) AS points_against
    FROM tg WHERE week IS NOT NULL GROUP BY season, team_id, week
), cum AS (
    SELECT season, team_id, week,
           sum(games) OVER w AS games, sum(wins) OVER w AS wins, sum(losses) OVER w AS losses,
           sum(ties) OVER w AS ties, sum(points_for) OVER w AS points_for,
           sum(points_against) OVER w AS points_against
    FROM weekly
    WINDOW w AS (PARTITION BY season, team_id ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT *, (wins + 0.5 * ties)::DOUBLE / games AS win_pct FROM cum"""

DIVISION_TITLE_RACES_SQL = "WITH " + _SIDES + """,
moments AS (SELECT DISTINCT season, week FROM league_games), standing AS (
    SELECT m.season, m.week, tg.team_id, sum(point_differential) AS differential,
           avg(CASE result WHEN 'W' THEN 1 WHEN 'T' THEN 0.5 ELSE 0 END) AS rate
    FROM moments m JOIN tg ON tg.season IS NOT DISTINCT FROM m.season AND (tg.week IS NULL OR tg.week <= m.week)
    GROUP BY m.season, m.week, tg.team_id
), leaders AS (
    SELECT season, division, week, team_id
    FROM standing JOIN (SELECT DISTINCT team_id, division FROM league_teams) USING (team_id)
    QUALIFY row_number() OVER (PARTITION BY season, division, week
                               ORDER BY rate DESC, differential DESC NULLS LAST, team_id) = 1
), races AS (
    SELECT *, first_value(team_id) OVER (PARTITION BY season, division ORDER BY week DESC NULLS LAST) AS winner
    FROM leaders
)
SELECT season, division, winner AS team_id, min(week) AS since_week FROM races r
WHERE NOT EXISTS (
    SELECT 1 FROM races x
    WHERE x.season IS NOT DISTINCT FROM r.season AND x.division IS NOT DISTINCT FROM r.division
      AND x.team_id <> x.winner AND (r.week IS NULL OR x.week >= r.week))
GROUP BY season, division, winner"""

HEAD_TO_HEAD_RECORDS_SQL = "WITH " + _SIDES + """
SELECT season, team_id, opponent_id, count(*) AS games,
       count(*) FILTER (WHERE result = 'W') AS wins,
       count(*) FILTER (WHERE result = 'L') AS losses,
       count(*) FILTER (WHERE result = 'T') AS ties,
       sum(points_for) AS points_for, sum(points_against) AS points_against
FROM tg GROUP BY season, team_id, opponent_id"""

WEEKLY_SCORING_SUMMARY_SQL = """
SELECT season, week, count(*) AS games,
       sum(home_score + away_score) AS total_points,
       sum(home_score + away_score)::DOUBLE
           / nullif(count(*) FILTER (WHERE home_score IS NOT NULL AND away_score IS NOT NULL), 0)
           AS avg_points,
       count(*) FILTER (WHERE home_score = away_score) AS ties,
       count(*) FILTER (WHERE home_score > away_score) AS home_wins
FROM league_games GROUP BY season, week"""

BIGGEST_MARGINS_TOP_K_SQL = """
WITH d AS (
    SELECT DISTINCT * FROM league_games WHERE home_score IS NOT NULL AND away_score IS NOT NULL
), r AS (
    SELECT *, abs(home_score - away_score) AS margin,
           row_number() OVER (PARTITION BY season ORDER BY abs(home_score - away_score) DESC,
                              home_score + away_score DESC, game_id,
                              week, game_date, home_team_id, away_team_id, home_score, away_score) AS rank
    FROM d
)
SELECT season, rank, game_id, home_team_id, away_team_id, home_score, away_score, margin
FROM r WHERE rank <= 10"""

STANDINGS_ROLLUP_SQL = "WITH " + _STANDING_ROWS + """
SELECT CASE grouping(season, conference, division)
            WHEN 0 THEN 'division' WHEN 1 THEN 'conference' WHEN 3 THEN 'season' ELSE 'all' END AS level,
       season, conference, division, sum(games_played) AS games_played, sum(wins) AS wins,
       sum(losses) AS losses, sum(ties) AS ties, sum(points_for) AS points_for
FROM srows GROUP BY ROLLUP (season, conference, division)"""

STRENGTH_OF_SCHEDULE_SQL = "WITH " + _SIDES + """,
rates AS (
    SELECT season, team_id,
           (count(*) FILTER (WHERE result = 'W') + 0.5 * count(*) FILTER (WHERE result = 'T'))::DOUBLE
               / count(*) AS r
    FROM tg GROUP BY season, team_id
)
SELECT tg.season, tg.team_id, count(*) AS games, avg(rates.r) AS sos
FROM tg LEFT JOIN rates ON rates.season = tg.season AND rates.team_id = tg.opponent_id
GROUP BY tg.season, tg.team_id"""

HOME_AWAY_SPLITS_SQL = "WITH " + _SIDES + """
SELECT season, team_id,
       count(*) FILTER (WHERE is_home) AS home_games,
       count(*) FILTER (WHERE is_home AND result = 'W') AS home_wins,
       count(*) FILTER (WHERE is_home AND result = 'L') AS home_losses,
       count(*) FILTER (WHERE is_home AND result = 'T') AS home_ties,
       sum(points_for) FILTER (WHERE is_home) AS home_points_for,
       sum(points_against) FILTER (WHERE is_home) AS home_points_against,
       count(*) FILTER (WHERE NOT is_home) AS away_games,
       count(*) FILTER (WHERE NOT is_home AND result = 'W') AS away_wins,
       count(*) FILTER (WHERE NOT is_home AND result = 'L') AS away_losses,
       count(*) FILTER (WHERE NOT is_home AND result = 'T') AS away_ties,
       sum(points_for) FILTER (WHERE NOT is_home) AS away_points_for,
       sum(points_against) FILTER (WHERE NOT is_home) AS away_points_against
FROM tg GROUP BY season, team_id"""

CLOSE_GAME_RECORDS_SQL = "WITH " + _SIDES + """
SELECT season, team_id, count(*) AS close_games,
       count(*) FILTER (WHERE result = 'W') AS close_wins,
       count(*) FILTER (WHERE result = 'L') AS close_losses,
       count(*) FILTER (WHERE result = 'T') AS close_ties
FROM tg
WHERE points_for IS NOT NULL AND points_against IS NOT NULL AND abs(points_for - points_against) <= 7
GROUP BY season, team_id"""

RANK_TIE_GROUPS_SQL = "WITH " + _STANDING_ROWS + """
SELECT season, division, round(CAST(printf('%.30f', rate) AS DECIMAL(38,30)), 3)::DOUBLE AS win_pct, point_differential, count(*) AS teams,
       list_sort(list(team_id)) AS team_ids
FROM srows GROUP BY season, division, rate, point_differential HAVING count(*) >= 2"""

LONGEST_WIN_STREAKS_SQL = "WITH " + _SIDES.replace("FROM league_games", "FROM (SELECT DISTINCT * FROM league_games)") + """,
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY season, team_id
                                 ORDER BY game_date, week, game_id, home_score, away_score,
                                          home_team_id, away_team_id, is_home DESC) AS pos
    FROM (SELECT *, CASE WHEN is_home THEN points_for ELSE points_against END AS home_score,
                 CASE WHEN is_home THEN points_against ELSE points_for END AS away_score,
                 CASE WHEN is_home THEN team_id ELSE opponent_id END AS home_team_id,
                 CASE WHEN is_home THEN opponent_id ELSE team_id END AS away_team_id FROM tg)
), wins AS (
    SELECT *, pos - row_number() OVER (PARTITION BY season, team_id ORDER BY pos) AS island
    FROM ordered WHERE result = 'W'
), runs AS (
    SELECT season, team_id, island, count(*) AS len, min(pos) AS start_pos,
           arg_min(game_date, pos) AS s, arg_max(game_date, pos) AS e
    FROM wins GROUP BY season, team_id, island
), best AS (
    SELECT *, row_number() OVER (PARTITION BY season, team_id ORDER BY len DESC, start_pos) AS pick
    FROM runs
), teams AS (SELECT DISTINCT season, team_id FROM tg)
SELECT t.season, t.team_id, coalesce(b.len, 0) AS longest_streak, b.s AS streak_start, b.e AS streak_end
FROM teams t LEFT JOIN best b ON b.season = t.season AND b.team_id = t.team_id AND b.pick = 1"""

REST_DAY_SPLITS_SQL = """
WITH g AS (
    SELECT game_id, season, game_date, home_team_id, away_team_id, home_score, away_score FROM (
        SELECT DISTINCT * FROM league_games
        WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND home_team_id <> away_team_id
    )
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY home_score, away_score, game_date, season, week,
                                                              home_team_id, away_team_id) = 1
), s AS (
    SELECT game_id, season, game_date, home_team_id AS team_id, TRUE AS is_home, home_score > away_score AS home_win FROM g
    UNION ALL
    SELECT game_id, season, game_date, away_team_id, FALSE, home_score > away_score FROM g
), r AS (
    SELECT *, date_diff('day', lag(game_date) OVER (PARTITION BY season, team_id ORDER BY game_date, game_id),
                        game_date) AS rest_days
    FROM s
), p AS (
    SELECT season, game_id, bool_or(home_win) AS home_win,
           max(rest_days) FILTER (WHERE is_home) AS home_rest, max(rest_days) FILTER (WHERE NOT is_home) AS away_rest
    FROM r GROUP BY season, game_id
)
SELECT season,
       CASE WHEN home_rest IS NULL OR away_rest IS NULL THEN 'unknown'
            WHEN home_rest > away_rest THEN 'home_more_rest'
            WHEN home_rest < away_rest THEN 'away_more_rest'
            ELSE 'same_rest' END AS rest_edge,
       count(*) AS games, count(*) FILTER (WHERE home_win) AS home_wins,
       avg(CASE WHEN home_win THEN 1.0 ELSE 0.0 END) AS home_win_rate
FROM p GROUP BY 1, 2"""
