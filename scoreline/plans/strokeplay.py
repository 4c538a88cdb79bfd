"""Stroke-play jobs over a warehouse root: each reads the raw tables and returns a DataFrame.

``root`` holds ``golf_tournaments``, ``golf_players``, ``golf_results`` and
``golf_round_scores`` as Parquet. The ``*_SQL`` constants state the same results
in plain SQL over tables registered under their raw names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.operators import league, staging, strokeplay
from scoreline.sources.tables import read_table


def _rounds(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_rounds(read_table(spark, root, "golf_round_scores")).drop("round_par")


def _results(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_results(read_table(spark, root, "golf_results"))


def _players(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_players(read_table(spark, root, "golf_players"))


def _tournaments(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_tournaments(read_table(spark, root, "golf_tournaments"))


def _scoring(spark: SparkSession, root: str) -> DataFrame:
    return strokeplay.player_tournament_scoring(_rounds(spark, root), _results(spark, root))


def stage_tournaments(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging view of the raw tournaments table."""
    return _tournaments(spark, root)


def stage_players(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging view of the raw players table."""
    return _players(spark, root)


def stage_results(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging view of the raw results table."""
    return _results(spark, root)


def stage_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Typed staging view of the raw round scores with the implied course par."""
    return staging.stage_rounds(read_table(spark, root, "golf_round_scores"))


def player_tournament_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Per tournament and player: rounds, strokes, to-par, finish and made_cut."""
    return _scoring(spark, root)


def scoring_summary(spark: SparkSession, root: str, min_rounds: int = 4) -> DataFrame:
    """Ranked per-player scoring profile for players with enough rounds."""
    return strokeplay.scoring_summary(_scoring(spark, root), _players(spark, root), min_rounds)


def player_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Player dimension: id and name."""
    return strokeplay.player_dimension(_players(spark, root))


def tournament_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Tournament dimension: id, name, season and date."""
    return strokeplay.tournament_dimension(_tournaments(spark, root))


def round_facts(spark: SparkSession, root: str) -> DataFrame:
    """Rounds with player and tournament names and the implied par."""
    return strokeplay.round_facts(_rounds(spark, root), _players(spark, root), _tournaments(spark, root))


def top_performers(spark: SparkSession, root: str) -> DataFrame:
    """The best team by win rate stacked on the best player by scoring average."""
    games = staging.stage_games(read_table(spark, root, "league_games"))
    teams = staging.stage_teams(read_table(spark, root, "league_teams"))
    ranked = league.standings(league.team_game_results(games), teams)
    summary = strokeplay.scoring_summary(_scoring(spark, root), _players(spark, root))
    return strokeplay.top_performers(ranked, summary)


def player_season_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Scoring profile per player and season."""
    return strokeplay.player_season_scoring(_scoring(spark, root), _tournaments(spark, root))


def tournament_cut_summary(spark: SparkSession, root: str) -> DataFrame:
    """Field size, four-round entries and scoring extremes per tournament."""
    return strokeplay.tournament_cut_summary(_rounds(spark, root))


def best_rounds_top_k(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k lowest plausible rounds relative to par in each season."""
    return strokeplay.best_rounds_top_k(_rounds(spark, root), _tournaments(spark, root), k)


def rolling_scoring_form(spark: SparkSession, root: str) -> DataFrame:
    """Moving average of each player's last four rounds."""
    return strokeplay.rolling_scoring_form(_rounds(spark, root), _tournaments(spark, root))


def namesake_players(spark: SparkSession, root: str) -> DataFrame:
    """Player ids whose names match after normalisation."""
    return strokeplay.namesake_players(_players(spark, root))


def quarantine_bad_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Round rows that break a staging rule, with the first broken rule."""
    tagged = strokeplay.quarantine_bad_rounds(_rounds(spark, root), _players(spark, root), _tournaments(spark, root))
    return tagged.where(F.col("reason").isNotNull())


def score_to_par_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of round scores relative to par per season."""
    return strokeplay.score_to_par_distribution(_rounds(spark, root), _tournaments(spark, root))


def field_strength(spark: SparkSession, root: str) -> DataFrame:
    """Mean all-round scoring average of each tournament's entrants."""
    return strokeplay.field_strength(_rounds(spark, root))


def results_rounds_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Entries whose reported totals disagree with their rounds."""
    return strokeplay.results_rounds_reconcile(_results(spark, root), _rounds(spark, root))


def player_tournament_history(spark: SparkSession, root: str) -> DataFrame:
    """Ordered tournament history per player."""
    return strokeplay.player_tournament_history(_results(spark, root), _tournaments(spark, root))


def tied_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Finishing positions from round scores with shared positions."""
    return strokeplay.tied_leaderboard(_rounds(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over tables registered under their raw names.

def player_course_history(spark: SparkSession, root: str) -> DataFrame:
    """Per player and event name across seasons: appearances, rounds, scoring and best finish."""
    return strokeplay.player_course_history(_scoring(spark, root), _tournaments(spark, root))


def round_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Scoring relative to par per tournament and round number, ranked hardest first."""
    return strokeplay.round_difficulty(_rounds(spark, root))


def player_form_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Per player, the longest run of consecutive rounds under par."""
    return strokeplay.player_form_streaks(_rounds(spark, root), _tournaments(spark, root))


def cut_line_by_tournament(spark: SparkSession, root: str) -> DataFrame:
    """Per tournament, the opening 36-hole total that separated advancing players from the rest."""
    return strokeplay.cut_line_by_tournament(_rounds(spark, root))


_SCORING = """
scoring AS (
    SELECT e.tournament_id, e.player_id, e.rounds_played, e.total_strokes, e.score_to_par,
           e.avg_strokes_per_round, r.finish_position, e.rounds_played = 4 AS made_cut
    FROM (
        SELECT tournament_id, player_id, count(*) AS rounds_played, sum(strokes) AS total_strokes,
               sum(score_to_par) AS score_to_par, avg(strokes) AS avg_strokes_per_round
        FROM golf_round_scores GROUP BY tournament_id, player_id
    ) e
    LEFT JOIN golf_results r ON r.tournament_id = e.tournament_id AND r.player_id = e.player_id
)"""

_SUMMARY = _SCORING + """,
per_player AS (
    SELECT player_id, count(DISTINCT tournament_id) AS tournaments_played,
           sum(rounds_played) AS rounds_played, count(*) FILTER (WHERE made_cut) AS cuts_made,
           min(finish_position) AS best_finish, sum(total_strokes) AS s, sum(score_to_par) AS p
    FROM scoring GROUP BY player_id
), summary AS (
    SELECT pp.player_id, pl.player_name, tournaments_played, rounds_played, cuts_made, best_finish,
           round(CAST(printf('%.30f', s::DOUBLE / rounds_played) AS DECIMAL(38,30)), 2)::DOUBLE AS scoring_average,
           round(CAST(printf('%.30f', p::DOUBLE / rounds_played) AS DECIMAL(38,30)), 2)::DOUBLE AS avg_score_to_par_per_round,
           row_number() OVER (ORDER BY s::DOUBLE / rounds_played, pp.player_id) AS scoring_rank
    FROM per_player pp JOIN golf_players pl ON pl.player_id = pp.player_id
    WHERE rounds_played >= 4
)"""

STAGE_TOURNAMENTS_SQL = "SELECT tournament_id, tournament_name, season, end_date FROM golf_tournaments"
STAGE_PLAYERS_SQL = "SELECT player_id, player_name FROM golf_players"
STAGE_RESULTS_SQL = """
SELECT tournament_id, player_id, finish_position, total_strokes, total_to_par FROM golf_results"""
STAGE_ROUNDS_SQL = """
SELECT tournament_id, player_id, round_number, strokes, score_to_par, strokes - score_to_par AS round_par
FROM golf_round_scores"""
PLAYER_DIMENSION_SQL = STAGE_PLAYERS_SQL
TOURNAMENT_DIMENSION_SQL = STAGE_TOURNAMENTS_SQL

PLAYER_TOURNAMENT_SCORING_SQL = "WITH " + _SCORING + " SELECT * FROM scoring"

SCORING_SUMMARY_SQL = "WITH " + _SUMMARY + " SELECT * FROM summary"

ROUND_FACTS_SQL = """
SELECT r.tournament_id, t.tournament_name, t.season, r.player_id, p.player_name, r.round_number,
       r.strokes, r.strokes - r.score_to_par AS round_par, r.score_to_par
FROM golf_round_scores r
JOIN golf_players p ON p.player_id = r.player_id
JOIN golf_tournaments t ON t.tournament_id = r.tournament_id"""

PLAYER_SEASON_SCORING_SQL = "WITH " + _SCORING + """
SELECT s.player_id, t.season, count(DISTINCT s.tournament_id) AS tournaments_played,
       sum(rounds_played) AS rounds_played, count(*) FILTER (WHERE made_cut) AS cuts_made,
       min(finish_position) AS best_finish, sum(total_strokes)::DOUBLE / sum(rounds_played) AS scoring_average
FROM scoring s JOIN (SELECT DISTINCT tournament_id, season FROM golf_tournaments) t
  ON t.tournament_id = s.tournament_id
GROUP BY s.player_id, t.season"""

TOURNAMENT_CUT_SUMMARY_SQL = """
SELECT r.tournament_id, count(DISTINCT r.player_id) AS entries,
       (SELECT count(*) FROM (
            SELECT player_id FROM golf_round_scores c WHERE c.tournament_id = r.tournament_id
            GROUP BY player_id HAVING count(*) = 4)) AS made_cut,
       count(*) AS rounds, sum(r.strokes)::DOUBLE / count(*) AS scoring_average,
       min(r.strokes) AS best_round, max(r.strokes) AS worst_round
FROM golf_round_scores r GROUP BY r.tournament_id"""

BEST_ROUNDS_TOP_K_SQL = """
WITH r AS (
    SELECT DISTINCT * FROM golf_round_scores
    WHERE strokes BETWEEN 55 AND 100 AND score_to_par IS NOT NULL
      AND strokes - score_to_par BETWEEN 68 AND 74
), j AS (
    SELECT t.season, r.*, row_number() OVER (PARTITION BY t.season
        ORDER BY score_to_par, strokes, r.tournament_id, player_id, round_number) AS rank
    FROM r JOIN (SELECT DISTINCT tournament_id, season FROM golf_tournaments) t
      ON t.tournament_id = r.tournament_id
)
SELECT season, rank, tournament_id, player_id, round_number, strokes, score_to_par FROM j WHERE rank <= 10"""

ROLLING_SCORING_FORM_SQL = """
WITH r AS (
    SELECT d.*, t.end_date FROM (SELECT DISTINCT * FROM golf_round_scores) d
    JOIN (SELECT DISTINCT tournament_id, end_date FROM golf_tournaments WHERE end_date IS NOT NULL) t
      ON t.tournament_id = d.tournament_id
)
SELECT player_id, tournament_id, round_number, end_date, strokes,
       count(*) OVER w AS n, avg(strokes) OVER w AS form
FROM r
WINDOW w AS (PARTITION BY player_id ORDER BY end_date, tournament_id, round_number, strokes
             ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)"""

QUARANTINE_BAD_ROUNDS_SQL = """
WITH v AS (
    SELECT tournament_id, player_id, round_number, count(*) AS variants
    FROM (SELECT DISTINCT * FROM golf_round_scores) GROUP BY ALL
), tagged AS (
    SELECT r.*, CASE
        WHEN v.variants > 1 THEN 'duplicate_key'
        WHEN NOT (r.round_number BETWEEN 1 AND 4) THEN 'round_range'
        WHEN NOT (r.strokes BETWEEN 55 AND 100) THEN 'strokes_range'
        WHEN r.score_to_par IS NULL THEN 'null_to_par'
        WHEN NOT (r.strokes - r.score_to_par BETWEEN 68 AND 74) THEN 'par_range'
        WHEN r.player_id NOT IN (SELECT player_id FROM golf_players) THEN 'unknown_player'
        WHEN r.tournament_id NOT IN (SELECT tournament_id FROM golf_tournaments) THEN 'unknown_tournament'
    END AS reason
    FROM golf_round_scores r
    LEFT JOIN v ON v.tournament_id IS NOT DISTINCT FROM r.tournament_id
               AND v.player_id IS NOT DISTINCT FROM r.player_id
               AND v.round_number IS NOT DISTINCT FROM r.round_number
)
SELECT * FROM tagged WHERE reason IS NOT NULL"""

SCORE_TO_PAR_DISTRIBUTION_SQL = """
WITH h AS (
    SELECT t.season, r.score_to_par, count(*) AS rounds
    FROM golf_round_scores r JOIN (SELECT DISTINCT tournament_id, season FROM golf_tournaments) t
      ON t.tournament_id = r.tournament_id
    WHERE r.score_to_par IS NOT NULL GROUP BY ALL
)
SELECT season, score_to_par, rounds, rounds::DOUBLE / sum(rounds) OVER (PARTITION BY season) AS share FROM h"""

FIELD_STRENGTH_SQL = """
WITH a AS (SELECT player_id, avg(strokes) AS a FROM golf_round_scores GROUP BY player_id),
e AS (SELECT DISTINCT tournament_id, player_id FROM golf_round_scores)
SELECT e.tournament_id, count(*) AS entrants, avg(a.a) AS field_strength
FROM e JOIN a ON a.player_id = e.player_id GROUP BY e.tournament_id"""

RESULTS_ROUNDS_RECONCILE_SQL = """
WITH s AS (
    SELECT tournament_id, player_id, sum(strokes) AS r_strokes, sum(score_to_par) AS r_to_par
    FROM (SELECT DISTINCT * FROM golf_round_scores) GROUP BY ALL
), res AS (SELECT DISTINCT * FROM golf_results),
j AS (
    SELECT coalesce(res.tournament_id, s.tournament_id) AS tournament_id,
           coalesce(res.player_id, s.player_id) AS player_id,
           res.total_strokes, s.r_strokes, res.total_to_par, s.r_to_par,
           CASE WHEN s.player_id IS NULL THEN 'no_rounds'
                WHEN res.player_id IS NULL THEN 'no_result'
                WHEN res.total_strokes IS DISTINCT FROM s.r_strokes THEN 'strokes'
                WHEN res.total_to_par IS DISTINCT FROM s.r_to_par THEN 'to_par' END AS issue
    FROM res FULL OUTER JOIN s ON res.tournament_id = s.tournament_id AND res.player_id = s.player_id
)
SELECT * FROM j WHERE issue IS NOT NULL"""

PLAYER_TOURNAMENT_HISTORY_SQL = """
WITH j AS (
    SELECT r.player_id, r.tournament_id, t.season, t.end_date, r.finish_position
    FROM (SELECT DISTINCT * FROM golf_results) r
    JOIN (SELECT DISTINCT tournament_id, season, end_date FROM golf_tournaments) t
      ON t.tournament_id = r.tournament_id
)
SELECT player_id, count(*) AS entries,
       list({'tournament_id': tournament_id, 'season': season, 'end_date': end_date,
             'finish_position': finish_position}
            ORDER BY end_date NULLS LAST, tournament_id, finish_position NULLS LAST) AS history
FROM j GROUP BY player_id"""

TIED_LEADERBOARD_SQL = """
WITH v AS (
    SELECT DISTINCT * FROM golf_round_scores
    WHERE strokes BETWEEN 55 AND 100 AND round_number BETWEEN 1 AND 4
), e AS (
    SELECT tournament_id, player_id, count(DISTINCT round_number) AS rounds, sum(strokes) AS strokes
    FROM v GROUP BY ALL
), p AS (
    SELECT *, rank() OVER (PARTITION BY tournament_id ORDER BY rounds DESC, strokes) AS position,
           count(*) OVER (PARTITION BY tournament_id, rounds, strokes) AS same
    FROM e
)
SELECT tournament_id, player_id, rounds, strokes, position,
       CASE WHEN same > 1 THEN 'T' || position ELSE position::VARCHAR END AS position_text
FROM p"""

TOP_PERFORMERS_SQL = "WITH " + _SUMMARY + """,
sides AS (
    SELECT season, home_team_id AS team_id, home_score AS pf, away_score AS pa FROM league_games
    UNION ALL SELECT season, away_team_id, away_score, home_score FROM league_games
), totals AS (
    SELECT season, team_id, count(*) AS g, count(*) FILTER (WHERE pf > pa) AS w,
           count(*) - count(*) FILTER (WHERE pf > pa) - count(*) FILTER (WHERE pf < pa) AS t,
           sum(pf - pa) AS diff
    FROM sides GROUP BY ALL
), st AS (
    SELECT tm.display_name, tm.division, x.team_id, x.diff, round(CAST(printf('%.30f', (x.w + 0.5 * x.t)::DOUBLE / x.g) AS DECIMAL(38,30)), 3)::DOUBLE AS win_pct
    FROM totals x JOIN league_teams tm ON tm.team_id = x.team_id
), team AS (
    SELECT 'nfl' AS sport, display_name AS performer, division AS affiliation, win_pct AS headline_metric,
           'win pct' AS metric_name
    FROM st ORDER BY win_pct DESC, diff DESC NULLS LAST, team_id, division NULLS LAST LIMIT 1
), golfer AS (
    SELECT 'golf' AS sport, player_name AS performer, CAST(best_finish AS VARCHAR) AS affiliation,
           scoring_average AS headline_metric, 'scoring average' AS metric_name
    FROM summary ORDER BY scoring_average, player_id LIMIT 1
)
SELECT * FROM team UNION ALL SELECT * FROM golfer"""

_PLAUSIBLE = """
    SELECT DISTINCT * FROM golf_round_scores
    WHERE strokes BETWEEN 55 AND 100 AND score_to_par IS NOT NULL
      AND strokes - score_to_par BETWEEN 68 AND 74"""

ROUND_DIFFICULTY_SQL = "WITH r AS (" + _PLAUSIBLE + """
), g AS (
    SELECT tournament_id, round_number, count(*) AS rounds, avg(strokes) AS avg_strokes,
           avg(score_to_par) AS avg_to_par, avg(CASE WHEN score_to_par < 0 THEN 1.0 ELSE 0.0 END) AS under_par_share
    FROM r GROUP BY tournament_id, round_number
)
SELECT *, CAST(rank() OVER (PARTITION BY tournament_id ORDER BY avg_to_par DESC) AS INTEGER) AS difficulty_rank
FROM g"""

CUT_LINE_BY_TOURNAMENT_SQL = "WITH r AS (" + _PLAUSIBLE + """
), p AS (
    SELECT tournament_id, player_id,
           sum(CASE WHEN round_number IN (1, 2) THEN strokes END) AS opening_total,
           bool_or(round_number >= 3) AS advanced
    FROM r GROUP BY tournament_id, player_id
    HAVING count(*) FILTER (WHERE round_number = 1) = 1 AND count(*) FILTER (WHERE round_number = 2) = 1
)
SELECT tournament_id, count(*) AS field, count(*) FILTER (WHERE advanced) AS advanced,
       count(*) FILTER (WHERE NOT advanced) AS missed,
       max(opening_total) FILTER (WHERE advanced) AS cut_line,
       min(opening_total) FILTER (WHERE NOT advanced) AS best_missed
FROM p GROUP BY tournament_id"""

PLAYER_FORM_STREAKS_SQL = "WITH r AS (" + _PLAUSIBLE + """
), j AS (
    SELECT r.*, t.end_date,
           row_number() OVER (PARTITION BY player_id
                              ORDER BY t.end_date, r.tournament_id, round_number, strokes, score_to_par) AS pos
    FROM r JOIN (SELECT DISTINCT tournament_id, end_date FROM golf_tournaments WHERE end_date IS NOT NULL) t
      ON t.tournament_id = r.tournament_id
), u AS (
    SELECT *, pos - row_number() OVER (PARTITION BY player_id ORDER BY pos) AS island FROM j WHERE score_to_par < 0
), runs AS (
    SELECT player_id, count(*) AS length, min(pos) AS start_pos,
           arg_min(end_date, pos) AS run_start, arg_max(end_date, pos) AS run_end
    FROM u GROUP BY player_id, island
), best AS (
    SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY length DESC, start_pos) = 1
)
SELECT c.player_id, c.rounds, coalesce(b.length, 0) AS longest_run, b.run_start, b.run_end
FROM (SELECT player_id, count(*) AS rounds FROM j GROUP BY player_id) c
LEFT JOIN best b ON b.player_id = c.player_id"""

PLAYER_COURSE_HISTORY_SQL = "WITH " + _SCORING + """
SELECT s.player_id, t.tournament_name, count(DISTINCT s.tournament_id) AS appearances,
       count(DISTINCT t.season) AS seasons, min(t.season) AS first_season, max(t.season) AS last_season,
       sum(rounds_played) AS rounds, sum(total_strokes)::DOUBLE / sum(rounds_played) AS strokes_per_round,
       count(*) FILTER (WHERE made_cut) AS cuts_made, min(finish_position) AS best_finish
FROM scoring s JOIN (SELECT DISTINCT tournament_id, tournament_name, season FROM golf_tournaments) t
  ON t.tournament_id = s.tournament_id
GROUP BY s.player_id, t.tournament_name"""
