"""Jobs that keep tables over time: team history, merged team dimension, fetch audit, quarantines."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.operators import history, ingest, staging, strokeplay
from scoreline.session import checkpoint_dir
from scoreline.sources.tables import read_table
from scoreline.streaming.versioned import default_base


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out or f"{checkpoint_dir(spark).rstrip('/')}/{name}"


def team_history_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of team attributes across standings documents."""
    return history.team_history_snapshot(ingest.team_entries(read_table(spark, root, "standings_docs")))


def merge_team_dimension(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge all standings entries into the team table at ``out`` (created if missing)."""
    path = out or default_base(spark, "dim_teams", root)
    try:
        existing = spark.read.parquet(path)
    except AnalysisException:
        existing = None
    updates = history.team_updates(ingest.team_entries(read_table(spark, root, "standings_docs")))
    merged = history.merge_teams(existing, updates)
    if existing is not None:
        # The merge reads the table it replaces: materialise it first.
        checkpoint_dir(spark)
        merged = merged.checkpoint(eager=True)
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*ingest.TEAM_COLUMNS)


def fetch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit of scoreboard fetches per request."""
    return history.fetch_audit(read_table(spark, root, "scoreboard_docs"))


def quarantine_bad_games(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write clean games and quarantined games as tables; return the quarantine."""
    games = staging.stage_games(read_table(spark, root, "league_games"))
    teams = staging.stage_teams(read_table(spark, root, "league_teams"))
    base = _out(spark, out, "quarantine/games")
    tagged = history.quarantine_games(games, teams)
    tagged.where(F.col("reason").isNull()).drop("reason").distinct().write.mode("overwrite").parquet(f"{base}/clean")
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


def quarantine_rounds_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write clean round scores and quarantined rounds as tables; return the quarantine."""
    rounds = staging.stage_rounds(read_table(spark, root, "golf_round_scores")).drop("round_par")
    players = staging.stage_players(read_table(spark, root, "golf_players"))
    tournaments = staging.stage_tournaments(read_table(spark, root, "golf_tournaments"))
    base = _out(spark, out, "quarantine/rounds")
    tagged = strokeplay.quarantine_bad_rounds(rounds, players, tournaments)
    tagged.where(F.col("reason").isNull()).drop("reason").distinct().write.mode("overwrite").parquet(f"{base}/clean")
    tagged.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over tables registered under their raw names.

_ENTRIES = """
c AS (SELECT doc_id, season, fetched_at, unnest(content.standings.groups) AS conf,
             generate_subscripts(content.standings.groups, 1) AS cp FROM standings_docs),
d AS (SELECT doc_id, season, fetched_at, cp, conf.name AS conference, unnest(conf.groups) AS div,
             generate_subscripts(conf.groups, 1) AS dp FROM c),
en AS (SELECT doc_id, season, fetched_at, cp, dp, conference, div.name AS division,
              unnest(div.standings.entries) AS en, generate_subscripts(div.standings.entries, 1) AS ep FROM d),
entries AS (
    SELECT doc_id, season, fetched_at, cp, dp, ep, CAST(en.team.id AS BIGINT) AS team_id,
           en.team.abbreviation AS abbreviation, en.team.displayName AS display_name, en.team.location AS location,
           CASE WHEN en.team.nickname IS NULL OR en.team.nickname = '' THEN en.team.name ELSE en.team.nickname END
               AS nickname, conference, division
    FROM en
)"""

MERGE_TEAM_DIMENSION_SQL = "WITH " + _ENTRIES + """
SELECT team_id, abbreviation, display_name, location, nickname, conference, division FROM entries
QUALIFY row_number() OVER (PARTITION BY team_id ORDER BY season DESC, fetched_at DESC, doc_id DESC, cp, dp, ep) = 1"""

TEAM_HISTORY_SNAPSHOT_SQL = "WITH " + _ENTRIES + """,
ps AS (
    SELECT team_id, season, display_name, nickname, conference, division FROM entries
    QUALIFY row_number() OVER (PARTITION BY team_id, season ORDER BY fetched_at DESC, doc_id DESC, cp, dp, ep) = 1
), fl AS (
    SELECT *, CASE WHEN lag(season) OVER w IS NULL
                     OR display_name IS DISTINCT FROM lag(display_name) OVER w
                     OR nickname IS DISTINCT FROM lag(nickname) OVER w
                     OR conference IS DISTINCT FROM lag(conference) OVER w
                     OR division IS DISTINCT FROM lag(division) OVER w THEN 1 ELSE 0 END AS new_run
    FROM ps WINDOW w AS (PARTITION BY team_id ORDER BY season)
), runs AS (
    SELECT *, sum(new_run) OVER (PARTITION BY team_id ORDER BY season ROWS UNBOUNDED PRECEDING) AS run FROM fl
), spans AS (
    SELECT team_id, run, display_name, nickname, conference, division, min(season) AS valid_from,
           max(season) AS valid_to
    FROM runs GROUP BY ALL
)
SELECT team_id, display_name, nickname, conference, division, valid_from, valid_to,
       valid_to = max(valid_to) OVER (PARTITION BY team_id) AS is_current
FROM spans"""

FETCH_AUDIT_SQL = """
WITH per_doc AS (
    SELECT league_id, season, week, fetched_at, doc_id,
           CAST(coalesce(len(events), 0) AS INTEGER) AS events,
           CAST(coalesce(len(list_filter(events, lambda e: e.competitions[1].status.type.name = 'STATUS_FINAL')), 0)
                AS INTEGER) AS final_games,
           list_max(list_transform(events, lambda e: CAST(left(e.date, 10) AS DATE))) AS last_event_date
    FROM scoreboard_docs
), agg AS (
    SELECT league_id, season, week, count(*) AS fetches, min(fetched_at) AS first_fetch,
           max(fetched_at) AS last_fetch
    FROM per_doc GROUP BY ALL
), latest AS (
    SELECT * FROM per_doc
    QUALIFY row_number() OVER (PARTITION BY league_id, season, week ORDER BY fetched_at DESC, doc_id DESC) = 1
)
SELECT a.league_id, a.season, a.week, fetches, first_fetch, last_fetch, l.events, l.final_games,
       l.last_event_date, CAST(CAST(last_fetch AS DATE) - l.last_event_date AS INTEGER) AS lag_days
FROM agg a JOIN latest l USING (league_id, season, week)"""

QUARANTINE_BAD_GAMES_SQL = """
WITH v AS (SELECT game_id, count(*) AS variants FROM (SELECT DISTINCT * FROM league_games) GROUP BY game_id),
tagged AS (
    SELECT g.*, CASE
        WHEN v.variants > 1 THEN 'conflicting_key'
        WHEN g.home_score IS NULL OR g.away_score IS NULL THEN 'null_score'
        WHEN g.home_score < 0 OR g.away_score < 0 THEN 'negative_score'
        WHEN NOT coalesce(g.week BETWEEN 1 AND 18, false) THEN 'week_range'
        WHEN g.home_team_id NOT IN (SELECT team_id FROM league_teams WHERE team_id IS NOT NULL)
          OR g.away_team_id NOT IN (SELECT team_id FROM league_teams WHERE team_id IS NOT NULL) THEN 'unknown_team'
        WHEN g.home_team_id = g.away_team_id THEN 'same_team'
    END AS reason
    FROM league_games g LEFT JOIN v ON v.game_id IS NOT DISTINCT FROM g.game_id
)
SELECT * FROM tagged WHERE reason IS NOT NULL"""
