"""Scoreboard and standings streams: games upserted by game id, standings kept complete.

The games stream keeps, per game id, the final report of the latest fetch in
Spark's keyed state store (a streaming ``max_by``), so a document that lands
late still wins or loses by its fetch time, and a later non-final report never
removes a final game. Each micro-batch upserts the changed games into a
versioned games table bucketed by game id, rewriting only the buckets it touches; the standings stream then rewrites the standings table in
complete form from the current games and teams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline import schemas
from scoreline.operators import history, ingest, league
from scoreline.sources.streams import document_stream, table_stream
from scoreline.streaming.versioned import VersionedTable, default_base, run_available

_GAME_VALUES = [c for c in ingest.GAME_COLUMNS if c != "game_id"]


def latest_final_games(docs: DataFrame) -> DataFrame:
    """Per game id, the final report from the latest fetch (ties: larger doc_id, earlier event)."""
    candidates = ingest.final_game_candidates(docs)
    best = candidates.groupBy("game_id").agg(
        F.max_by(F.struct(*_GAME_VALUES), F.struct("fetched_at", "doc_id", -F.col("_event_pos"))).alias("_g")
    )
    return best.select("game_id", *[F.col(f"_g.{c}").alias(c) for c in _GAME_VALUES])


def newest_team_updates(docs: DataFrame) -> DataFrame:
    """Per team id, the newest entry (season, fetch, doc, document order) with its ordering columns."""
    updates = history.team_updates(ingest.team_entries(docs))
    return history.merge_teams(None, updates)


def upsert_games(games: VersionedTable, batch: DataFrame, batch_id: int) -> None:
    """Replace the batch's games in the buckets they hash to; other buckets keep their snapshots."""
    touched = [r[0] for r in batch.select(games.bucket_of(F.col("game_id"))).distinct().collect()]
    if not touched:
        return
    previous = games.latest(before=batch_id, buckets=touched)
    merged = batch if previous is None else previous.select(*batch.columns).join(
        batch.select("game_id"), "game_id", "left_anti"
    ).unionByName(batch)
    games.commit(merged, batch_id, touched)


def merge_team_batch(teams: VersionedTable, batch: DataFrame, batch_id: int) -> DataFrame:
    previous = teams.latest(before=batch_id)
    teams.commit(history.merge_teams(previous, batch), batch_id)
    return teams.latest()


def _base(spark: SparkSession, out: str | None, name: str, root: str) -> str:
    return (out or default_base(spark, name, root)).rstrip("/")


def run_final_games_upsert(spark: SparkSession, folder: str, out: str, documents: DataFrame | None = None) -> DataFrame:
    """Run the games stream over every available document; return the games table, empty before the first final.

    ``documents`` is the stream to read, by default all scoreboard files in ``folder``.
    """
    games = VersionedTable(spark, f"{out}/games", bucket_key="game_id")
    stream = latest_final_games(documents or document_stream(spark, folder, "scoreboard"))
    writer = stream.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: upsert_games(games, batch, batch_id)
    )
    run_available(writer, f"{out}/_checkpoints/games")
    table = games.latest()
    if table is None:
        return spark.createDataFrame([], schemas.GAMES).select(*ingest.GAME_COLUMNS)
    return table.select(*ingest.GAME_COLUMNS)


def stream_final_games_upsert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Games table upserted by game id from the scoreboard documents under ``root``."""
    return run_final_games_upsert(spark, root, _base(spark, out, "final_games", root), table_stream(spark, root, "scoreboard"))


def _write_standings(spark: SparkSession, games: VersionedTable, teams: VersionedTable, path: str) -> None:
    current_games, current_teams = games.latest(), teams.latest()
    if current_games is None or current_teams is None:
        return
    ranked = league.standings(league.team_game_results(current_games), current_teams.select(*ingest.TEAM_COLUMNS))
    ranked.drop("rate").write.mode("overwrite").parquet(path)


def run_standings(spark: SparkSession, folder: str, out: str, documents: tuple[DataFrame | None, DataFrame | None] = (None, None),
                  standings_folder: str | None = None) -> DataFrame:
    """Run the teams stream, then the games stream, rewriting the standings after every batch."""
    teams = VersionedTable(spark, f"{out}/teams")
    games = VersionedTable(spark, f"{out}/games", bucket_key="game_id")
    standings_path = f"{out}/standings"

    def on_teams(batch, batch_id):
        merge_team_batch(teams, batch, batch_id)
        _write_standings(spark, games, teams, standings_path)

    def on_games(batch, batch_id):
        upsert_games(games, batch, batch_id)
        _write_standings(spark, games, teams, standings_path)

    team_stream = newest_team_updates(documents[0] or document_stream(spark, standings_folder or folder, "standings"))
    run_available(team_stream.writeStream.outputMode("update").foreachBatch(on_teams), f"{out}/_checkpoints/teams")
    game_stream = latest_final_games(documents[1] or document_stream(spark, folder, "scoreboard"))
    run_available(game_stream.writeStream.outputMode("update").foreachBatch(on_games), f"{out}/_checkpoints/games")
    _write_standings(spark, games, teams, standings_path)
    return spark.read.parquet(standings_path)


def stream_standings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Season standings kept up to date from the scoreboard and standings documents under ``root``."""
    return run_standings(spark, root, _base(spark, out, "standings", root),
                         (table_stream(spark, root, "standings"), table_stream(spark, root, "scoreboard")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over tables registered under their raw names.

_LATEST_FINALS = """
e AS (SELECT doc_id, fetched_at, season, week, unnest(events) AS ev, generate_subscripts(events, 1) AS pos
      FROM scoreboard_docs),
f AS (
    SELECT *, list_filter(ev.competitions[1].competitors, lambda x: x.homeAway = 'home')[1] AS h,
              list_filter(ev.competitions[1].competitors, lambda x: x.homeAway = 'away')[1] AS a
    FROM e WHERE ev.competitions[1].status.type.name = 'STATUS_FINAL'
), upserted AS (
    SELECT CAST(ev.id AS BIGINT) AS game_id, season, week, CAST(left(ev.date, 10) AS DATE) AS game_date,
           CAST(trim(h.team.id) AS BIGINT) AS home_team_id, CAST(trim(a.team.id) AS BIGINT) AS away_team_id,
           CAST(trim(h.score) AS INTEGER) AS home_score, CAST(trim(a.score) AS INTEGER) AS away_score
    FROM f
    QUALIFY row_number() OVER (PARTITION BY CAST(ev.id AS BIGINT) ORDER BY fetched_at DESC, doc_id DESC, pos) = 1
)"""

STREAM_FINAL_GAMES_UPSERT_SQL = "WITH " + _LATEST_FINALS + " SELECT * FROM upserted"

STREAM_STANDINGS_SQL = "WITH " + _LATEST_FINALS + """,
c AS (SELECT doc_id, season, fetched_at, unnest(content.standings.groups) AS conf,
             generate_subscripts(content.standings.groups, 1) AS cp FROM standings_docs),
d AS (SELECT doc_id, season, fetched_at, cp, conf.name AS conference, unnest(conf.groups) AS div,
             generate_subscripts(conf.groups, 1) AS dp FROM c),
en AS (SELECT doc_id, season, fetched_at, cp, dp, conference, div.name AS division,
              unnest(div.standings.entries) AS en, generate_subscripts(div.standings.entries, 1) AS ep FROM d),
teams AS (
    SELECT CAST(en.team.id AS BIGINT) AS team_id, en.team.displayName AS display_name, conference, division
    FROM en
    QUALIFY row_number() OVER (PARTITION BY CAST(en.team.id AS BIGINT)
                               ORDER BY season DESC, fetched_at DESC, doc_id DESC, cp, dp, ep) = 1
), sides AS (
    SELECT season, home_team_id AS team_id, home_score AS pf, away_score AS pa FROM upserted
    UNION ALL SELECT season, away_team_id, away_score, home_score FROM upserted
), totals AS (
    SELECT season, team_id, count(*) AS games_played, count(*) FILTER (WHERE pf > pa) AS wins,
           count(*) FILTER (WHERE pf < pa) AS losses,
           count(*) - count(*) FILTER (WHERE pf > pa) - count(*) FILTER (WHERE pf < pa) AS ties,
           sum(pf) AS points_for, sum(pa) AS points_against, sum(pf - pa) AS point_differential
    FROM sides GROUP BY ALL
), rows AS (
    SELECT x.*, (x.wins + 0.5 * x.ties)::DOUBLE / x.games_played AS rate, t.display_name, t.conference, t.division
    FROM totals x JOIN teams t USING (team_id)
)
SELECT season, team_id, display_name, conference, division, games_played, wins, losses, ties,
       round(CAST(printf('%.30f', rate) AS DECIMAL(38,30)), 3)::DOUBLE AS win_pct, points_for, points_against,
       point_differential,
       row_number() OVER (PARTITION BY season, division
                          ORDER BY rate DESC, point_differential DESC NULLS LAST, team_id) AS division_rank
FROM rows"""
