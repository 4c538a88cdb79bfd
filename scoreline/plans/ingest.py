"""Ingestion jobs: landed documents in, raw tables out.

``root`` holds ``standings_docs``, ``scoreboard_docs`` and ``leaderboard_docs`` as
Parquet, one row per fetch with the request context beside the payload. The
``flatten_*`` jobs read every landed fetch; the ``extract_*`` jobs keep only each
request's latest fetch and write the raw tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.operators import ingest, shapes
from scoreline.session import checkpoint_dir
from scoreline.sources.releases import Releases
from scoreline.sources.tables import read_documents as read_landed
from scoreline.sources.tables import table_path


def _docs(spark: SparkSession, root: str, kind: str) -> DataFrame:
    return read_landed(spark, table_path(root, f"{kind}_docs"), kind)


def _output_root(spark: SparkSession, out: str | None, name: str) -> str:
    """Where an extraction writes: the given folder, else one under the shared checkpoint folder."""
    return out or f"{checkpoint_dir(spark).rstrip('/')}/{name}"


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every landed scoreboard document with its request context, as landed."""
    return _docs(spark, root, "scoreboard")


def response_shape_changes(spark: SparkSession, folders: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Every field path and value type in landed JSON per source and season, with new ones marked.

    ``folders`` maps a source's name to its folder of JSON lines and the field that holds the response.
    """
    found = [shapes.response_shapes(spark.read.text(path), field).select(F.lit(source).alias("source"), "*")
             for source, (path, field) in folders.items()]
    return shapes.marked_new(reduce(DataFrame.unionByName, found))


def flatten_teams(spark: SparkSession, root: str) -> DataFrame:
    """One raw team row per entry of every standings document."""
    return ingest.flatten_teams(_docs(spark, root, "standings"))


def flatten_games(spark: SparkSession, root: str) -> DataFrame:
    """One raw game row per final event of every scoreboard document."""
    return ingest.flatten_games(_docs(spark, root, "scoreboard"))


def select_event(spark: SparkSession, root: str) -> DataFrame:
    """The chosen event of every leaderboard document."""
    return ingest.select_event(_docs(spark, root, "leaderboard"))


def _chosen(spark: SparkSession, root: str) -> DataFrame:
    return ingest.chosen_event(_docs(spark, root, "leaderboard"))


def flatten_tournaments(spark: SparkSession, root: str) -> DataFrame:
    """One raw tournament row per chosen leaderboard event."""
    return ingest.flatten_tournaments(_chosen(spark, root))


def flatten_entries(spark: SparkSession, root: str) -> DataFrame:
    """Named competitors of each chosen event with parsed to-par values."""
    return ingest.entries(_chosen(spark, root)).select(*ingest.ENTRY_COLUMNS)


def clean_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Kept rounds of every named entry."""
    return ingest.clean_rounds(ingest.entries(_chosen(spark, root)))


def entry_results(spark: SparkSession, root: str) -> DataFrame:
    """One result row per named entry."""
    return ingest.entry_results(ingest.entries(_chosen(spark, root)))


def assign_player_ids(spark: SparkSession, root: str) -> DataFrame:
    """The players table: distinct competitor names numbered in code-point order."""
    return ingest.assign_player_ids(ingest.entries(_chosen(spark, root)))


def attach_player_ids(spark: SparkSession, root: str) -> DataFrame:
    """Entry results with the assigned player id in place of the name."""
    rows = ingest.entries(_chosen(spark, root))
    return ingest.attach_player_ids(ingest.entry_results(rows), ingest.assign_player_ids(rows))


def extract_league(standings_docs: DataFrame, scoreboard_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw teams (one row per team id, newest entry) and games (latest fetch of each request)."""
    teams = ingest.newest_teams(ingest.team_entries(standings_docs))
    games = ingest.flatten_games(ingest.latest_fetch(scoreboard_docs, ["league_id", "season", "week"]))
    return teams, games


def extract_league_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write raw league teams and games from the latest fetches; return the games as written."""
    target = _output_root(spark, out, "extracted/league")
    teams, games = extract_league(_docs(spark, root, "standings"), _docs(spark, root, "scoreboard"))
    releases = Releases(spark, target)
    releases.make_current(releases.write({"league_teams": teams, "league_games": games}, keep_others=False))
    return releases.read("league_games")


def extract_strokeplay(leaderboard_docs: DataFrame) -> dict[str, DataFrame]:
    """Raw tournaments, players, rounds and results from each request's latest fetch."""
    latest = ingest.latest_fetch(leaderboard_docs, ["season", "expected_name"])
    chosen = ingest.chosen_event(latest)
    rows = ingest.entries(chosen)
    players = ingest.assign_player_ids(rows)
    return {
        "golf_tournaments": ingest.flatten_tournaments(chosen),
        "golf_players": players,
        "golf_round_scores": ingest.attach_player_ids(ingest.clean_rounds(rows), players),
        "golf_results": ingest.attach_player_ids(ingest.entry_results(rows), players),
    }


def extract_strokeplay_documents(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the four raw stroke-play tables as one release, as ids only fit within it; return the results as written."""
    releases = Releases(spark, _output_root(spark, out, "extracted/strokeplay"))
    releases.make_current(releases.write(extract_strokeplay(_docs(spark, root, "leaderboard")), keep_others=False))
    return releases.read("golf_results")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over tables registered under their raw names.

def _to_par(text: str) -> str:
    return (f"CASE WHEN trim({text}) IN ('E', 'e') THEN 0 "
            f"WHEN regexp_full_match(trim({text}), '[+-]?[0-9]+') THEN TRY_CAST(trim({text}) AS INTEGER) END")


_KEPT = ("l.value IS NOT NULL AND ({tp}) IS NOT NULL AND CAST(trunc(l.value) AS INTEGER) BETWEEN 55 AND 100 "
         "AND CAST(trunc(l.value) AS INTEGER) - ({tp}) BETWEEN 69 AND 73").format(tp=_to_par("l.displayValue"))

_CHOSEN = """
chosen AS (
    SELECT doc_id, season, expected_name, fetched_at, events,
           coalesce(list_position(list_transform(events, lambda e: coalesce(e.name = expected_name, false)), true),
                    list_position(sizes, list_max(sizes))) AS pos, sizes
    FROM (
        SELECT *, list_transform(events, lambda e: coalesce(len(e.competitions[1].competitors), 0)) AS sizes
        FROM {docs} WHERE len(events) > 0
    )
), ev AS (SELECT doc_id, season, expected_name, events[pos] AS ev, sizes[pos] AS n FROM chosen),
named AS (
    SELECT doc_id, CAST(ev.id AS BIGINT) AS tournament_id, c.athlete.displayName AS player_name,
           c."order" AS finish_position, {total} AS total_to_par, c.linescores AS ls
    FROM (SELECT doc_id, ev, unnest(ev.competitions[1].competitors) AS c FROM ev)
    WHERE c.athlete.displayName IS NOT NULL AND c.athlete.displayName <> ''
)""".replace("{total}", _to_par("c.score"))

_ALL_CHOSEN = _CHOSEN.replace("{docs}", "leaderboard_docs")

READ_DOCUMENTS_SQL = "SELECT doc_id, league_id, season, week, fetched_at, events FROM scoreboard_docs"

FLATTEN_TEAMS_SQL = """
WITH c AS (SELECT unnest(content.standings.groups) AS conf FROM standings_docs),
d AS (SELECT conf.name AS conference, unnest(conf.groups) AS div FROM c),
en AS (SELECT conference, div.name AS division, unnest(div.standings.entries) AS en FROM d)
SELECT CAST(en.team.id AS BIGINT) AS team_id, en.team.abbreviation AS abbreviation,
       en.team.displayName AS display_name, en.team.location AS location,
       CASE WHEN en.team.nickname IS NULL OR en.team.nickname = '' THEN en.team.name ELSE en.team.nickname END
           AS nickname,
       conference, division
FROM en"""

_FINAL_GAMES = """
e AS (SELECT doc_id, league_id, season, week, fetched_at, unnest(events) AS ev FROM {docs}),
f AS (
    SELECT *, list_filter(ev.competitions[1].competitors, lambda x: x.homeAway = 'home')[1] AS h,
              list_filter(ev.competitions[1].competitors, lambda x: x.homeAway = 'away')[1] AS a
    FROM e WHERE ev.competitions[1].status.type.name = 'STATUS_FINAL'
), games AS (
    SELECT CAST(ev.id AS BIGINT) AS game_id, season, week, CAST(left(ev.date, 10) AS DATE) AS game_date,
           CAST(trim(h.team.id) AS BIGINT) AS home_team_id, CAST(trim(a.team.id) AS BIGINT) AS away_team_id,
           CAST(trim(h.score) AS INTEGER) AS home_score, CAST(trim(a.score) AS INTEGER) AS away_score
    FROM f
)"""

FLATTEN_GAMES_SQL = "WITH " + _FINAL_GAMES.replace("{docs}", "scoreboard_docs") + " SELECT * FROM games"

SELECT_EVENT_SQL = "WITH " + _ALL_CHOSEN + """
SELECT doc_id, season, expected_name, CAST(ev.id AS BIGINT) AS event_id, ev.name AS event_name,
       ev.date AS event_date, CAST(n AS INTEGER) AS n_competitors
FROM ev"""

FLATTEN_TOURNAMENTS_SQL = "WITH " + _ALL_CHOSEN + """
SELECT CAST(ev.id AS BIGINT) AS tournament_id, ev.name AS tournament_name, season,
       CAST(left(ev.date, 10) AS DATE) AS end_date
FROM ev"""

FLATTEN_ENTRIES_SQL = "WITH " + _ALL_CHOSEN + """
SELECT tournament_id, player_name, finish_position, total_to_par,
       list_transform(ls, lambda l: {'period': l.period, 'value': l.value, 'to_par': """ + _to_par("l.displayValue") + """}) AS linescores
FROM named"""

CLEAN_ROUNDS_SQL = "WITH " + _ALL_CHOSEN + """
SELECT tournament_id, player_name, CAST(trim(l.period) AS INTEGER) AS round_number,
       CAST(trunc(l.value) AS INTEGER) AS strokes, """ + _to_par("l.displayValue") + """ AS score_to_par
FROM (SELECT tournament_id, player_name, unnest(ls) AS l FROM named)
WHERE """ + _KEPT

ENTRY_RESULTS_SQL = "WITH " + _ALL_CHOSEN + """
SELECT tournament_id, player_name, finish_position,
       CAST(list_sum(list_transform(list_filter(ls, lambda l: """ + _KEPT + """),
                                    lambda l: CAST(trunc(l.value) AS INTEGER))) AS INTEGER) AS total_strokes,
       total_to_par
FROM named"""

ASSIGN_PLAYER_IDS_SQL = "WITH " + _ALL_CHOSEN + """
SELECT row_number() OVER (ORDER BY player_name) AS player_id, player_name
FROM (SELECT DISTINCT player_name FROM named)"""

ATTACH_PLAYER_IDS_SQL = "WITH " + _ALL_CHOSEN + """,
ids AS (SELECT row_number() OVER (ORDER BY player_name) AS player_id, player_name
        FROM (SELECT DISTINCT player_name FROM named))
SELECT tournament_id, ids.player_id, finish_position,
       CAST(list_sum(list_transform(list_filter(ls, lambda l: """ + _KEPT + """),
                                    lambda l: CAST(trunc(l.value) AS INTEGER))) AS INTEGER) AS total_strokes,
       total_to_par
FROM named JOIN ids USING (player_name)"""

EXTRACT_LEAGUE_DOCUMENTS_SQL = "WITH latest AS (" + """
    SELECT * FROM scoreboard_docs
    QUALIFY row_number() OVER (PARTITION BY league_id, season, week ORDER BY fetched_at DESC, doc_id DESC) = 1
), """ + _FINAL_GAMES.replace("{docs}", "latest") + " SELECT * FROM games"

EXTRACT_STROKEPLAY_DOCUMENTS_SQL = "WITH latest AS (" + """
    SELECT * FROM leaderboard_docs
    QUALIFY row_number() OVER (PARTITION BY season, expected_name ORDER BY fetched_at DESC, doc_id DESC) = 1
), """ + _CHOSEN.replace("{docs}", "latest") + """,
ids AS (SELECT row_number() OVER (ORDER BY player_name) AS player_id, player_name
        FROM (SELECT DISTINCT player_name FROM named))
SELECT tournament_id, ids.player_id, finish_position,
       CAST(list_sum(list_transform(list_filter(ls, lambda l: """ + _KEPT + """),
                                    lambda l: CAST(trunc(l.value) AS INTEGER))) AS INTEGER) AS total_strokes,
       total_to_par
FROM named JOIN ids USING (player_name)"""
