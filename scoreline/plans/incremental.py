"""Loads of newly fetched documents into tables that already hold earlier ones.

Tables are kept by season in numbered releases, so a load writes only the seasons that it
changes, all tables switch together, and loading the same documents again changes nothing.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline import schemas
from scoreline.functions.ranking import sequence_number
from scoreline.operators import history, ingest, league
from scoreline.session import checkpoint_dir
from scoreline.sources.releases import Releases
from scoreline.sources.tables import read_documents, table_path

REQUEST = ["season", "expected_name"]


def _state(spark: SparkSession, out: str | None, name: str) -> Releases:
    """The tables under ``out``, or new ones in the shared checkpoint folder."""
    return Releases(spark, out or f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}")


def _seasons(rows: DataFrame) -> list[int]:
    return sorted(r[0] for r in rows.select("season").distinct().collect())


# ---------------------------------------------------------------------------
# Stroke play: lasting player ids.

def load_leaderboards(state: Releases, docs: DataFrame) -> None:
    """Load leaderboard documents fetched after those loaded before, or again.

    Names that no earlier document held get the next free player ids, document by
    document and in code-point order within each. A request's newest document replaces
    its earlier rows in ``tournaments``, ``results`` and ``rounds``, even if it has none.
    """
    docs = docs.checkpoint()
    latest, known = ingest.latest_fetch(docs, REQUEST), state.read("requests")
    if known is not None:
        before = known.select(*REQUEST, F.struct("fetched_at", "doc_id").alias("_known"))
        latest = latest.join(before, REQUEST, "left").where(
            F.col("_known").isNull() | (F.struct("fetched_at", "doc_id") > F.col("_known"))).drop("_known")
    latest = latest.checkpoint()

    order = ["fetched_at", "doc_id"]
    names = ingest.entries(ingest.chosen_event(docs)).select("doc_id", "player_name").join(
        docs.select(*order), "doc_id").groupBy("player_name").agg(F.min(F.struct(*order)).alias("_first"))
    players, last = state.read("players"), 0
    if players is not None:
        names = names.join(players.select("player_name"), "player_name", "left_anti")
        last = players.agg(F.max("player_id")).first()[0] or 0
    load = len(state.history()) + 1
    new = sequence_number(names, [F.col("_first"), F.col("player_name")], "_nth").select(
        (F.col("_nth") + last).alias("player_id"), "player_name", F.lit(load).alias("load"))
    seasons = _seasons(latest)
    if not seasons and new.isEmpty():
        return
    players = new if players is None else players.unionByName(new)

    chosen = ingest.chosen_event(latest)
    entries = ingest.entries(chosen)
    fresh = {
        "requests": latest.select(*REQUEST, *order),
        "tournaments": ingest.flatten_tournaments(chosen, ["expected_name"]),
        "results": ingest.entry_results(entries, REQUEST),
        "rounds": ingest.clean_rounds(entries, REQUEST),
    }
    tables = {"players": new}
    for name, rows in fresh.items():
        if name in ("results", "rounds"):
            rows = ingest.attach_player_ids(rows, players.select("player_id", "player_name"))
        held = state.read(name, parts=seasons)
        if held is not None:
            rows = held.join(latest.select(*REQUEST), REQUEST, "left_anti").unionByName(rows)
        tables[name] = rows
    parts = {"players": ("load", [load]), **{name: ("season", seasons) for name in fresh}}
    state.make_current(state.write(tables, parts))


def backfill_strokeplay(spark: SparkSession, root: str, out: str | None = None, loads: int = 3) -> DataFrame:
    """Load all landed leaderboards in several loads by fetch time; returns every entry with its player's lasting id."""
    docs = read_documents(spark, table_path(root, "leaderboard_docs"), "leaderboard")
    checkpoint_dir(spark)
    state = _state(spark, out, "strokeplay-loads")
    fetched = F.col("fetched_at").cast("double")
    cuts = docs.select(fetched.alias("t")).approxQuantile("t", [i / loads for i in range(1, loads)], 0.01) if loads > 1 else []
    edges = [None, *sorted(set(cuts)), None]
    for low, high in zip(edges, edges[1:]):
        own = docs if low is None else docs.where(fetched > low)
        load_leaderboards(state, own if high is None else own.where(fetched <= high))
    results = state.read("results")
    if results is None:
        results = spark.createDataFrame([], schemas.RESULTS)
        players = spark.createDataFrame([], schemas.PLAYERS)
    else:
        players = state.read("players")
    return results.join(players.select("player_id", "player_name"), "player_id").select(
        "tournament_id", "player_id", "player_name", "finish_position", "total_strokes", "total_to_par")


# ---------------------------------------------------------------------------
# League: marts by season.

GAME_VALUES = [c for c in ingest.GAME_COLUMNS if c != "game_id"]
REPORTED = ["fetched_at", "doc_id", "position"]


def _newest_reports(reports: DataFrame) -> DataFrame:
    """Per game, the final report of the latest fetch (then larger doc_id, then earlier event)."""
    best = reports.groupBy("game_id").agg(F.max_by(F.struct(*GAME_VALUES, *REPORTED), F.struct(*REPORTED)).alias("_g"))
    return best.select("game_id", "_g.*")


def load_scoreboards(state: Releases, docs: DataFrame, teams: DataFrame) -> DataFrame:
    """Load scoreboard documents and rewrite games, game facts and standings of the seasons that change.

    Returns season, games_added, games_removed, games_changed and games for those seasons.
    Every load's reports are kept, so documents may also arrive late or again.
    """
    return load_final_games(state, ingest.final_game_candidates(docs), teams)


def load_final_games(state: Releases, finals: DataFrame, teams: DataFrame) -> DataFrame:
    """``load_scoreboards`` for final games that have been taken out of their documents."""
    load = len(state.history()) + 1
    new = _newest_reports(finals.withColumn("position", -F.col("_event_pos"))).checkpoint()
    kept = state.read("reports")
    before = new.limit(0) if kept is None else _newest_reports(
        kept.drop("load").join(new.select("game_id"), "game_id", "left_semi"))
    after = _newest_reports(before.unionByName(new))
    pairs = before.select("game_id", F.struct(*GAME_VALUES).alias("old")).join(
        after.select("game_id", F.struct(*GAME_VALUES).alias("new")), "game_id", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    sides = pairs.select("game_id", "old", "new", F.explode(F.array_distinct(F.array("old.season", "new.season"))).alias("season")).where(
        F.col("season").isNotNull()).checkpoint()
    seasons = _seasons(sides)
    tables = {"reports": new.withColumn("load", F.lit(load))}
    parts = {"reports": ("load", [load])}
    if seasons:
        changed = sides.where(F.col("new.season") == F.col("season")).select("game_id", "new.*")
        held = state.read("games", parts=seasons)
        games = changed if held is None else held.join(sides.select("game_id"), "game_id", "left_anti").unionByName(changed)
        games = games.select(*ingest.GAME_COLUMNS).checkpoint()
        tables |= {"games": games, "fct_games": league.game_facts(games, teams),
                   "standings": league.standings(league.team_game_results(games), teams).drop("rate")}
        parts |= {name: ("season", seasons) for name in ("games", "fct_games", "standings")}
    if seasons or not new.isEmpty():
        state.make_current(state.write(tables, parts))
    was = F.coalesce(F.col("old.season") == F.col("season"), F.lit(False))
    now = F.coalesce(F.col("new.season") == F.col("season"), F.lit(False))
    counts = sides.groupBy("season").agg(
        F.count_if(now & ~was).alias("games_added"), F.count_if(was & ~now).alias("games_removed"),
        F.count_if(was & now).alias("games_changed"))
    totals = (games if seasons else new.select(*ingest.GAME_COLUMNS).limit(0)).groupBy("season").agg(F.count(F.lit(1)).alias("games"))
    return counts.join(totals, "season", "left").fillna(0, "games")


def load_late_results(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load all landed scoreboards year by year of fetching; returns what each load changed in which season.

    Final games are taken out of all documents at once: the documents aren't stored by year,
    so every load would read them all.
    """
    docs = read_documents(spark, table_path(root, "scoreboard_docs"), "scoreboard")
    standings = read_documents(spark, table_path(root, "standings_docs"), "standings")
    checkpoint_dir(spark)
    teams = history.merge_teams(None, history.team_updates(ingest.team_entries(standings))).select(*ingest.TEAM_COLUMNS).checkpoint()
    state = _state(spark, out, "league-loads")
    finals, year = ingest.final_game_candidates(docs).checkpoint(), F.year("fetched_at")
    changes = [
        load_final_games(state, finals.where(year == y), teams).select(
            F.lit(y).alias("load_year"), "season", "games_added", "games_removed", "games_changed", "games")
        for (y,) in finals.select(year).distinct().orderBy(year).collect()]
    return reduce(DataFrame.unionByName, changes) if changes else spark.createDataFrame(
        [], "load_year int, season int, games_added long, games_removed long, games_changed long, games long")
