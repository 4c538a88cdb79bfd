"""Warehouse builds: stage, model, check, and publish only what passed.

A build writes its marts as the next release of its target, runs the checks over the
written tables (so checks never recompute the models) and stores their report. Only when
every check passed does the release become current; until then, and after a failed
build, readers see the release before it. See ``scoreline.sources.releases``.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline import schemas
from scoreline.operators import history, league, quality, staging, strokeplay
from scoreline.operators.compare import table_differences
from scoreline.plans import ingest as ingest_jobs
from scoreline.plans import quality as checks
from scoreline.session import checkpoint_dir
from scoreline.sources import files
from scoreline.sources.releases import Releases
from scoreline.sources.tables import read_documents, read_table

log = logging.getLogger(__name__)

LEAGUE_TABLES = ("league_teams", "league_games")
STROKEPLAY_TABLES = ("golf_tournaments", "golf_players", "golf_results", "golf_round_scores")


class CheckFailure(RuntimeError):
    """A build's checks failed, so nothing was published."""


@dataclass(frozen=True)
class Settings:
    """What the checks of a league accept; other leagues need only other settings."""

    conferences: Sequence[str] = checks.CONFERENCES
    last_week: int = checks.LAST_WEEK


@dataclass
class BuildResult:
    """The marts and check report of a build as written, and whether readers see them now."""

    release: int
    marts: dict[str, DataFrame]
    report: DataFrame
    published: bool


def _out(spark: SparkSession, out: str | None) -> str:
    return (out or f"{checkpoint_dir(spark).rstrip('/')}/warehouse").rstrip("/")


def target_releases(spark: SparkSession, out: str, target: str) -> Releases:
    """The published tables of a target. Targets never share files."""
    return Releases(spark, f"{out.rstrip('/')}/{target}/releases")


@dataclass
class Domain:
    """One domain's marts and the checks to run on them once they are written."""

    name: str
    marts: dict[str, DataFrame]
    views: dict[str, DataFrame]

    def report(self, marts: Mapping[str, DataFrame], settings: Settings) -> DataFrame:
        v = self.views
        if self.name == "league":
            teams, games, sides = v["stg_teams"], v["stg_games"], v["int_team_game_results"]
            suite = checks.league_model_checks(
                teams, games, sides, marts["dim_teams"], marts["fct_games"], marts["standings"],
                settings.conferences, settings.last_week)
            extra = quality.violations_row("team_game_results", "points_reconcile", checks.points_reconcile(sides, games))
        else:
            suite = checks.strokeplay_model_checks(
                v["stg_tournaments"], v["stg_players"], v["stg_results"], v["stg_rounds"], v["int_player_tournament_scoring"],
                marts["dim_players"], marts["dim_tournaments"], marts["fct_rounds"], marts["scoring_summary"])
            extra = quality.violations_row("stg_rounds", "tournaments_have_four_rounds", checks.four_rounds(v["stg_rounds"]))
        return checks.run_suite(suite).unionByName(extra).withColumn("domain", F.lit(self.name))


def league_domain(raw_teams: DataFrame, raw_games: DataFrame) -> Domain:
    teams, games = staging.stage_teams(raw_teams), staging.stage_games(raw_games)
    sides = league.team_game_results(games)
    return Domain("league", {
        "dim_teams": league.team_dimension(teams),
        "fct_games": league.game_facts(games, teams),
        "standings": league.standings(sides, teams).drop("rate"),
    }, {"stg_teams": teams, "stg_games": games, "int_team_game_results": sides})


def strokeplay_domain(raw: Mapping[str, DataFrame]) -> Domain:
    tournaments, players = staging.stage_tournaments(raw["golf_tournaments"]), staging.stage_players(raw["golf_players"])
    results, rounds = staging.stage_results(raw["golf_results"]), staging.stage_rounds(raw["golf_round_scores"])
    scoring = strokeplay.player_tournament_scoring(rounds.drop("round_par"), results)
    return Domain("strokeplay", {
        "dim_players": strokeplay.player_dimension(players),
        "dim_tournaments": strokeplay.tournament_dimension(tournaments),
        "fct_rounds": strokeplay.round_facts(rounds.drop("round_par"), players, tournaments),
        "scoring_summary": strokeplay.scoring_summary(scoring, players),
    }, {"stg_tournaments": tournaments, "stg_players": players, "stg_results": results, "stg_rounds": rounds,
        "int_player_tournament_scoring": scoring})


def build(spark: SparkSession, domains: Sequence[Domain], out: str, target: str, settings: Settings = Settings()) -> BuildResult:
    """Write, check and, if every check of all ``domains`` passes, publish their marts together.

    The staged models become session views. The report is stored before anything is
    published, and stays readable if nothing is.
    """
    releases = target_releases(spark, out, target)
    for domain in domains:
        for name, rows in domain.views.items():
            rows.createOrReplaceTempView(name)
    release = releases.write({name: rows for d in domains for name, rows in d.marts.items()})
    marts = {name: releases.read(name, release) for d in domains for name in d.marts}
    path = f"{out}/{target}/reports/{uuid.uuid4().hex}"
    reduce(DataFrame.unionByName, [d.report(marts, settings) for d in domains]).write.parquet(path)
    report = spark.read.parquet(path)
    passed = report.where(~F.col("passed")).limit(1).count() == 0
    if passed:
        releases.make_current(release)
    else:
        log.warning("checks failed; the tables of target %s stay as they were, see %s", target, path)
    return BuildResult(release, marts, report, passed)


def build_league(spark: SparkSession, raw_teams: DataFrame, raw_games: DataFrame, out: str, target: str,
                 settings: Settings = Settings()) -> BuildResult:
    """Stage, model, check and (if clean) publish the league warehouse."""
    return build(spark, [league_domain(raw_teams, raw_games)], out, target, settings)


def build_strokeplay(spark: SparkSession, raw: Mapping[str, DataFrame], out: str, target: str) -> BuildResult:
    """Stage, model, check and (if clean) publish the stroke-play warehouse."""
    return build(spark, [strokeplay_domain(raw)], out, target)


def _raw(spark: SparkSession, root: str, names: Sequence[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in names}


def build_league_marts(spark: SparkSession, root: str, out: str | None = None, target: str = "dev") -> DataFrame:
    """Build the league warehouse from the raw tables; returns the standings built."""
    return build_league(spark, *_raw(spark, root, LEAGUE_TABLES).values(), _out(spark, out), target).marts["standings"]


def build_strokeplay_marts(spark: SparkSession, root: str, out: str | None = None, target: str = "dev") -> DataFrame:
    """Build the stroke-play warehouse from the raw tables; returns the scoring summary built."""
    return build_strokeplay(spark, _raw(spark, root, STROKEPLAY_TABLES), _out(spark, out), target).marts["scoring_summary"]


def publish(spark: SparkSession, domains: Sequence[Domain], out: str, target: str) -> Releases:
    """Publish the marts of ``domains`` as one release without running checks, and register their views."""
    releases = target_releases(spark, out, target)
    for domain in domains:
        for name, rows in domain.views.items():
            rows.createOrReplaceTempView(name)
    releases.make_current(releases.write({name: rows for d in domains for name, rows in d.marts.items()}, keep_others=False))
    return releases


def publish_marts(spark: SparkSession, root: str, out: str | None = None, target: str = "dev") -> DataFrame:
    """Publish the team dimension, game facts and standings of ``target``; return their row counts."""
    domain = league_domain(*_raw(spark, root, LEAGUE_TABLES).values())
    counts = publish(spark, [domain], _out(spark, out) + "/published", target).counts()
    return counts.select(F.lit(target).alias("target"), "table_name", "row_count")


def publish_in_turn(spark: SparkSession, states: Iterable[Mapping[str, DataFrame]], out: str, target: str = "dev",
                    keep: int = 2) -> DataFrame:
    """Publish both domains once for each state of the raw tables, keeping the latest ``keep`` releases to go back to.

    Returns release, table_name, row_count and is_current for each table of the kept releases.
    """
    releases = target_releases(spark, out, target)
    for raw in states:
        domains = [league_domain(raw["league_teams"], raw["league_games"]), strokeplay_domain(raw)]
        releases.make_current(releases.write({name: rows for d in domains for name, rows in d.marts.items()}, keep_others=False))
        releases.remove_old(keep)
    current = releases.current()
    return reduce(DataFrame.unionByName, [
        releases.counts(release).select(
            F.lit(release).alias("release"), "table_name", "row_count", F.lit(release == current).alias("is_current"))
        for release in releases.kept()])


#: Columns that name a record of each mart: its season, if it has one, and its id.
RECORDS = {"dim_teams": (None, "team_id"), "fct_games": ("season", "game_id"), "standings": ("season", "team_id")}


def compare_targets(spark: SparkSession, out: str, one: str, two: str) -> DataFrame:
    """Every record of a league mart that differs between two targets, and how many rows of it have no partner.

    The differing rows are also written in full, by table, to a new folder under
    ``out/differences``. The targets themselves are only read.
    """
    folder = f"{out}/differences/{one}-{two}-{uuid.uuid4().hex}"
    found = []
    for name, (season, record) in RECORDS.items():
        left, right = (target_releases(spark, out, target).read(name) for target in (one, two))
        table_differences(left, right, (one, two)).write.parquet(f"{folder}/{name}")
        rows = spark.read.parquet(f"{folder}/{name}")
        found.append(rows.groupBy(
            F.lit(name).alias("table_name"), "target", (F.col(season) if season else F.lit(None).cast("int")).alias("season"),
            F.col(record).alias("record_id")).agg(F.sum("n").alias("n")))
    return reduce(DataFrame.unionByName, found)


def target_differences(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the league marts from all games as ``dev`` and from clean games as ``qa``, and compare the two."""
    out = f"{_out(spark, out)}/compared"
    teams, games = _raw(spark, root, LEAGUE_TABLES).values()
    tagged = history.quarantine_games(staging.stage_games(games), staging.stage_teams(teams))
    clean = tagged.where(F.col("reason").isNull()).drop("reason").distinct()
    publish(spark, [league_domain(teams, games)], out, "dev")
    publish(spark, [league_domain(teams, clean)], out, "qa")
    return compare_targets(spark, out, "dev", "qa")


def land_csv(spark: SparkSession, tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write raw tables as headed CSV under ``folder`` and return them as read back."""
    landed = {}
    for name, rows in tables.items():
        schema = schemas.RAW_TABLES[name]
        files.write_raw_csv(rows.select([F.col(f.name).cast(f.dataType) for f in schema.fields]), f"{folder}/{name}")
        landed[name] = files.read_raw_csv(spark, f"{folder}/{name}", schema)
    return landed


def _extracted_league(standings_docs: DataFrame, scoreboard_docs: DataFrame) -> dict[str, DataFrame]:
    return dict(zip(LEAGUE_TABLES, ingest_jobs.extract_league(standings_docs, scoreboard_docs)))


def league_from_json(spark: SparkSession, standings: str, scoreboards: str, out: str, target: str = "dev",
                     settings: Settings = Settings()) -> BuildResult:
    """The whole league run: landed JSON documents, raw CSV tables, checked and published marts."""
    raw = _extracted_league(
        read_documents(spark, standings, "standings", "json"), read_documents(spark, scoreboards, "scoreboard", "json"))
    landed = land_csv(spark, raw, f"{out}/{target}/raw/{uuid.uuid4().hex}")
    return build_league(spark, *landed.values(), out, target, settings)


def strokeplay_from_json(spark: SparkSession, leaderboards: str, out: str, target: str = "dev") -> BuildResult:
    """The whole stroke-play run: landed JSON leaderboards, raw CSV tables, checked and published marts."""
    raw = ingest_jobs.extract_strokeplay(read_documents(spark, leaderboards, "leaderboard", "json"))
    return build_strokeplay(spark, land_csv(spark, raw, f"{out}/{target}/raw/{uuid.uuid4().hex}"), out, target)


def refresh_warehouse(spark: SparkSession, root: str, out: str | None = None, target: str = "dev",
                      extract: bool = False, strict: bool = True, settings: Settings = Settings()) -> DataFrame:
    """Optionally extract raw tables from landed documents, then build, check and publish both domains together.

    Returns the check report with a ``published`` flag. If any check of either domain
    fails, nothing is published, and ``CheckFailure`` is raised after the report is
    written, unless ``strict`` is off.
    """
    base = _out(spark, out)
    if extract:
        raw = land_csv(spark, {
            **_extracted_league(read_table(spark, root, "standings_docs"), read_table(spark, root, "scoreboard_docs")),
            **ingest_jobs.extract_strokeplay(read_table(spark, root, "leaderboard_docs")),
        }, f"{base}/{target}/raw/{uuid.uuid4().hex}")
    else:
        raw = _raw(spark, root, LEAGUE_TABLES + STROKEPLAY_TABLES)
    domains = [league_domain(raw["league_teams"], raw["league_games"]), strokeplay_domain(raw)]
    result = build(spark, domains, base, target, settings)
    if strict and not result.published:
        raise CheckFailure(f"checks failed; nothing published for target {target!r}")
    return result.report.withColumn("published", F.lit(result.published)).select(
        "domain", "model", "check_name", "violations", "passed", "published")


def refresh_report(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the warehouse from landed documents and return the check report, whatever it says."""
    return refresh_warehouse(spark, root, extract=True, strict=False)


def write_raw_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the raw teams table as a CSV folder and return it as read back."""
    path = _out(spark, out) + "/csv/league_teams"
    files.write_raw_csv(read_table(spark, root, "league_teams"), path)
    return files.read_raw_csv(spark, path, schemas.TEAMS)


WRITE_RAW_CSV_SQL = """
SELECT team_id, nullif(abbreviation, '') AS abbreviation, nullif(display_name, '') AS display_name,
       nullif(location, '') AS location, nullif(nickname, '') AS nickname,
       nullif(conference, '') AS conference, nullif(division, '') AS division
FROM league_teams"""

PUBLISH_MARTS_SQL = """
SELECT 'dev' AS target, 'dim_teams' AS table_name, count(*) AS row_count FROM league_teams
UNION ALL
SELECT 'dev', 'fct_games', count(*) FROM league_games g
JOIN league_teams h ON h.team_id = g.home_team_id JOIN league_teams a ON a.team_id = g.away_team_id
UNION ALL
SELECT 'dev', 'standings', count(*) FROM (
    SELECT DISTINCT season, team_id FROM (
        SELECT season, home_team_id AS team_id FROM league_games
        UNION ALL SELECT season, away_team_id FROM league_games)
) s JOIN league_teams t USING (team_id)"""


TARGET_DIFFERENCES_SQL = """
WITH variants AS (SELECT game_id, count(*) AS n FROM (SELECT DISTINCT * FROM league_games) GROUP BY game_id),
known AS (SELECT DISTINCT team_id FROM league_teams WHERE team_id IS NOT NULL),
games AS (
    SELECT 'dev' AS target, * FROM league_games
    UNION ALL
    SELECT DISTINCT 'qa', g.* FROM league_games g JOIN variants v ON v.game_id IS NOT DISTINCT FROM g.game_id AND v.n = 1
    WHERE home_score >= 0 AND away_score >= 0 AND week BETWEEN 1 AND 18 AND home_team_id <> away_team_id
      AND home_team_id IN (FROM known) AND away_team_id IN (FROM known)
), facts AS (
    SELECT target, g.*, h.display_name AS home_team, a.display_name AS away_team
    FROM games g JOIN league_teams h ON h.team_id = home_team_id JOIN league_teams a ON a.team_id = away_team_id
), sides AS (
    SELECT target, season, home_team_id AS team_id, home_score AS pf, away_score AS pa FROM games
    UNION ALL SELECT target, season, away_team_id, away_score, home_score FROM games
), totals AS (
    SELECT target, season, team_id, count(*) AS games, count(*) FILTER (pf > pa) AS wins, count(*) FILTER (pf < pa) AS losses,
           sum(pf) AS points, sum(pa) AS allowed, sum(pf - pa) AS differential
    FROM sides GROUP BY ALL
), ranked AS (
    SELECT t.*, display_name, conference, division, row_number() OVER (
        PARTITION BY target, season, division
        ORDER BY (wins + (games - wins - losses) * 0.5::DOUBLE) / games DESC, differential DESC NULLS LAST, team_id, display_name, conference) AS rank
    FROM totals t JOIN league_teams USING (team_id)
), rows AS (
    SELECT 'fct_games' AS table_name, target, season, game_id AS record_id, CAST(row(season, f.game_id, week, game_date, home_team_id,
        away_team_id, home_score, away_score, home_team, away_team) AS VARCHAR) AS content FROM facts f
    UNION ALL
    SELECT 'standings', target, season, team_id, CAST(row(season, team_id, games, wins, losses, points, allowed, differential,
        display_name, conference, division, rank) AS VARCHAR) FROM ranked
), counted AS (
    SELECT table_name, season, record_id, content, count(*) FILTER (target = 'dev') - count(*) FILTER (target = 'qa') AS more
    FROM rows GROUP BY ALL
)
SELECT table_name, CASE WHEN more > 0 THEN 'dev' ELSE 'qa' END AS target, season, record_id, CAST(sum(abs(more)) AS BIGINT) AS n
FROM counted WHERE more <> 0 GROUP BY ALL"""
