"""Checks of games and rounds that grow load by load, without reading earlier rows again.

Each load leaves behind what later ones need: how often it held each key, and by how
much it changed the violations of every check. Checks of single rows only look at the new
load. For checks across rows, the stored counts of keys tell what the violations were
before and are now; those of rounds are only read for tournaments that get more rounds.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.functions.partitions import spread_by
from scoreline.operators import quality, staging
from scoreline.operators.quality import in_range, not_null, references
from scoreline.plans.quality import LAST_WEEK
from scoreline.session import checkpoint_dir
from scoreline.sources.releases import Releases
from scoreline.sources.tables import read_table

GAME_IDS, ROUND_KEYS, COMPLETE = "games_game_id_unique", "rounds_key_unique", "rounds_complete"
ROUND = ["tournament_id", "player_id", "round_number"]
ROUNDS = 4


def _counted(rows: DataFrame, columns: list[str]) -> DataFrame:
    """How many rows ``n`` hold each key."""
    return spread_by(rows.select(*columns), *columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))


def _repeats(known: DataFrame | None, new: DataFrame, columns: list[str]) -> DataFrame:
    """Per key, by how much its new rows change the number of rows with a repeated key."""
    def repeated(n: str) -> Column:
        return F.when(F.col(n) > 1, F.col(n)).otherwise(0)

    if known is None:
        return new.select(repeated("n").alias("violations"))
    both = new.select(*columns, "n", F.lit(0).cast("bigint").alias("before")).unionByName(
        known.select(*columns, "n", F.col("n").alias("before")))
    return spread_by(both, *columns).groupBy(*columns).agg(F.sum("n").alias("n"), F.sum("before").alias("before")).select(
        (repeated("n") - repeated("before")).alias("violations"))


def _incomplete(known: DataFrame | None, new: DataFrame) -> DataFrame:
    """Per tournament, whether its new rounds complete it (-1) or leave it incomplete for the first time (1)."""
    rows = new.withColumn("_old", F.lit(False))
    if known is not None:
        rows = rows.unionByName(known.select(*new.columns).withColumn("_old", F.lit(True)))
    before = F.flatten(F.collect_list(F.when(F.col("_old"), F.col("numbers"))))
    now = F.flatten(F.collect_list("numbers"))
    return rows.groupBy("tournament_id").agg(
        (F.size(F.array_distinct(now)) != ROUNDS).cast("bigint").alias("now"),
        ((F.count_if("_old") > 0) & (F.size(F.array_distinct(before)) != ROUNDS)).cast("bigint").alias("before"),
    ).select((F.col("now") - F.col("before")).alias("violations"))


def check_load(state: Releases, load: int, games: DataFrame, rounds: DataFrame, teams: DataFrame) -> None:
    """Add the rows of one load to the stored checks. A load that is already there changes nothing.

    ``games``, ``rounds`` and ``teams`` are staged tables; the first two hold only new rows.
    """
    if ("checks", str(load)) in state.manifest():
        return
    game_ids = _counted(games.where(F.col("game_id").isNotNull()), ["game_id"]).checkpoint()
    keys = _counted(rounds, ROUND).checkpoint()
    events = keys.groupBy("tournament_id").agg(F.collect_set("round_number").alias("numbers"))
    known_events, known_keys = state.read("events"), None
    if known_events is not None:  # a round can only repeat one of a tournament that had rounds before
        again = known_events.select("tournament_id").distinct().join(
            events.select(F.col("tournament_id").alias("_new")), F.col("tournament_id").eqNullSafe(F.col("_new")), "left_semi")
        if not again.isEmpty():
            again = again.withColumnRenamed("tournament_id", "_again")
            known_keys = state.read("round_keys").join(again, F.col("tournament_id").eqNullSafe(F.col("_again")), "left_semi")
    changes = reduce(DataFrame.unionByName, [rows.withColumn("check_name", F.lit(name)) for name, rows in (
        (GAME_IDS, _repeats(state.read("game_ids"), game_ids, ["game_id"])),
        (ROUND_KEYS, _repeats(known_keys, keys, ROUND)),
        (COMPLETE, _incomplete(known_events, events)))])
    none = state.spark.createDataFrame([(name, 0) for name in (GAME_IDS, ROUND_KEYS, COMPLETE)], "check_name string, violations long")
    single = quality.run_checks("games", games, [
        not_null("games_game_id_not_null", "game_id"),
        in_range("games_week_range", "week", 1, LAST_WEEK),
        references("games_home_team_exists", "home_team_id", teams, "team_id"),
        references("games_away_team_exists", "away_team_id", teams, "team_id"),
        in_range("games_home_score_min", "home_score", 0, None),
    ]).unionByName(quality.run_checks("rounds", rounds, [
        in_range("rounds_number_range", "round_number", 1, ROUNDS),
        in_range("rounds_strokes_range", "strokes", 55, 100),
        in_range("rounds_par_range", "round_par", 68, 74),
    ])).select("check_name", "violations")
    checks = single.unionByName(changes).unionByName(none).groupBy("check_name").agg(F.sum("violations").alias("violations"))
    tables = {"game_ids": game_ids, "round_keys": keys, "events": events, "checks": checks}
    state.make_current(state.write(
        {name: rows.withColumn("load", F.lit(load)) for name, rows in tables.items()}, {name: ("load", [load]) for name in tables}))


def checks_by_load(state: Releases) -> DataFrame:
    """load, check_name, violations and passed: every check over all rows up to each load."""
    so_far = F.sum("violations").over(Window.partitionBy("check_name").orderBy("load"))  # one row per load
    return state.read("checks").select("load", "check_name", so_far.alias("violations")).withColumn("passed", F.col("violations") == 0)


def quality_after_each_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Check games and rounds season by season, to find the load that broke a check.

    Rounds arrive with their tournament's season, or first of all if it isn't listed.
    """
    folder = (out or f"{checkpoint_dir(spark).rstrip('/')}/load-checks-{uuid.uuid4().hex}").rstrip("/")
    games = staging.stage_games(read_table(spark, root, "league_games"))
    teams = staging.stage_teams(read_table(spark, root, "league_teams"))
    tournaments = read_table(spark, root, "golf_tournaments").groupBy("tournament_id").agg(F.min("season").alias("season"))
    seasons = sorted(r[0] for r in games.select("season").union(tournaments.select("season")).distinct().collect())
    if not seasons:
        return spark.createDataFrame([], "season int, check_name string, violations long, passed boolean")
    rounds = staging.stage_rounds(read_table(spark, root, "golf_round_scores")).join(tournaments, "tournament_id", "left").fillna(seasons[0], "season")
    arrived = {}
    for name, rows in (("games", games), ("rounds", rounds)):  # each season in files of its own, so a load reads no other
        path = f"{folder}/arrived-{uuid.uuid4().hex}/{name}"
        rows.withColumn("load", F.col("season")).write.partitionBy("load").parquet(path)
        arrived[name] = spark.read.schema(f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema)}, load int").parquet(path)
    state = Releases(spark, f"{folder}/state")
    for season in seasons:
        own = {name: rows.where(F.col("load") == season).drop("load") for name, rows in arrived.items()}
        check_load(state, season, own["games"], own["rounds"], teams)
    return checks_by_load(state).withColumnRenamed("load", "season")


QUALITY_AFTER_EACH_LOAD_SQL = """
WITH t AS (SELECT tournament_id, min(season) AS season FROM golf_tournaments GROUP BY 1),
loads AS (SELECT season AS load FROM league_games UNION SELECT season FROM t),
g AS (SELECT load, league_games.* FROM loads JOIN league_games ON season <= load),
r AS (SELECT load, r.* FROM golf_round_scores r LEFT JOIN t USING (tournament_id)
      JOIN loads ON coalesce(t.season, (SELECT min(load) FROM loads)) <= load),
found AS (
    SELECT load, 'games_game_id_unique' AS check_name, n FROM
        (SELECT load, count(*) AS n FROM g WHERE game_id IS NOT NULL GROUP BY load, game_id HAVING count(*) > 1)
    UNION ALL SELECT load, 'games_game_id_not_null', 1 FROM g WHERE game_id IS NULL
    UNION ALL SELECT load, 'games_week_range', 1 FROM g WHERE week NOT BETWEEN 1 AND 18
    UNION ALL SELECT load, 'games_home_team_exists', 1 FROM g WHERE home_team_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM league_teams WHERE team_id = home_team_id)
    UNION ALL SELECT load, 'games_away_team_exists', 1 FROM g WHERE away_team_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM league_teams WHERE team_id = away_team_id)
    UNION ALL SELECT load, 'games_home_score_min', 1 FROM g WHERE home_score < 0
    UNION ALL SELECT load, 'rounds_key_unique', n FROM
        (SELECT load, count(*) AS n FROM r GROUP BY load, tournament_id, player_id, round_number HAVING count(*) > 1)
    UNION ALL SELECT load, 'rounds_number_range', 1 FROM r WHERE round_number NOT BETWEEN 1 AND 4
    UNION ALL SELECT load, 'rounds_strokes_range', 1 FROM r WHERE strokes NOT BETWEEN 55 AND 100
    UNION ALL SELECT load, 'rounds_par_range', 1 FROM r WHERE strokes - score_to_par NOT BETWEEN 68 AND 74
    UNION ALL SELECT load, 'rounds_complete', 1 FROM
        (SELECT load FROM r GROUP BY load, tournament_id HAVING count(DISTINCT round_number) <> 4)
),
names AS (SELECT unnest(['games_game_id_unique', 'games_game_id_not_null', 'games_week_range', 'games_home_team_exists',
    'games_away_team_exists', 'games_home_score_min', 'rounds_key_unique', 'rounds_number_range', 'rounds_strokes_range',
    'rounds_par_range', 'rounds_complete']) AS check_name)
SELECT load AS season, check_name, coalesce(sum(n), 0) AS violations, coalesce(sum(n), 0) = 0 AS passed
FROM loads CROSS JOIN names LEFT JOIN found USING (load, check_name) GROUP BY load, check_name"""
