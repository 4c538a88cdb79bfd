"""Forecasts: each team's chance of winning its division, and each entrant's of winning a tournament.

For a division, the games left are played many times over with seeded draws. A game's draws follow from its
id, so both teams see the same results wherever they are worked out. What travels are the open games
and, per slice of a division's teams, the leaders of all draws; memory holds a few vectors, however
many games or teams there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreline.functions.partitions import spread_by
from scoreline.operators.least_squares import season_games
from scoreline.session import checkpoint_dir

DRAWS = 4000  # a chance is then right to 0.008, one standard deviation


def _better(one: tuple, two: tuple) -> tuple:
    """Draw by draw, the leader of two: by final rate, then differential so far, then smallest id."""
    (rate, own, team), (other_rate, other_own, other_team) = one, two
    behind = (other_rate > rate) | (other_rate == rate) & ((other_own > own) | (other_own == own) & (other_team < team))
    return tuple(np.where(behind, b, a) for a, b in zip(one, two))


LEADERS = "season int, division string, rate binary, differential binary, team_id binary"


def _packed(season: int, division: str | None, leader: tuple) -> pd.DataFrame:
    return pd.DataFrame([(season, division, *[part.tobytes() for part in leader])], columns=["season", "division", "rate", "differential", "team_id"])


def _leaders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The leaders of every draw among a slice's teams of each division, whose open games come sorted by division and team."""
    place = team = leader = None

    def with_team() -> tuple:
        number, half_wins, games, own = team
        final = ((half_wins + 2 * won) / (2 * games), np.full(DRAWS, own, np.int64), np.full(DRAWS, number, np.int64))
        return _better(leader, final) if leader else final

    for batch in batches:
        for season, division, number, half_wins, games, own, game, chance, home in zip(*[batch[c] for c in batch.columns]):
            here = (int(season), division if isinstance(division, str) else None)
            if team and (here != place or number != team[0]):
                leader = with_team()
                team = None
            if here != place:
                if leader:
                    yield _packed(*place, leader)
                place, leader = here, None
            if not team:
                team, won = (number, half_wins, games, own), np.zeros(DRAWS, np.int64)
            if chance == chance:  # else no game is left
                drawn = np.random.default_rng([int(season) & 0xFFFFFFFF, int(game) & (1 << 63) - 1]).random(DRAWS) < chance
                won += drawn if home else ~drawn
    if team:
        yield _packed(*place, with_team())


def _titles(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each team is first."""
    leader = None
    for part in parts:
        for rate, own, team in zip(part["rate"], part["differential"], part["team_id"]):
            found = (np.frombuffer(rate), np.frombuffer(own, np.int64), np.frombuffer(team, np.int64))
            leader = _better(leader, found) if leader else found
    teams, titles = np.unique(leader[2], return_counts=True)
    yield pd.DataFrame({"season": key[0], "division": key[1], "team_id": teams, "odds": titles / DRAWS})


def division_title_odds(games: DataFrame, teams: DataFrame, week: int = 9) -> DataFrame:
    """Per season, division and listed team: win rate through ``week`` (NULL without games) and chance of the title.

    Games after ``week`` count as unplayed. The home side wins one with chance
    h(1-a) / (h(1-a) + a(1-h)), where h and a are both sides' shares of wins so far, drawn towards one half.
    """
    def side(own: str, other: str) -> Column:
        return F.struct(F.col(f"{own}_team_id").alias("team_id"), F.col(f"{own}_score").alias("own"), F.col(f"{other}_score").alias("other"),
                        F.lit(own == "home").alias("is_home"))

    checkpoint_dir(games.sparkSession)
    used = season_games(games).withColumn("played", F.coalesce(F.col("week") <= week, F.lit(False)))
    sides = used.select("season", "game_id", "played", F.inline(F.array(side("home", "away"), side("away", "home"))))
    points = F.when(F.col("own") > F.col("other"), 2).when(F.col("own") == F.col("other"), 1).otherwise(0)
    records = sides.groupBy("season", "team_id").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("played").alias("so_far"),
        F.sum(F.when(F.col("played"), points).otherwise(0)).alias("half_wins"),
        F.sum(F.when(F.col("played"), (F.col("own") - F.col("other")).cast("bigint")).otherwise(0)).alias("differential")
    ).withColumn("strength", (F.col("half_wins") / 2 + 1) / (F.col("so_far") + 2)).checkpoint()
    strengths = [records.select("season", F.col("team_id").alias(f"{s}_team_id"), F.col("strength").alias(s)) for s in ("home", "away")]
    home, away = F.col("home") * (1 - F.col("away")), F.col("away") * (1 - F.col("home"))
    left = used.where(~F.col("played")).join(strengths[0], ["season", "home_team_id"]).join(strengths[1], ["season", "away_team_id"]).select(
        "season", "game_id", (home / (home + away)).alias("chance"), F.inline(F.array(*[
            F.struct(F.col(f"{s}_team_id").alias("team_id"), F.lit(s == "home").alias("is_home")) for s in ("home", "away")])))
    listed = teams.select("team_id", "division").distinct().join(records, "team_id")
    order = ["season", "division", "team_id"]
    open_games = listed.where(F.col("season").isNotNull()).join(left, ["season", "team_id"], "left").select(
        *order, "half_wins", "games", "differential", F.coalesce("game_id", F.lit(0)).alias("game_id"), "chance", F.coalesce("is_home", F.lit(False)).alias("is_home"))
    # Slices follow the order, so that a division is spread over tasks, but a slice has few divisions. Their
    # number is given, as Spark would otherwise merge them: the rows are small, but the draws take long.
    slices = int(games.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    titles = open_games.repartitionByRange(slices, *order).sortWithinPartitions(*order).mapInPandas(_leaders, LEADERS).groupBy("season", "division").applyInPandas(
        _titles, "season int, division string, team_id long, odds double").withColumnsRenamed({"season": "_season", "division": "_division", "team_id": "_team"})
    same = (F.col("season") == F.col("_season")) & (F.col("team_id") == F.col("_team")) & F.col("division").eqNullSafe(F.col("_division"))
    return listed.join(titles, same, "left").select(
        "season", "division", "team_id", F.when(F.col("so_far") > 0, F.col("half_wins") / (2 * F.col("so_far"))).alias("win_pct"),
        F.coalesce("odds", F.lit(0.0)).alias("title_odds"))


# ---------------------------------------------------------------------------
# Tournaments: who wins, from the rounds of earlier seasons.

EARLIER = (Window.unboundedPreceding, -1)


def _relative_rounds(tournaments: DataFrame, rounds: DataFrame) -> DataFrame:
    """Per player and season, the number, sum and squared sum of strokes beyond the field's mean in each round."""
    event = ["tournament_id", "round_number"]
    plausible = rounds.where(F.col("strokes").between(55, 100)).select(*event, "player_id", "strokes")
    scores = spread_by(plausible, *event, "player_id").groupBy(*event, "player_id").agg(F.min("strokes").alias("strokes"))
    beyond = F.col("strokes") - F.col("mean")
    return scores.join(scores.groupBy(*event).agg(F.avg("strokes").alias("mean")), event).join(tournaments, "tournament_id").groupBy(
        "player_id", "season").agg(F.count(F.lit(1)).alias("n"), F.sum(beyond).alias("total"), F.sum(beyond * beyond).alias("squares"))


def _spreads(seasons: DataFrame, played: DataFrame) -> DataFrame:
    """Per season, the variance of rounds (noise) and of players' levels (skill) over all seasons before it."""
    n, total = F.col("n"), F.col("total")
    by_season = played.groupBy("season").agg(
        F.sum(n).alias("rounds"), F.count(F.lit(1)).alias("players"), F.sum(F.col("squares") - total * total / n).alias("within"),
        (F.sum(total * total / n) - F.sum(total) * F.sum(total) / F.sum(n)).alias("between"),
        (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("weight"))
    before = Window.partitionBy(F.lit(0)).orderBy("season").rowsBetween(*EARLIER)  # one row per season
    sums = {c: F.sum(c).over(before) for c in ("rounds", "players", "within", "between", "weight")}
    known = seasons.join(by_season, "season", "left").select(
        "season", *[c.alias(name) for name, c in sums.items()], F.count("players").over(before).alias("seasons"))
    noise = F.when(F.col("rounds") > F.col("players"), F.greatest(F.col("within") / (F.col("rounds") - F.col("players")), F.lit(0.01)))
    skill = F.when(F.col("weight") > 0, (F.col("between") - (F.col("players") - F.col("seasons")) * F.col("noise")) / F.col("weight"))
    return known.withColumn("noise", F.coalesce(noise, F.lit(1.0))).select(
        "season", "noise", F.greatest(F.coalesce(skill, F.lit(0.0)), F.lit(1e-6)).alias("skill"))


def tournament_win_forecast(tournaments: DataFrame, results: DataFrame, rounds: DataFrame) -> DataFrame:
    """tournament_id, player_id and win_probability for every entrant of all tournaments but the first season's.

    Only rounds of earlier seasons count. A player's level is the mean distance from the
    field, drawn towards 0 as far as few rounds leave it open; a newcomer's is all open.
    The field's best four-round total lies about sqrt(2 ln entrants) deviations below the
    mean, and each entrant's chance is proportional to how likely such a total is for the entrant.
    """
    listed = tournaments.select("tournament_id", "season").distinct()
    seasons = listed.select("season").distinct()
    first = seasons.agg(F.min("season")).first()[0]
    played = _relative_rounds(listed, rounds)
    entrants = spread_by(results.select("tournament_id", "player_id"), "tournament_id", "player_id").distinct().join(listed.where(F.col("season") > F.lit(first)), "tournament_id")
    own = Window.partitionBy("player_id").orderBy("season").rowsBetween(*EARLIER)  # one row per season
    history = played.select("player_id", "season", "n", "total").unionByName(
        entrants.select("player_id", "season", F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("total"))
    ).groupBy("player_id", "season").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).select(
        "player_id", "season", *[F.coalesce(F.sum(c).over(own), F.lit(0)).alias(c) for c in ("n", "total")])
    sizes = entrants.groupBy("tournament_id").agg(F.count(F.lit(1)).alias("entrants"))
    weight = F.col("n") + F.col("noise") / F.col("skill")
    level, doubt = F.col("total") / weight, F.col("noise") / weight
    reach = F.sqrt(2 * F.log("entrants") / (4 * F.col("noise") + 16 * F.col("skill")))
    chances = entrants.join(history, ["player_id", "season"]).join(_spreads(seasons, played), "season").join(sizes, "tournament_id").select(
        "tournament_id", "player_id", F.exp(8 * reach * reach * doubt - 4 * reach * level).alias("chance")).checkpoint()
    return chances.join(chances.groupBy("tournament_id").agg(F.sum("chance").alias("_all")), "tournament_id").select(
        "tournament_id", "player_id", (F.col("chance") / F.col("_all")).alias("win_probability"))
