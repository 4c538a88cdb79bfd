"""Head-to-head league operators: team-game grain, standings and their analyses.

Every function takes and returns DataFrames. Aggregations run before joins to the
team dimension, so a join only sees one row per (season, team).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreline.functions.expressions import (
    percent,
    ratio,
    result_letter,
    round_half_away,
)
from scoreline.functions.ranking import sequence_within

TEAM_GAME_COLUMNS = [
    "game_id", "season", "week", "game_date", "team_id", "opponent_id",
    "points_for", "points_against", "point_differential", "result",
]


def game_sides(games: DataFrame) -> DataFrame:
    """Both sides of every game row in a single scan, with an ``is_home`` flag.

    ``inline`` over a two-element array unpivots without reading the games twice
    and without a shuffle.
    """
    def side(is_home: bool):
        own, other = ("home", "away") if is_home else ("away", "home")
        return F.struct(
            F.col(f"{own}_team_id").alias("team_id"),
            F.col(f"{other}_team_id").alias("opponent_id"),
            F.col(f"{own}_score").alias("points_for"),
            F.col(f"{other}_score").alias("points_against"),
            F.lit(is_home).alias("is_home"),
        )

    sides = games.select(
        "game_id", "season", "week", "game_date",
        F.inline(F.array(side(True), side(False))),
    )
    return sides.withColumns({
        "point_differential": F.col("points_for") - F.col("points_against"),
        "result": result_letter(F.col("points_for"), F.col("points_against")),
    })


def team_game_results(games: DataFrame) -> DataFrame:
    """Two rows per game row, one per side, with opponent, points and W/L/T."""
    return game_sides(games).select(*TEAM_GAME_COLUMNS)


def _record_aggs(prefix: str = "", games_name: str = "games_played"):
    return [
        F.count(F.lit(1)).alias(games_name),
        F.count_if(F.col("result") == "W").alias(f"{prefix}wins"),
        F.count_if(F.col("result") == "L").alias(f"{prefix}losses"),
        F.count_if(F.col("result") == "T").alias(f"{prefix}ties"),
    ]


def win_rate(wins: str = "wins", ties: str = "ties", games: str = "games_played"):
    """Unrounded (wins + ties / 2) / games as a double."""
    return ratio(F.col(wins) + F.col(ties) * F.lit(0.5), F.col(games))


def team_season_totals(team_games: DataFrame) -> DataFrame:
    """Per (season, team): record and point sums; sums skip NULL scores."""
    return team_games.groupBy("season", "team_id").agg(
        *_record_aggs(),
        F.sum("points_for").alias("points_for"),
        F.sum("points_against").alias("points_against"),
        F.sum("point_differential").alias("point_differential"),
    )


def standings_rows(team_games: DataFrame, teams: DataFrame) -> DataFrame:
    """Season totals joined to the team listing, with the unrounded ``rate``.

    The join is inner: unknown teams and teams without games vanish, and a team
    listed k times gives k rows.
    """
    totals = team_season_totals(team_games).withColumn("rate", win_rate())
    listing = teams.select("team_id", "display_name", "conference", "division")
    return totals.join(listing, "team_id", "inner")


def standings(team_games: DataFrame, teams: DataFrame) -> DataFrame:
    """Season standings ranked within (season, division) by rate, then differential.

    Several listings of one team follow each other by name, then conference.
    """
    rows = standings_rows(team_games, teams)
    rank_order = Window.partitionBy("season", "division").orderBy(
        F.col("rate").desc_nulls_last(),
        F.col("point_differential").desc_nulls_last(),
        F.col("team_id").asc(),
        F.col("display_name").asc_nulls_last(),
        F.col("conference").asc_nulls_last(),
    )
    return rows.select(
        "season", "team_id", "display_name", "conference", "division",
        "games_played", "wins", "losses", "ties",
        round_half_away(F.col("rate"), 3).alias("win_pct"),
        "points_for", "points_against", "point_differential",
        F.row_number().over(rank_order).cast("bigint").alias("division_rank"),
        "rate",
    )


def division_leaders(ranked: DataFrame) -> DataFrame:
    """The rank-one row of every (season, division)."""
    return ranked.where(F.col("division_rank") == 1).select(
        "season", "division", "team_id", "display_name", "win_pct", "point_differential"
    )


def team_dimension(teams: DataFrame) -> DataFrame:
    """The seven team attributes exactly as stored."""
    return teams.select(
        "team_id", "abbreviation", "display_name", "location", "nickname", "conference", "division"
    )


def game_facts(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Games with both team names, total points, absolute margin and an outcome label."""
    names = teams.select("team_id", "display_name")
    home = names.withColumnsRenamed({"team_id": "home_team_id", "display_name": "home_team"})
    away = names.withColumnsRenamed({"team_id": "away_team_id", "display_name": "away_team"})
    joined = games.join(home, "home_team_id", "inner").join(away, "away_team_id", "inner")
    return joined.select(
        "game_id", "season", "week", "game_date",
        "home_team_id", "home_team", "away_team_id", "away_team",
        "home_score", "away_score",
        (F.col("home_score") + F.col("away_score")).alias("total_points"),
        F.abs(F.col("home_score") - F.col("away_score")).alias("margin"),
        F.when(F.col("home_score") > F.col("away_score"), F.lit("home_win"))
        .when(F.col("home_score") < F.col("away_score"), F.lit("away_win"))
        .otherwise(F.lit("tie")).alias("outcome"),
    )


def points_ratio(team_games: DataFrame) -> DataFrame:
    """Per (season, team): points scored over points allowed, NULL for a zero or NULL denominator."""
    sums = team_games.groupBy("season", "team_id").agg(
        F.sum("points_for").alias("points_for"),
        F.sum("points_against").alias("points_against"),
    )
    return sums.withColumn("ratio", ratio(F.col("points_for"), F.col("points_against")))


def home_win_percent(games: DataFrame) -> DataFrame:
    """Per season: share of game rows won by the home side, times 100, unrounded."""
    per_season = games.groupBy("season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("home_score") > F.col("away_score")).alias("home_wins"),
    )
    return per_season.withColumn("home_win_pct", percent(F.col("home_wins"), F.col("games")))


def standings_by_week(team_games: DataFrame) -> DataFrame:
    """Cumulative record, rate and points after every week in which a team played."""
    weekly = (
        team_games.where(F.col("week").isNotNull())
        .groupBy("season", "team_id", "week")
        .agg(
            *_record_aggs(games_name="games"),
            F.sum("points_for").alias("points_for"),
            F.sum("points_against").alias("points_against"),
        )
    )
    to_date = (
        Window.partitionBy("season", "team_id")
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative = weekly.select(
        "season", "team_id", "week",
        *[F.sum(c).over(to_date).alias(c) for c in
          ("games", "wins", "losses", "ties", "points_for", "points_against")],
    )
    return cumulative.withColumn("win_pct", win_rate(games="games"))


def division_title_races(team_games: DataFrame, teams: DataFrame) -> DataFrame:
    """Per season and division, the eventual leader and the week since which it was first for good.

    After every week each team stands on its games so far, so its totals are carried
    over weeks without a game. Games without a week count as played before the first.
    """
    before_all = -(1 << 31)
    weekly = team_games.groupBy(
        "season", "team_id", F.coalesce("week", F.lit(before_all)).alias("week")
    ).agg(*_record_aggs(games_name="games"), F.sum("point_differential").alias("differential"))
    by_week = Window.partitionBy("season", "team_id").orderBy("week")
    to_date = by_week.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = weekly.select(
        "season", "team_id", F.col("week").alias("_from"), F.lead("week").over(by_week).alias("_until"),
        *[F.sum(c).over(to_date).alias(c) for c in ("games", "wins", "ties", "differential")])
    weeks = weekly.groupBy(F.col("season").alias("_season")).agg(F.collect_set("week").alias("_weeks"))
    standing = totals.join(weeks, F.col("season").eqNullSafe(F.col("_season"))).withColumn("week", F.explode(F.filter(
        "_weeks", lambda w: (w >= F.col("_from")) & (F.col("_until").isNull() | (w < F.col("_until"))))))
    leaders = standing.join(teams.select("team_id", "division").distinct(), "team_id").groupBy(
        "season", "division", "week"
    ).agg(F.min(F.struct(
        (-win_rate(games="games")).alias("rate"), F.col("differential").isNull().alias("unknown"),
        (-F.col("differential")).alias("differential"), "team_id")).alias("_first"))
    season = Window.partitionBy("season", "division")
    held = leaders.select(
        "season", "division", "week", F.col("_first.team_id").alias("_leader"),
        F.max_by("_first.team_id", "week").over(season).alias("team_id"))
    last_lost = F.max(F.when(F.col("_leader") != F.col("team_id"), F.col("week"))).over(season)
    return held.withColumn("_lost", last_lost).where(F.col("_lost").isNull() | (F.col("week") > F.col("_lost"))).groupBy(
        "season", "division", "team_id"
    ).agg(F.min(F.when(F.col("week") > before_all, F.col("week"))).cast("int").alias("since_week"))


def head_to_head_records(team_games: DataFrame) -> DataFrame:
    """Per season and ordered pair of teams, one side's record and points against the other."""
    return team_games.groupBy("season", "team_id", "opponent_id").agg(
        *_record_aggs(games_name="games"),
        F.sum("points_for").alias("points_for"),
        F.sum("points_against").alias("points_against"),
    )


def longest_win_streaks(games: DataFrame) -> DataFrame:
    """Per (season, team), the longest run of consecutive wins over distinct game rows.

    Runs are found as gaps-and-islands: within a team's season, the difference
    between a row's position among all games and among its wins is constant
    along a run of wins. Both positions come from sliced numbering within
    (season, team), and runs are grouped counts, so no team's games meet in one
    task however many rows it holds.
    """
    sides = game_sides(games.distinct())
    # Rows that share a game id go by their home and away scores, whichever side the team was on.
    home, away = (F.when(F.col("is_home"), F.col(own)).otherwise(F.col(other)) for own, other in (
        ("points_for", "points_against"), ("points_against", "points_for")))
    home_team, away_team = (F.when(F.col("is_home"), F.col(own)).otherwise(F.col(other)) for own, other in (
        ("team_id", "opponent_id"), ("opponent_id", "team_id")))
    order = [c.asc_nulls_last() for c in (F.col("game_date"), F.col("week"), F.col("game_id"), home, away, home_team, away_team)]
    order.append(F.col("is_home").desc())
    ranked = sequence_within(sides, ["season", "team_id"], order, "_pos")
    wins = sequence_within(
        ranked.where(F.col("result") == "W"), ["season", "team_id"], [F.col("_pos")], "_win_pos"
    ).withColumn("_island", F.col("_pos") - F.col("_win_pos"))
    runs = wins.groupBy("season", "team_id", "_island").agg(
        F.count(F.lit(1)).alias("length"),
        F.min("_pos").alias("start_pos"),
        F.min_by("game_date", "_pos").alias("streak_start"),
        F.max_by("game_date", "_pos").alias("streak_end"),
    )
    best = runs.groupBy("season", "team_id").agg(
        F.max_by(
            F.struct("streak_start", "streak_end", "length"),
            F.struct(F.col("length"), -F.col("start_pos")),
        ).alias("best")
    )
    teams = sides.select("season", "team_id").distinct()
    return teams.join(best, ["season", "team_id"], "left").select(
        "season", "team_id",
        F.coalesce(F.col("best.length"), F.lit(0)).cast("bigint").alias("longest_streak"),
        F.col("best.streak_start").alias("streak_start"),
        F.col("best.streak_end").alias("streak_end"),
    )


def weekly_scoring_summary(games: DataFrame) -> DataFrame:
    """Per (season, week): games, points, average points, ties and home wins."""
    both = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    summary = games.groupBy("season", "week").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(F.when(both, F.col("home_score").cast("bigint") + F.col("away_score"))).alias("total_points"),
        F.count_if(both).alias("_scored"),
        F.count_if(F.col("home_score") == F.col("away_score")).alias("ties"),
        F.count_if(F.col("home_score") > F.col("away_score")).alias("home_wins"),
    )
    return summary.select(
        "season", "week", "games", "total_points",
        ratio(F.col("total_points"), F.col("_scored")).alias("avg_points"),
        "ties", "home_wins",
    )


def biggest_margins_top_k(games: DataFrame, k: int = 10) -> DataFrame:
    """Per season, the k distinct game rows with the largest winning margin.

    ``dense_rank`` over an order that ends with every column gives exact repeats
    the same rank and all other rows distinct ranks, so repeats collapse after the
    limit. Spark inserts a partial per-partition group limit before the shuffle,
    so only about k rows per season and partition move.
    """
    scored = games.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())
    scored = scored.withColumns({
        "margin": F.abs(F.col("home_score") - F.col("away_score")),
        "_total": F.col("home_score").cast("bigint") + F.col("away_score"),
    })
    order = Window.partitionBy("season").orderBy(
        F.col("margin").desc(), F.col("_total").desc(), F.col("game_id").asc(),
        "week", "game_date", "home_team_id", "away_team_id", "home_score", "away_score",
    )
    top = scored.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= k)
    return top.select(
        "season", F.col("rank").cast("int").alias("rank"), "game_id", "home_team_id", "away_team_id",
        "home_score", "away_score", "margin",
    ).distinct()


def standings_rollup(rows: DataFrame) -> DataFrame:
    """Totals by (season, conference, division) with subtotals and a grand total."""
    levels = {0: "division", 1: "conference", 3: "season", 7: "all"}
    level = F.lit(None).cast("string")
    gid = F.grouping_id("season", "conference", "division")
    rolled = rows.rollup("season", "conference", "division").agg(
        gid.alias("_gid"),
        F.sum("games_played").alias("games_played"),
        F.sum("wins").alias("wins"),
        F.sum("losses").alias("losses"),
        F.sum("ties").alias("ties"),
        F.sum("points_for").alias("points_for"),
    )
    for code, name in levels.items():
        level = F.when(F.col("_gid") == code, F.lit(name)).otherwise(level)
    return rolled.select(
        level.alias("level"), "season", "conference", "division",
        "games_played", "wins", "losses", "ties", "points_for",
    )


def strength_of_schedule(team_games: DataFrame) -> DataFrame:
    """Per (season, team): mean season rate of its opponents, one term per game row."""
    rates = team_season_totals(team_games).select(
        "season", F.col("team_id").alias("opponent_id"), win_rate().alias("_opp_rate")
    )
    faced = team_games.select("season", "team_id", "opponent_id").join(
        rates, ["season", "opponent_id"], "left"
    )
    return faced.groupBy("season", "team_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.avg("_opp_rate").alias("sos"),
    )


def home_away_splits(sides: DataFrame) -> DataFrame:
    """Per (season, team): separate home and away records and points."""
    aggs = []
    for prefix, flag in (("home", F.col("is_home")), ("away", ~F.col("is_home"))):
        aggs += [
            F.count_if(flag).alias(f"{prefix}_games"),
            F.count_if(flag & (F.col("result") == "W")).alias(f"{prefix}_wins"),
            F.count_if(flag & (F.col("result") == "L")).alias(f"{prefix}_losses"),
            F.count_if(flag & (F.col("result") == "T")).alias(f"{prefix}_ties"),
            F.sum(F.when(flag, F.col("points_for"))).alias(f"{prefix}_points_for"),
            F.sum(F.when(flag, F.col("points_against"))).alias(f"{prefix}_points_against"),
        ]
    return sides.groupBy("season", "team_id").agg(*aggs)


def close_game_records(team_games: DataFrame, threshold: int = 7) -> DataFrame:
    """Per (season, team): record in games decided by ``threshold`` points or fewer."""
    close = team_games.where(
        F.col("points_for").isNotNull() & F.col("points_against").isNotNull()
        & (F.abs(F.col("points_for") - F.col("points_against")) <= threshold)
    )
    return close.groupBy("season", "team_id").agg(*_record_aggs("close_", "close_games"))


def rank_tie_groups(ranked: DataFrame) -> DataFrame:
    """Standings groups ordered only by the team-id tie-break."""
    grouped = ranked.groupBy("season", "division", "rate", "point_differential").agg(
        F.count(F.lit(1)).alias("teams"),
        F.array_sort(F.collect_list("team_id")).alias("team_ids"),
    )
    return grouped.where(F.col("teams") >= 2).select(
        "season", "division", round_half_away(F.col("rate"), 3).alias("win_pct"),
        "point_differential", "teams", "team_ids",
    )


def rest_day_splits(rated: DataFrame) -> DataFrame:
    """Per season: games and home-win rate by which side had more rest since its previous game.

    ``rated`` is one row per game (see ``ratings.rated_games``). Rest is the days
    since the team's previous game of the same season, in (game_date, game_id)
    order; a team's first game has no rest figure, which puts the game in
    ``unknown``. Sides are unpivoted with ``inline``, numbered within (season,
    team) by sliced numbering, matched to the previous game by an equi-join on
    position, and folded back per game.
    """
    sides = rated.select(
        "game_id", "season", "game_date", (F.col("home_score") > F.col("away_score")).alias("home_win"),
        F.inline(F.array(
            F.struct(F.col("home_team_id").alias("team_id"), F.lit(True).alias("is_home")),
            F.struct(F.col("away_team_id").alias("team_id"), F.lit(False).alias("is_home")),
        )),
    )
    numbered = sequence_within(
        sides, ["season", "team_id"], [F.col("game_date"), F.col("game_id")], "_pos"
    )
    previous = numbered.select(
        "season", "team_id", (F.col("_pos") + 1).alias("_pos"), F.col("game_date").alias("_previous_date")
    )
    rested = numbered.join(previous, ["season", "team_id", "_pos"], "left").withColumn(
        "rest_days", F.datediff("game_date", "_previous_date")
    )
    per_game = rested.groupBy("season", "game_id").agg(
        F.max("home_win").alias("home_win"),
        F.max(F.when(F.col("is_home"), F.col("rest_days"))).alias("home_rest"),
        F.max(F.when(~F.col("is_home"), F.col("rest_days"))).alias("away_rest"),
    )
    edge = (
        F.when(F.col("home_rest").isNull() | F.col("away_rest").isNull(), "unknown")
        .when(F.col("home_rest") > F.col("away_rest"), "home_more_rest")
        .when(F.col("home_rest") < F.col("away_rest"), "away_more_rest")
        .otherwise("same_rest")
    )
    return per_game.groupBy("season", edge.alias("rest_edge")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if("home_win").alias("home_wins"),
        F.avg(F.col("home_win").cast("double")).alias("home_win_rate"),
    )
