"""Stroke-play operators: player-tournament grain, scoring profiles and round analyses.

The largest input is the round scores table, and one mass-field event can hold a
large share of it. Aggregations therefore run map-side first (partial aggregates),
per-event orderings work on small per-event score histograms instead of sorting an
event's whole field in one task, and joins to dimensions are left to Spark's
size-checked broadcast and adaptive skew-join handling.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from scoreline.functions.expressions import ratio, round_half_away
from scoreline.functions.partitions import spread_by
from scoreline.functions.ranking import sequence_number, sequence_within


def player_tournament_scoring(rounds: DataFrame, results: DataFrame) -> DataFrame:
    """Per (tournament, player): rounds, strokes, to-par, mean strokes, finish and made_cut.

    Rounds are counted first, which reads no columns of a stored table, so that more of them
    make more tasks and not larger ones.
    """
    per_entry = spread_by(
        rounds.select("tournament_id", "player_id", "strokes", "score_to_par"), "tournament_id", "player_id",
        rows=rounds.count(),
    ).groupBy("tournament_id", "player_id").agg(
        F.count(F.lit(1)).alias("rounds_played"),
        F.sum("strokes").alias("total_strokes"),
        F.sum("score_to_par").alias("score_to_par"),
        F.avg("strokes").alias("avg_strokes_per_round"),
    )
    finish = results.select("tournament_id", "player_id", "finish_position")
    joined = per_entry.join(finish, ["tournament_id", "player_id"], "left")
    return joined.select(
        "tournament_id", "player_id", "rounds_played", "total_strokes", "score_to_par",
        "avg_strokes_per_round", "finish_position",
        (F.col("rounds_played") == 4).alias("made_cut"),
    )


def _profile_aggs():
    return [
        F.count_distinct("tournament_id").alias("tournaments_played"),
        F.sum("rounds_played").alias("rounds_played"),
        F.count_if(F.col("made_cut")).alias("cuts_made"),
        F.min("finish_position").alias("best_finish"),
        F.sum("total_strokes").alias("_strokes"),
        F.sum("score_to_par").alias("_to_par"),
    ]


def scoring_summary(scoring: DataFrame, players: DataFrame, min_rounds: int = 4) -> DataFrame:
    """Per-player profile over all tournaments, ranked 1..n by strokes per round.

    The rank is a global, gap-free numbering; it is computed with range-partitioned
    slices rather than a single-partition window.
    """
    per_player = scoring.groupBy("player_id").agg(*_profile_aggs())
    kept = (
        per_player.join(players.select("player_id", "player_name"), "player_id", "inner")
        .where(F.col("rounds_played") >= min_rounds)
        .withColumn("_rate", ratio(F.col("_strokes"), F.col("rounds_played")))
    )
    ranked = sequence_number(kept, [F.col("_rate").asc(), F.col("player_id").asc()], "scoring_rank")
    return ranked.select(
        "player_id", "player_name", "tournaments_played", "rounds_played", "cuts_made", "best_finish",
        round_half_away(F.col("_rate"), 2).alias("scoring_average"),
        round_half_away(ratio(F.col("_to_par"), F.col("rounds_played")), 2).alias("avg_score_to_par_per_round"),
        "scoring_rank",
    )


def player_dimension(players: DataFrame) -> DataFrame:
    return players.select("player_id", "player_name")


def tournament_dimension(tournaments: DataFrame) -> DataFrame:
    return tournaments.select("tournament_id", "tournament_name", "season", "end_date")


def round_facts(rounds: DataFrame, players: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Each round with player name, tournament name, season and implied par.

    Tournaments come first: there are few, so their names travel well compressed to the
    players, and rounds are stored next to the same player's others.
    """
    joined = (
        rounds.join(tournaments.select("tournament_id", "tournament_name", "season"), "tournament_id", "inner")
        .join(players.select("player_id", "player_name"), "player_id", "inner")
    )
    return joined.select(
        "tournament_id", "tournament_name", "season", "player_id", "player_name", "round_number",
        "strokes", (F.col("strokes") - F.col("score_to_par")).alias("round_par"), "score_to_par",
    )


def top_performers(ranked_standings: DataFrame, summary: DataFrame) -> DataFrame:
    """The best team by rounded win rate and the best player by rounded scoring average."""
    team = (
        ranked_standings.orderBy(
            F.col("win_pct").desc_nulls_last(), F.col("point_differential").desc_nulls_last(),
            F.col("team_id").asc(), F.col("division").asc_nulls_last(),
        )
        .limit(1)
        .select(
            F.lit("nfl").alias("sport"), F.col("display_name").alias("performer"),
            F.col("division").alias("affiliation"), F.col("win_pct").alias("headline_metric"),
            F.lit("win pct").alias("metric_name"),
        )
    )
    player = (
        summary.orderBy(F.col("scoring_average").asc_nulls_last(), F.col("player_id").asc())
        .limit(1)
        .select(
            F.lit("golf").alias("sport"), F.col("player_name").alias("performer"),
            F.col("best_finish").cast("string").alias("affiliation"),
            F.col("scoring_average").alias("headline_metric"),
            F.lit("scoring average").alias("metric_name"),
        )
    )
    return team.unionByName(player)


def player_season_scoring(scoring: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Per (player, season): tournaments, rounds, cuts, best finish and strokes per round."""
    seasons = tournaments.select("tournament_id", "season").distinct()
    with_season = scoring.join(seasons, "tournament_id", "inner")
    per = with_season.groupBy("player_id", "season").agg(*_profile_aggs())
    return per.select(
        "player_id", "season", "tournaments_played", "rounds_played", "cuts_made", "best_finish",
        ratio(F.col("_strokes"), F.col("rounds_played")).alias("scoring_average"),
    )


def tournament_cut_summary(rounds: DataFrame) -> DataFrame:
    """Per tournament: field size, four-round entries, scoring average, best and worst round.

    Rounds are counted per entry first, so an entry counts once however many result
    rows it has elsewhere.
    """
    entries = rounds.groupBy("tournament_id", "player_id").agg(
        F.count(F.lit(1)).alias("_rounds"), F.sum("strokes").alias("_strokes"),
        F.min("strokes").alias("_best"), F.max("strokes").alias("_worst"),
    )
    return entries.groupBy("tournament_id").agg(
        F.count("player_id").alias("entries"), F.count_if(F.col("_rounds") == 4).alias("made_cut"),
        F.sum("_rounds").alias("rounds"), F.sum("_strokes").alias("_strokes"),
        F.min("_best").alias("best_round"), F.max("_worst").alias("worst_round"),
    ).select(
        "tournament_id", "entries", "made_cut", "rounds",
        ratio(F.col("_strokes"), F.col("rounds")).alias("scoring_average"),
        "best_round", "worst_round",
    )


def plausible_rounds(rounds: DataFrame) -> DataFrame:
    """Distinct round rows with strokes 55-100, a to-par and an implied par of 68-74."""
    par = F.col("strokes") - F.col("score_to_par")
    return spread_by(rounds.where(
        F.col("strokes").between(55, 100) & F.col("score_to_par").isNotNull() & par.between(68, 74)
    ), "tournament_id", "player_id").distinct()


def best_rounds_top_k(rounds: DataFrame, tournaments: DataFrame, k: int = 10) -> DataFrame:
    """Per season, the k lowest plausible rounds relative to par.

    A row_number filter lets Spark insert a per-partition group limit ahead of the
    shuffle, so only about k rows per season and partition are exchanged.
    """
    seasons = tournaments.select("tournament_id", "season").distinct()
    rows = plausible_rounds(rounds).join(seasons, "tournament_id", "inner")
    order = Window.partitionBy("season").orderBy(
        "score_to_par", "strokes", "tournament_id", "player_id", "round_number"
    )
    top = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.select(
        "season", F.col("rank").cast("int").alias("rank"), "tournament_id", "player_id",
        "round_number", "strokes", "score_to_par",
    )


_FORM_BLOCK = 1000  # rounds of one player that are averaged together


def rolling_scoring_form(rounds: DataFrame, tournaments: DataFrame, window: int = 4) -> DataFrame:
    """Each player's mean strokes over the current and up to ``window - 1`` preceding rounds.

    Rounds are numbered within each player by sliced numbering, and averaged in blocks
    of consecutive numbers, so a player with a large share of all rounds is spread over
    many tasks. The last ``window - 1`` rounds of a block are also seen by the next one.
    """
    dated = tournaments.where(F.col("end_date").isNotNull()).select("tournament_id", "end_date").distinct()
    rows = spread_by(rounds, "tournament_id", "player_id").distinct().join(dated, "tournament_id", "inner")
    numbered = sequence_within(
        rows, ["player_id"], [F.col(c) for c in ("end_date", "tournament_id", "round_number", "strokes")], "_pos",
    )
    own = F.floor(F.col("_pos") / F.lit(_FORM_BLOCK))
    seen = numbered.withColumn(
        "_block", F.explode(F.sequence(own, F.floor((F.col("_pos") + F.lit(window - 1)) / F.lit(_FORM_BLOCK)))))
    recent = Window.partitionBy("player_id", "_block").orderBy("_pos").rowsBetween(1 - window, 0)
    return spread_by(seen, "player_id", "_block").select(
        "player_id", "tournament_id", "round_number", "end_date", "strokes",
        F.count(F.lit(1)).over(recent).cast("int").alias("n"), F.avg("strokes").over(recent).alias("form"),
        (F.col("_block") == own).alias("_own"),
    ).where("_own").drop("_own")


def player_course_history(scoring: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Per player and tournament name across seasons: appearances, rounds, scoring and best finish.

    ``scoring`` is the player-tournament grain. Tournaments are reduced to one row
    per id first (copies collapse), so the join cannot multiply entries; strokes
    per round are total over total, as in the scoring summary. Tournaments and seasons
    are counted as sets: a player meets few under one name, and counting them as
    distinct values would copy every entry for each of the two counts.
    """
    events = tournaments.select("tournament_id", "tournament_name", "season").distinct()
    joined = scoring.join(events, "tournament_id", "inner")
    return spread_by(joined, "player_id", "tournament_name").groupBy("player_id", "tournament_name").agg(
        F.size(F.collect_set("tournament_id")).cast("bigint").alias("appearances"),
        F.size(F.collect_set("season")).cast("bigint").alias("seasons"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
        F.sum("rounds_played").alias("rounds"),
        ratio(F.sum("total_strokes"), F.sum("rounds_played")).alias("strokes_per_round"),
        F.count_if(F.col("made_cut")).alias("cuts_made"),
        F.min("finish_position").alias("best_finish"),
    )


def round_difficulty(rounds: DataFrame) -> DataFrame:
    """Per tournament and round number over plausible rounds: scoring relative to par.

    ``difficulty_rank`` is 1 for the round with the highest mean to-par within its
    tournament, shared on ties. The window runs over the aggregated rows (one per
    round number), never over round rows.
    """
    per_round = plausible_rounds(rounds).groupBy("tournament_id", "round_number").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.avg("strokes").alias("avg_strokes"),
        F.avg("score_to_par").alias("avg_to_par"),
        F.avg((F.col("score_to_par") < 0).cast("double")).alias("under_par_share"),
    )
    hardest = Window.partitionBy("tournament_id").orderBy(F.col("avg_to_par").desc())
    return per_round.withColumn("difficulty_rank", F.rank().over(hardest).cast("int"))


def cut_line_by_tournament(rounds: DataFrame) -> DataFrame:
    """Per tournament: the 36-hole score that separated players who went on from those who stopped.

    The field is the players with exactly one plausible round 1 and one round 2;
    their opening total is the sum of those two rounds' strokes. A player
    advanced if they also have a plausible round numbered 3 or more. The cut line
    is the highest opening total among advanced players; ``best_missed`` the
    lowest among the rest.
    """
    per_player = plausible_rounds(rounds).groupBy("tournament_id", "player_id").agg(
        F.count_if(F.col("round_number") == 1).alias("_r1"),
        F.count_if(F.col("round_number") == 2).alias("_r2"),
        F.sum(F.when(F.col("round_number").isin(1, 2), F.col("strokes"))).alias("opening_total"),
        F.max((F.col("round_number") >= 3).cast("int")).alias("_on"),
    ).where((F.col("_r1") == 1) & (F.col("_r2") == 1))
    advanced = F.col("_on") == 1
    return per_player.groupBy("tournament_id").agg(
        F.count(F.lit(1)).alias("field"),
        F.count_if(advanced).alias("advanced"),
        F.count_if(~advanced).alias("missed"),
        F.max(F.when(advanced, F.col("opening_total"))).alias("cut_line"),
        F.min(F.when(~advanced, F.col("opening_total"))).alias("best_missed"),
    )


def player_form_streaks(rounds: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Per player: plausible rounds and the longest run of consecutive rounds under par.

    Rounds of dated tournaments are ordered by end_date, tournament_id,
    round_number, strokes and score_to_par. Runs are gaps-and-islands: along a run
    of under-par rounds, a round's position among all rounds minus its position
    among under-par rounds is constant. Both positions come from sliced numbering
    within the player, and runs are grouped counts, so no player's rounds meet in
    one task. The earliest run wins ties; run_start and run_end are the end dates
    of its first and last round, NULL when there is none.
    """
    dated = tournaments.where(F.col("end_date").isNotNull()).select("tournament_id", "end_date").distinct()
    rows = plausible_rounds(rounds).join(dated, "tournament_id", "inner")
    ranked = sequence_within(rows, ["player_id"], [F.col(c) for c in (
        "end_date", "tournament_id", "round_number", "strokes", "score_to_par")], "_pos")
    under = sequence_within(
        ranked.where(F.col("score_to_par") < 0), ["player_id"], [F.col("_pos")], "_under_pos"
    ).withColumn("_island", F.col("_pos") - F.col("_under_pos"))
    runs = under.groupBy("player_id", "_island").agg(
        F.count(F.lit(1)).alias("length"),
        F.min("_pos").alias("start_pos"),
        F.min_by("end_date", "_pos").alias("run_start"),
        F.max_by("end_date", "_pos").alias("run_end"),
    )
    best = runs.groupBy("player_id").agg(F.max_by(
        F.struct("run_start", "run_end", "length"), F.struct(F.col("length"), -F.col("start_pos"))
    ).alias("best"))
    counted = rows.groupBy("player_id").agg(F.count(F.lit(1)).alias("rounds"))
    return counted.join(best, "player_id", "left").select(
        "player_id", "rounds",
        F.coalesce(F.col("best.length"), F.lit(0)).cast("bigint").alias("longest_run"),
        F.col("best.run_start").alias("run_start"),
        F.col("best.run_end").alias("run_end"),
    )


def _name_key(names: pd.Series) -> pd.Series:
    """NFKC form, case-folded, inner white-space runs collapsed, ends trimmed."""
    return names.map(
        lambda s: None if s is None else " ".join(unicodedata.normalize("NFKC", s).casefold().split())
    )


name_key = F.pandas_udf(_name_key, StringType())


def namesake_players(players: DataFrame) -> DataFrame:
    """Name keys shared by two or more player ids, with the ids in ascending order.

    Unicode normalisation has no built-in Spark function, so the key is computed by
    an Arrow-batched pandas function; grouping and collecting stay in Spark.
    """
    keyed = players.select("player_id", name_key(F.col("player_name")).alias("name_key"))
    grouped = keyed.groupBy("name_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_list("player_id")).alias("player_ids"),
    )
    return grouped.where(F.col("n") >= 2)


def quarantine_bad_rounds(rounds: DataFrame, players: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Round rows breaking a staging rule, tagged with the first broken rule.

    Returns all rows with a ``reason`` column (NULL for a good row); callers split
    on it. A key repeated with different values is found by counting distinct rows
    per key, which is a two-level aggregation with map-side combining.
    """
    key = ["tournament_id", "player_id", "round_number"]
    variants = rounds.distinct().groupBy(*key).agg(F.count(F.lit(1)).alias("_variants"))
    known_players = players.select("player_id").distinct().withColumn("_known_player", F.lit(True))
    known_events = tournaments.select("tournament_id").distinct().withColumn("_known_event", F.lit(True))
    tagged = (
        rounds.join(variants, key, "left")
        .join(known_players, "player_id", "left")
        .join(known_events, "tournament_id", "left")
    )
    par = F.col("strokes") - F.col("score_to_par")
    reason = (
        F.when(F.col("_variants") > 1, F.lit("duplicate_key"))
        .when(~F.col("round_number").between(1, 4), F.lit("round_range"))
        .when(~F.col("strokes").between(55, 100), F.lit("strokes_range"))
        .when(F.col("score_to_par").isNull(), F.lit("null_to_par"))
        .when(~par.between(68, 74), F.lit("par_range"))
        .when(F.col("_known_player").isNull(), F.lit("unknown_player"))
        .when(F.col("_known_event").isNull(), F.lit("unknown_tournament"))
    )
    return tagged.select(
        "tournament_id", "player_id", "round_number", "strokes", "score_to_par", reason.alias("reason")
    )


def score_to_par_distribution(rounds: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Per (season, score to par): round count and its share of the season's rounds."""
    seasons = tournaments.select("tournament_id", "season").distinct()
    rows = rounds.where(F.col("score_to_par").isNotNull()).join(seasons, "tournament_id", "inner")
    hist = rows.groupBy("season", "score_to_par").agg(F.count(F.lit(1)).alias("rounds"))
    season_total = F.sum("rounds").over(Window.partitionBy("season"))
    return hist.withColumn("share", ratio(F.col("rounds"), season_total))


def field_strength(rounds: DataFrame) -> DataFrame:
    """Per tournament: entrants and the mean of their all-round scoring averages."""
    overall = rounds.groupBy("player_id").agg(F.avg("strokes").alias("_avg"))
    entrants = rounds.select("tournament_id", "player_id").distinct()
    return entrants.join(overall, "player_id", "inner").groupBy("tournament_id").agg(
        F.count(F.lit(1)).alias("entrants"), F.avg("_avg").alias("field_strength")
    )


def results_rounds_reconcile(results: DataFrame, rounds: DataFrame) -> DataFrame:
    """Entries whose reported totals disagree with their rounds, or that exist on one side only."""
    keys = ["tournament_id", "player_id"]
    sums = rounds.distinct().groupBy(*keys).agg(
        F.sum("strokes").alias("r_strokes"), F.sum("score_to_par").alias("r_to_par")
    ).withColumn("_has_rounds", F.lit(True))
    res = results.distinct().withColumn("_has_result", F.lit(True))
    both = res.join(sums, keys, "full_outer")
    issue = (
        F.when(F.col("_has_rounds").isNull(), F.lit("no_rounds"))
        .when(F.col("_has_result").isNull(), F.lit("no_result"))
        .when(~F.col("total_strokes").cast("bigint").eqNullSafe(F.col("r_strokes")), F.lit("strokes"))
        .when(~F.col("total_to_par").cast("bigint").eqNullSafe(F.col("r_to_par")), F.lit("to_par"))
    )
    return both.select(
        *keys, "total_strokes", "r_strokes", "total_to_par", "r_to_par", issue.alias("issue")
    ).where(F.col("issue").isNotNull())


def player_tournament_history(results: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Per player, the ordered list of tournaments entered with season, date and finish."""
    rows = results.distinct().join(
        tournaments.select("tournament_id", "season", "end_date").distinct(), "tournament_id", "inner"
    )
    item = F.struct(
        F.col("end_date").isNull().alias("_k1"), F.col("end_date").alias("_k2"),
        F.col("tournament_id").alias("_k3"), F.col("finish_position").isNull().alias("_k4"),
        F.col("finish_position").alias("_k5"),
        F.struct("tournament_id", "season", "end_date", "finish_position").alias("entry"),
    )
    per = rows.groupBy("player_id").agg(F.array_sort(F.collect_list(item)).alias("_items"))
    return per.select(
        "player_id",
        F.size("_items").cast("bigint").alias("entries"),
        F.transform("_items", lambda x: x["entry"]).alias("history"),
    )


def tied_leaderboard(rounds: DataFrame) -> DataFrame:
    """Finishing positions recomputed from rounds, with shared positions for equal scores.

    Position is 1 + entries strictly ahead. It is computed from a per-event
    histogram of (rounds, strokes) values, which has at most a few thousand rows
    per event however large the field, so a mass-field event is never sorted in a
    single task.
    """
    valid = rounds.where(F.col("strokes").between(55, 100) & F.col("round_number").between(1, 4)).distinct()
    entries = valid.groupBy("tournament_id", "player_id").agg(
        F.count_distinct("round_number").alias("rounds"), F.sum("strokes").alias("strokes")
    )
    hist = entries.groupBy("tournament_id", "rounds", "strokes").agg(F.count(F.lit(1)).alias("_same"))
    ahead = Window.partitionBy("tournament_id").orderBy(F.col("rounds").desc(), F.col("strokes").asc())
    positions = hist.withColumn(
        "position", (F.sum("_same").over(ahead.rowsBetween(Window.unboundedPreceding, -1))).cast("bigint")
    ).fillna(0, subset=["position"]).withColumn("position", F.col("position") + 1)
    joined = entries.join(positions, ["tournament_id", "rounds", "strokes"], "inner")
    text = F.when(F.col("_same") > 1, F.concat(F.lit("T"), F.col("position").cast("string"))).otherwise(
        F.col("position").cast("string")
    )
    return joined.select("tournament_id", "player_id", "rounds", "strokes", "position", text.alias("position_text"))
