"""Title odds against full enumeration of the games left."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from scoreline import schemas
from scoreline.operators import forecast
from scoreline.plans import analytics


def test_odds_match_enumeration(spark):
    day = dt.date(2023, 9, 1)
    played = [(1, 1, 2, 20, 10), (2, 3, 4, 7, 7), (3, 1, 3, 3, 6), (4, 2, 4, 30, 0)]
    left = [(11, 1, 4), (12, 2, 3), (13, 3, 1), (14, 4, 2), (15, 2, 1), (16, 3, 5)]
    games = [(g, 2023, 1, day, h, a, x, y) for g, h, a, x, y in played] + [(g, 2023, 12, day, h, a, 1, 0) for g, h, a in left]
    teams = [(t, None, f"T{t}", None, None, None, None if t == 5 else "North") for t in (1, 2, 3, 4, 4, 5, 6)]
    found = {r["team_id"]: r for r in forecast.division_title_odds(
        spark.createDataFrame([*games, games[0]], schemas.GAMES), spark.createDataFrame(teams, schemas.TEAMS)).collect()}
    won, n, total, margin = defaultdict(float), defaultdict(int), defaultdict(int), defaultdict(int)
    for _, h, a, x, y in played:
        for team, own, other in ((h, x, y), (a, y, x)):
            won[team] += (own > other) + (own == other) / 2
            n[team] += 1
            margin[team] += own - other
    for _, h, a, *_ in [*played, *left]:
        total[h] += 1
        total[a] += 1
    odds = defaultdict(float)
    for home_wins in itertools.product((True, False), repeat=len(left)):
        chance, final = 1.0, dict(won)
        for (_, h, a), home in zip(left, home_wins):
            p, q = ((won[t] + 1) / (n[t] + 2) for t in (h, a))
            p = p * (1 - q) / (p * (1 - q) + q * (1 - p))
            chance *= p if home else 1 - p
            final[h if home else a] = final.get(h if home else a, 0) + 1
        odds[max(range(1, 5), key=lambda t: (final[t] / total[t], margin[t], -t))] += chance
    assert set(found) == {1, 2, 3, 4, 5} and found[5]["title_odds"] == 1 and found[5]["win_pct"] is None
    for team in range(1, 5):
        assert found[team]["title_odds"] == pytest.approx(odds[team], abs=0.03) and found[team]["win_pct"] == won[team] / n[team]


def test_odds_of_a_division_sum_to_one(spark):
    found = analytics.division_title_odds(spark, data_root("odd")).groupBy("season", "division").agg(F.sum("title_odds").alias("all"))
    assert found.where(F.abs(F.col("all") - 1) > 1e-9).count() == 0 and found.count() > 100


def test_tournament_chances(spark):
    names = ["tournament_id", "player_id", "round_number", "strokes"]
    tournaments = spark.createDataFrame([(1, 2020), (1, 2020), (2, 2021), (3, 2022)], "tournament_id long, season int")
    entries = [(t, p) for t in (1, 2, 3) for p in range(1, 7)] + [(3, 99)]
    scores = [(t, p, r, 68 + 2 * p + (p * r + t) % 3) for t, p in entries for r in (1, 2)]

    def chances(entries, scores):
        found = forecast.tournament_win_forecast(
            tournaments, spark.createDataFrame(entries, names[:2]), spark.createDataFrame(scores, names)).collect()
        return {(r["tournament_id"], r["player_id"]): r["win_probability"] for r in found}

    found = chances(entries, scores)
    assert set(found) == {e for e in entries if e[0] > 1} and min(found.values()) > 0
    for t in (2, 3):
        own = [found[t, p] for p in range(1, 7)]
        assert own == sorted(own, reverse=True) and sum(own) + found.get((t, 99), 0) == pytest.approx(1)
    # Repeated rows, and scores of the tournament itself or later ones, change nothing.
    assert chances(entries * 2, scores + scores[:5]) == pytest.approx(found)
    turned = chances(entries, [(t, p, r, s if t == 1 else 160 - s) for t, p, r, s in scores])
    assert {e: turned[e] for e in found if e[0] == 2} == pytest.approx({e: found[e] for e in found if e[0] == 2})
    assert turned[3, 1] != pytest.approx(found[3, 1])


def test_tournament_forecast_beats_even_odds(spark):
    root = data_root("odd")
    found = analytics.tournament_win_forecast(spark, root)
    winners = spark.read.parquet(f"{root}/golf_results.parquet").where("finish_position IS NOT NULL").groupBy("tournament_id").agg(
        F.min(F.struct("finish_position", "player_id")).alias("_w")).select("tournament_id", "_w.player_id")
    sizes = found.groupBy("tournament_id").agg(F.count(F.lit(1)).alias("n"))
    loss, even = found.join(winners, ["tournament_id", "player_id"]).join(sizes, "tournament_id").agg(
        F.avg(-F.log("win_probability")), F.avg(F.log("n"))).first()
    assert loss < 0.8 * even


def test_leaders_of_a_division_are_the_same_however_it_is_sliced(spark):
    """A division's teams are drawn in slices; one slice and many must give the same odds."""
    day = dt.date(2022, 9, 1)
    games = spark.createDataFrame([(i, 2022, 5 + i % 9, day, 1 + i % 5, 1 + (i + 1 + i % 3) % 5, i % 7, i % 4) for i in range(60)], schemas.GAMES)
    teams = spark.createDataFrame([(i, "t", "t", "t", "t", "c", None if i == 5 else "d") for i in range(1, 6)], schemas.TEAMS)
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for slices in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", slices)
            found.append(sorted((r["team_id"], r["title_odds"]) for r in forecast.division_title_odds(games, teams).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] and sum(odds for team, odds in found[0] if team < 5) == pytest.approx(1) and found[0][4] == (5, 1.0)
