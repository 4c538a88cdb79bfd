"""Steps that group by nearly unique keys keep the number of partitions that they are given."""

from __future__ import annotations

import datetime as dt

from scoreline.functions import partitions
from scoreline.operators import forecast, quality, strokeplay


def _rounds(spark):
    # Made-up rounds: 3 tournaments, 5 players, 4 rounds each.
    return spark.createDataFrame(
        [(t, p, r, 70 + (p + r) % 4, (p + r) % 4 - 2) for t in range(3) for p in range(5) for r in range(1, 5)],
        "tournament_id long, player_id long, round_number int, strokes int, score_to_par int")


def _assert_spread(df, capsys):
    df.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out


def test_season_profile_is_spread(spark, capsys):
    results = spark.createDataFrame([(0, 0, 1)], "tournament_id long, player_id long, finish_position int")
    tournaments = spark.createDataFrame([(0, 2020)], "tournament_id long, season int")
    scoring = strokeplay.player_tournament_scoring(_rounds(spark), results)
    _assert_spread(strokeplay.player_season_scoring(scoring, tournaments), capsys)


def test_more_rounds_make_more_partitions(spark, capsys, monkeypatch):
    monkeypatch.setattr(partitions, "PARTITION_ROWS", 4)
    results = spark.createDataFrame([(0, 0, 1)], "tournament_id long, player_id long, finish_position int")
    scoring = strokeplay.player_tournament_scoring(_rounds(spark), results)
    assert scoring.count() == 15
    scoring.explain()
    assert ", 15), REPARTITION_BY_NUM" in capsys.readouterr().out  # 60 rounds


def test_course_history_is_spread(spark, capsys):
    results = spark.createDataFrame([(0, 0, 1)], "tournament_id long, player_id long, finish_position int")
    tournaments = spark.createDataFrame([(0, "Open", 2020)], "tournament_id long, tournament_name string, season int")
    scoring = strokeplay.player_tournament_scoring(_rounds(spark), results)
    _assert_spread(strokeplay.player_course_history(scoring, tournaments), capsys)


def test_course_history_does_not_copy_entries(spark, capsys):
    results = spark.createDataFrame([(0, 0, 1)], "tournament_id long, player_id long, finish_position int")
    tournaments = spark.createDataFrame([(0, "Open", 2020), (1, "Open", 2021)], "tournament_id long, tournament_name string, season int")
    history = strokeplay.player_course_history(strokeplay.player_tournament_scoring(_rounds(spark), results), tournaments)
    history.explain()
    assert "Expand" not in capsys.readouterr().out
    assert {(r.player_id, r.appearances, r.seasons) for r in history.collect()} == {(p, 2, 2) for p in range(5)}


def test_cut_line_is_spread(spark, capsys):
    _assert_spread(strokeplay.cut_line_by_tournament(_rounds(spark)), capsys)


def test_rolling_form_of_a_long_career(spark, capsys):
    # Made up: one player with more rounds than are averaged together.
    strokes = [60 + i * i % 37 for i in range(2100)]
    rounds = spark.createDataFrame(
        [(i, 1, 1, s, 0) for i, s in enumerate(strokes)],
        "tournament_id long, player_id long, round_number int, strokes int, score_to_par int")
    tournaments = spark.createDataFrame([(i, dt.date(2020, 1, 1)) for i in range(2100)], "tournament_id long, end_date date")
    form = strokeplay.rolling_scoring_form(rounds, tournaments)
    _assert_spread(form, capsys)
    last = [strokes[max(0, i - 3):i + 1] for i in range(2100)]
    assert {r.tournament_id: (r.n, r.form) for r in form.collect()} == {i: (len(x), sum(x) / len(x)) for i, x in enumerate(last)}
    assert form.count() == 2100


def test_unique_checks_are_spread(spark, capsys):
    _assert_spread(quality.run_checks("rounds", _rounds(spark), [
        quality.unique("rounds_unique", "tournament_id", "player_id", "round_number")]), capsys)


def test_scores_of_a_forecast_are_spread(spark, capsys):
    tournaments = spark.createDataFrame([(0, 2020)], "tournament_id long, season int")
    _assert_spread(forecast._relative_rounds(tournaments, _rounds(spark)), capsys)


def test_player_names_join_rounds_last(spark, capsys):
    players = spark.createDataFrame([(p, f"Player {p}") for p in range(5)], "player_id long, player_name string")
    tournaments = spark.createDataFrame([(0, "Open", 2020)], "tournament_id long, tournament_name string, season int")
    facts = strokeplay.round_facts(_rounds(spark), players, tournaments)
    facts.explain()
    last = next(line for line in capsys.readouterr().out.splitlines() if "Join" in line)
    assert "player_id" in last and "tournament_id" not in last
    assert facts.count() == 20
