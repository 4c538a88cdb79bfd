"""Document ingestion against reference SQL, plus hand-built documents for the edge rules."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Row

from conftest import assert_same_rows, data_root, duck
from scoreline import schemas
from scoreline.operators import ingest
from scoreline.plans import ingest as jobs

CASES = [
    ("read_documents", jobs.READ_DOCUMENTS_SQL),
    ("flatten_teams", jobs.FLATTEN_TEAMS_SQL),
    ("flatten_games", jobs.FLATTEN_GAMES_SQL),
    ("select_event", jobs.SELECT_EVENT_SQL),
    ("flatten_tournaments", jobs.FLATTEN_TOURNAMENTS_SQL),
    ("flatten_entries", jobs.FLATTEN_ENTRIES_SQL),
    ("clean_rounds", jobs.CLEAN_ROUNDS_SQL),
    ("entry_results", jobs.ENTRY_RESULTS_SQL),
    ("assign_player_ids", jobs.ASSIGN_PLAYER_IDS_SQL),
    ("attach_player_ids", jobs.ATTACH_PLAYER_IDS_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_ingest_job_matches_sql(spark, dataset, name, sql):
    root = data_root(dataset)
    assert_same_rows(getattr(jobs, name)(spark, root), duck(root), sql)


def _leaderboard(spark, events, expected="Open"):
    row = Row(doc_id=1, season=2024, expected_name=expected, fetched_at=dt.datetime(2024, 5, 1), events=events)
    return spark.createDataFrame([row], schemas.LEADERBOARD_DOCS)


def _event(eid, name, competitors):
    return Row(id=str(eid), name=name, date="2024-04-11T12:00Z", competitions=[Row(competitors=competitors)])


def _player(order, name, score, lines):
    return Row(order=order, score=score, athlete=None if name is None else Row(displayName=name),
               linescores=[Row(period=p, value=v, displayValue=d) for p, v, d in lines])


def test_event_choice_rules(spark):
    small = _event(1, "Open", [_player(1, "A", "E", [])])
    big = _event(2, "Side", [_player(i, f"P{i}", "E", []) for i in range(5)])
    upper = _event(3, "OPEN", [_player(i, f"Q{i}", "E", []) for i in range(9)])
    # Exact name beats a larger field.
    assert ingest.select_event(_leaderboard(spark, [big, small])).collect()[0].event_id == 1
    # A case-only mismatch does not match: the largest field wins.
    assert ingest.select_event(_leaderboard(spark, [big, upper])).collect()[0].event_id == 3
    # Equal fields: the first event wins.
    twin = _event(4, "Other", [_player(i, f"R{i}", "E", []) for i in range(5)])
    assert ingest.select_event(_leaderboard(spark, [big, twin], "X")).collect()[0].event_id == 2
    # No events: nothing chosen.
    assert ingest.select_event(_leaderboard(spark, [])).count() == 0


def test_round_cleaning_and_results(spark):
    players = [
        _player(1, "Zed", "-6", [("1", 70.0, "-2"), ("2", 68.0, "-4"), ("3", 72.0, "E"), ("4", 72.0, "e")]),
        _player(2, "ana", "+1", [("1", 71.0, "-1"), ("2", 74.0, "+2"), ("3", 70.0, "+8"), ("4", 0.0, "-")]),
        _player(3, "Åsa", "WD", []),
        _player(4, "", "E", [("1", 70.0, "E")]),
        _player(5, "Bo", " -3 ", [("1", 68.9, "-3"), ("2", 101.0, "+30"), ("3", 54.0, "-16"), ("4", 55.0, "-15")]),
    ]
    rows = ingest.entries(ingest.chosen_event(_leaderboard(spark, [_event(10, "Open", players)])))
    results = {r.player_name: r for r in ingest.entry_results(rows).collect()}
    assert set(results) == {"Zed", "ana", "Åsa", "Bo"}
    assert results["Zed"].total_strokes == 282 and results["Zed"].total_to_par == -6
    assert results["ana"].total_strokes == 145
    assert results["Åsa"].total_strokes is None and results["Åsa"].total_to_par is None
    assert results["Bo"].total_to_par == -3 and results["Bo"].total_strokes == 68 + 55
    kept = ingest.clean_rounds(rows).collect()
    assert len(kept) == 4 + 2 + 2
    ids = {r.player_name: r.player_id for r in ingest.assign_player_ids(rows).collect()}
    assert ids == {"Bo": 1, "Zed": 2, "ana": 3, "Åsa": 4}


def test_kept_round_without_period_fails(spark):
    bad = _player(1, "A", "E", [(None, 70.0, "-2")])
    rows = ingest.entries(ingest.chosen_event(_leaderboard(spark, [_event(1, "Open", [bad])])))
    with pytest.raises(PySparkException):
        ingest.clean_rounds(rows).collect()


def test_final_game_missing_side_fails(spark):
    comp = Row(status=Row(type=Row(name="STATUS_FINAL")),
               competitors=[Row(homeAway="home", score="3", team=Row(id="1"))])
    doc = Row(doc_id=1, league_id=1, season=2023, week=1, fetched_at=dt.datetime(2023, 9, 1),
              events=[Row(id="5", date="2023-09-10T00:20Z", competitions=[comp])])
    docs = spark.createDataFrame([doc], schemas.SCOREBOARD_DOCS)
    with pytest.raises(PySparkException):
        ingest.flatten_games(docs).collect()


def test_names_are_matched_without_broadcasting_entries(spark):
    """Entries look small by their compressed files, so leaving the choice to Spark would gather them all in one place."""
    entries = spark.createDataFrame([(1, "Ann"), (2, "Bo"), (3, "Ann")], "tournament_id long, player_name string")
    players = spark.createDataFrame([(7, "Ann"), (8, "Bo")], "player_id long, player_name string")
    found = ingest.attach_player_ids(entries, players)
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [(1, 7), (2, 8), (3, 7)]
