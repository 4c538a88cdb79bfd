"""Releases, runs from landed JSON, target comparison and incremental loads."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same_rows, data_root, duck, spark_rows
from scoreline.operators import ingest
from scoreline.plans import incremental, warehouse


def _league_json(tmp_path, numbers: bool) -> tuple[str, str]:
    """One made-up league of two teams, with ids and scores as JSON text or numbers."""
    def value(x: int) -> str:
        return str(x) if numbers else f'"{x}"'

    def entry(i: int) -> str:
        return f'{{"team": {{"id": {value(i)}, "displayName": "Team, \\"{i}\\"\\n ", "name": "n{i}"}}}}'

    def side(team: int, where: str, score: int) -> str:
        return f'{{"homeAway": "{where}", "score": {value(score)}, "team": {{"id": {value(team)}}}}}'

    fetched = '"fetched_at": "2024-01-02T03:04:05.000006"'
    standings, scoreboards = tmp_path / f"standings-{numbers}.json", tmp_path / f"scoreboards-{numbers}.json"
    standings.write_text(
        f'{{"doc_id": 1, "league_id": 1, "season": 2023, {fetched}, "content": {{"standings": {{"groups": [{{"name": "East", "groups": '
        f'[{{"name": "North", "standings": {{"entries": [{entry(1)}, {entry(2)}]}}}}]}}]}}}}}}\n')
    scoreboards.write_text(
        f'{{"doc_id": 2, "league_id": 1, "season": 2023, "week": 20, {fetched}, "events": [{{"id": {value(7)}, "date": "2024-01-01T18:00Z", '
        f'"competitions": [{{"status": {{"type": {{"name": "STATUS_FINAL"}}}}, "competitors": [{side(2, "away", 3)}, {side(1, "home", 10)}]}}]}}]}}\n')
    return str(standings), str(scoreboards)


def test_json_runs_take_their_own_settings(spark, tmp_path):
    results = {}
    for numbers in (False, True):
        out = str(tmp_path / f"out-{numbers}")
        refused = warehouse.league_from_json(spark, *_league_json(tmp_path, numbers), out)
        failed = {r["check_name"] for r in refused.report.where("NOT passed").collect()}
        assert not refused.published and failed == {"stg_teams_conference_values", "stg_games_week_range"}
        assert warehouse.target_releases(spark, out, "dev").current() is None
        own = warehouse.Settings(conferences=("East",), last_week=20)
        accepted = warehouse.league_from_json(spark, *_league_json(tmp_path, numbers), out, settings=own)
        assert accepted.published
        results[numbers] = spark_rows(warehouse.target_releases(spark, out, "dev").read("standings"))
    assert results[True] == results[False]
    assert [(r[1], r[2], r[6]) for r in results[True]] == [(1, 'Team, "1"\n ', 1), (2, 'Team, "2"\n ', 0)]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_target_differences_match_sql(spark, tmp_path, dataset):
    root = data_root(dataset)
    assert_same_rows(warehouse.target_differences(spark, root, str(tmp_path)), duck(root), warehouse.TARGET_DIFFERENCES_SQL)
    out = f"{tmp_path}/compared"
    assert warehouse.compare_targets(spark, out, "dev", "dev").count() == 0
    assert spark_rows(warehouse.compare_targets(spark, out, "qa", "dev")) == spark_rows(warehouse.compare_targets(spark, out, "dev", "qa"))


def _leaderboard(doc: int, expected: str, names: list[str]) -> tuple:
    players = [(i, "E", (name,), [("1", 70.0, "E")]) for i, name in enumerate(names, 1)]
    return doc, 2024, expected, dt.datetime(2024, 1, doc), [(str(len(expected)), expected, "2024-01-01", [(players,)])]


def test_late_results_read_documents_once(spark, tmp_path, monkeypatch):
    taken, take = [], ingest.final_game_candidates
    monkeypatch.setattr(ingest, "final_game_candidates", lambda docs: taken.append(docs) or take(docs))
    loads = {r["load_year"] for r in incremental.load_late_results(spark, data_root("sf0.001"), str(tmp_path)).collect()}
    assert len(loads) > 1 and len(taken) == 1
