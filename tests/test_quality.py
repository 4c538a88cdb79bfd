"""Data checks: reference SQL on the data sets, and planted violations on built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, duck
from scoreline.operators import quality
from scoreline.plans import quality as jobs

CASES = [
    ("check_unique", jobs.CHECK_UNIQUE_SQL),
    ("check_not_null", jobs.CHECK_NOT_NULL_SQL),
    ("check_values", jobs.CHECK_VALUES_SQL),
    ("check_range", jobs.CHECK_RANGE_SQL),
    ("check_references", jobs.CHECK_REFERENCES_SQL),
    ("check_unique_key", jobs.CHECK_UNIQUE_KEY_SQL),
    ("check_totals", jobs.CHECK_TOTALS_SQL),
    ("check_group_complete", jobs.CHECK_GROUP_COMPLETE_SQL),
    ("league_quality_report", jobs.LEAGUE_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_check_matches_sql(spark, dataset, name, sql):
    root = data_root(dataset)
    assert_same_rows(getattr(jobs, name)(spark, root), duck(root), sql)


def test_full_report_has_43_checks(spark):
    report = jobs.quality_report(spark, data_root("odd")).collect()
    assert len(report) == 43
    assert len({r.check_name for r in report}) == 43
    assert all(r.passed == (r.violations == 0) for r in report)
    # The odd data set carries repeated rows, so key checks must fail there.
    assert not {r.check_name: r.passed for r in report}["stg_games_game_id_unique"]


def test_planted_violations(spark):
    teams = spark.createDataFrame(
        [(1, "Coastal Conference"), (1, "Coastal Conference"), (2, "coastal conference"), (None, None)],
        "team_id bigint, conference string",
    )
    games = spark.createDataFrame(
        [(10, 1, 5, 3), (11, 2, 99, None), (12, None, None, -1)],
        "game_id bigint, home_team_id bigint, away_team_id bigint, home_score int",
    )
    assert quality.check_unique(teams, "team_id").collect()[0].asDict() == {"team_id": 1, "n": 2}
    assert quality.check_not_null(games, "home_score").count() == 1
    assert [r.conference for r in quality.check_values(teams, "conference", jobs.CONFERENCES).collect()] == [
        "coastal conference"
    ]
    assert quality.check_range(games, "home_score", lo=0).count() == 1
    assert quality.check_range(games, "home_score").count() == 0
    refs = quality.check_references(games, "away_team_id", teams, "team_id")
    assert sorted(r.game_id for r in refs.collect()) == [10, 11]
    assert quality.check_unique_key(teams, ["team_id"]).count() == 1
    empty = games.where(F.lit(False))
    assert quality.check_totals(empty, F.sum("home_score"), empty, F.sum("home_score")).count() == 0
    differ = quality.check_totals(games, F.sum("home_score"), games, F.sum("home_score") + F.lit(1))
    assert differ.collect()[0].asDict() == {"left_total": 2, "right_total": 3}
    rounds = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (1, 4), (2, 1), (2, 5)], "tournament_id bigint, round_number int")
    assert quality.check_group_complete(rounds, ["tournament_id"], "round_number", 4).collect()[0].tournament_id == 2
