"""League jobs against their reference SQL on the small and the odd data sets."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_root, duck
from scoreline.plans import league as jobs

CASES = [
    ("stage_teams", jobs.STAGE_TEAMS_SQL),
    ("stage_games", jobs.STAGE_GAMES_SQL),
    ("team_game_results", jobs.TEAM_GAME_RESULTS_SQL),
    ("standings", jobs.STANDINGS_SQL),
    ("division_leaders", jobs.DIVISION_LEADERS_SQL),
    ("team_dimension", jobs.TEAM_DIMENSION_SQL),
    ("game_facts", jobs.GAME_FACTS_SQL),
    ("points_ratio", jobs.POINTS_RATIO_SQL),
    ("home_win_percent", jobs.HOME_WIN_PERCENT_SQL),
    ("standings_by_week", jobs.STANDINGS_BY_WEEK_SQL),
    ("division_title_races", jobs.DIVISION_TITLE_RACES_SQL),
    ("head_to_head_records", jobs.HEAD_TO_HEAD_RECORDS_SQL),
    ("longest_win_streaks", jobs.LONGEST_WIN_STREAKS_SQL),
    ("weekly_scoring_summary", jobs.WEEKLY_SCORING_SUMMARY_SQL),
    ("biggest_margins_top_k", jobs.BIGGEST_MARGINS_TOP_K_SQL),
    ("standings_rollup", jobs.STANDINGS_ROLLUP_SQL),
    ("strength_of_schedule", jobs.STRENGTH_OF_SCHEDULE_SQL),
    ("home_away_splits", jobs.HOME_AWAY_SPLITS_SQL),
    ("close_game_records", jobs.CLOSE_GAME_RECORDS_SQL),
    ("rank_tie_groups", jobs.RANK_TIE_GROUPS_SQL),
    ("rest_day_splits", jobs.REST_DAY_SPLITS_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_league_job_matches_sql(spark, dataset, name, sql):
    root = data_root(dataset)
    assert_same_rows(getattr(jobs, name)(spark, root), duck(root), sql)


def test_title_race_counts_from_the_week_the_lead_was_kept(spark):
    from scoreline.operators import league as ops

    teams = spark.createDataFrame([(1, "North"), (2, "North"), (2, "North"), (3, None)], "team_id long, division string")
    results = [  # made up: team 2 leads, ties on everything in week 2, then wins the division from week 4 on
        (1, 1, "L", -3), (1, 2, "W", 3), (2, 1, "W", 3), (2, 2, "L", -3), (4, 2, "W", 1), (5, 3, "T", 0)]
    games = spark.createDataFrame(
        [(2020, *r) for r in results], "season int, week int, team_id long, result string, point_differential long")
    found = {tuple(r) for r in ops.division_title_races(games, teams).collect()}
    assert found == {(2020, "North", 2, 4), (2020, None, 3, 5)}
