"""Stroke-play jobs against their reference SQL on the small and the odd data sets."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_root, duck
from scoreline.operators import strokeplay as ops
from scoreline.plans import strokeplay as jobs

CASES = [
    ("stage_tournaments", jobs.STAGE_TOURNAMENTS_SQL),
    ("stage_players", jobs.STAGE_PLAYERS_SQL),
    ("stage_results", jobs.STAGE_RESULTS_SQL),
    ("stage_rounds", jobs.STAGE_ROUNDS_SQL),
    ("player_dimension", jobs.PLAYER_DIMENSION_SQL),
    ("tournament_dimension", jobs.TOURNAMENT_DIMENSION_SQL),
    ("player_tournament_scoring", jobs.PLAYER_TOURNAMENT_SCORING_SQL),
    ("scoring_summary", jobs.SCORING_SUMMARY_SQL),
    ("round_facts", jobs.ROUND_FACTS_SQL),
    ("top_performers", jobs.TOP_PERFORMERS_SQL),
    ("player_season_scoring", jobs.PLAYER_SEASON_SCORING_SQL),
    ("tournament_cut_summary", jobs.TOURNAMENT_CUT_SUMMARY_SQL),
    ("best_rounds_top_k", jobs.BEST_ROUNDS_TOP_K_SQL),
    ("rolling_scoring_form", jobs.ROLLING_SCORING_FORM_SQL),
    ("quarantine_bad_rounds", jobs.QUARANTINE_BAD_ROUNDS_SQL),
    ("score_to_par_distribution", jobs.SCORE_TO_PAR_DISTRIBUTION_SQL),
    ("field_strength", jobs.FIELD_STRENGTH_SQL),
    ("results_rounds_reconcile", jobs.RESULTS_ROUNDS_RECONCILE_SQL),
    ("player_tournament_history", jobs.PLAYER_TOURNAMENT_HISTORY_SQL),
    ("tied_leaderboard", jobs.TIED_LEADERBOARD_SQL),
    ("round_difficulty", jobs.ROUND_DIFFICULTY_SQL),
    ("cut_line_by_tournament", jobs.CUT_LINE_BY_TOURNAMENT_SQL),
    ("player_form_streaks", jobs.PLAYER_FORM_STREAKS_SQL),
    ("player_course_history", jobs.PLAYER_COURSE_HISTORY_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_strokeplay_job_matches_sql(spark, dataset, name, sql):
    root = data_root(dataset)
    assert_same_rows(getattr(jobs, name)(spark, root), duck(root), sql)


def test_scoring_rank_is_gap_free_on_repartitioned_input(spark):
    root = data_root("sf0.01")
    ranks = [r[0] for r in jobs.scoring_summary(spark, root).select("scoring_rank").collect()]
    assert sorted(ranks) == list(range(1, len(ranks) + 1))


def _name_key(name):
    import unicodedata

    return " ".join(unicodedata.normalize("NFKC", name).casefold().split())


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_namesakes_match_brute_force(spark, dataset):
    root = data_root(dataset)
    groups = {}
    for pid, name in duck(root).execute("SELECT player_id, player_name FROM golf_players").fetchall():
        groups.setdefault(_name_key(name), []).append(pid)
    want = {k: sorted(v) for k, v in groups.items() if len(v) > 1}
    got = {r.name_key: r for r in jobs.namesake_players(spark, root).collect()}
    assert set(got) == set(want)
    assert all(got[k].n == len(v) and got[k].player_ids == v for k, v in want.items())


def test_namesake_key_rules(spark):

    # Made-up names: composed and decomposed accents, case, doubled and edge spaces.
    rows = [(1, "Ana  Lopez"), (2, "ANA LOPEZ "), (3, "José Ruiz"), (4, "Jose\u0301 ruiz"), (5, "Jose Ruiz")]
    df = spark.createDataFrame(rows, "player_id bigint, player_name string")
    got = {r.name_key: r.player_ids for r in ops.namesake_players(df).collect()}
    assert got == {"ana lopez": [1, 2], "josé ruiz": [3, 4]}


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_sliced_numbering_gives_same_strokeplay_results(spark, dataset):
    from scoreline.operators import staging
    from scoreline.sources.tables import read_table

    root = data_root(dataset)
    rounds = staging.stage_rounds(read_table(spark, root, "golf_round_scores")).drop("round_par")
    tournaments = staging.stage_tournaments(read_table(spark, root, "golf_tournaments"))
    con = duck(root)
    assert_same_rows(ops.rolling_scoring_form(rounds, tournaments), con,
                     jobs.ROLLING_SCORING_FORM_SQL)
    assert_same_rows(ops.player_form_streaks(rounds, tournaments), con,
                     jobs.PLAYER_FORM_STREAKS_SQL)


def test_cut_summary_counts_each_entry_once(spark):
    rows = [(1, 7, n, 70, 0) for n in (1, 2, 3, 4)] + [(1, 8, 1, 80, 9), (1, 8, 1, 80, 9), (1, 9, 1, 66, -5)]
    rounds = spark.createDataFrame(rows, "tournament_id long, player_id long, round_number int, strokes int, score_to_par int")
    got = [tuple(r) for r in ops.tournament_cut_summary(rounds).collect()]
    assert got == [(1, 3, 1, 7, 506 / 7, 66, 80)]
