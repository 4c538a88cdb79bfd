"""Ratings, sketches and models: brute-force references, error bounds and held-out accuracy."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from conftest import data_root, duck
from scoreline.plans import analytics as jobs

RATED_GAMES_SQL = """
SELECT game_id, season, game_date, home_team_id, away_team_id, home_score, away_score FROM (
    SELECT DISTINCT * FROM league_games
    WHERE home_score IS NOT NULL AND away_score IS NOT NULL AND home_team_id <> away_team_id
)
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY home_score, away_score, game_date, season, week,
                                                          home_team_id, away_team_id) = 1
ORDER BY game_date, game_id"""


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def dataset(request):
    return request.param


def test_elo_matches_sequential_reference(spark, dataset):
    root = data_root(dataset)
    rating, games, last = defaultdict(lambda: 1500.0), Counter(), {}
    for _, _, day, h, a, hs, as_ in duck(root).execute(RATED_GAMES_SQL).fetchall():
        e = 1.0 / (1.0 + 10.0 ** ((rating[a] - rating[h]) / 400.0))
        s = 1.0 if hs > as_ else 0.5 if hs == as_ else 0.0
        d = 20.0 * (s - e)
        rating[h], rating[a] = rating[h] + d, rating[a] - d
        for t in (h, a):
            games[t] += 1
            last[t] = day
    got = {r.team_id: r for r in jobs.elo_ratings(spark, root).collect()}
    assert set(got) == set(games)
    for t, r in got.items():
        assert r.games == games[t] and r.last_game_date == last[t]
        assert math.isclose(r.rating, rating[t], abs_tol=1e-6)


def _sequential_elo(root):
    """Per rated game in order: (game_id, season, date, home, away, home_pre, away_pre, home_post, away_post)."""
    rating, out = defaultdict(lambda: 1500.0), []
    for gid, season, day, h, a, hs, as_ in duck(root).execute(RATED_GAMES_SQL).fetchall():
        e = 1.0 / (1.0 + 10.0 ** ((rating[a] - rating[h]) / 400.0))
        d = 20.0 * ((1.0 if hs > as_ else 0.5 if hs == as_ else 0.0) - e)
        out.append((gid, season, day, h, a, rating[h], rating[a], rating[h] + d, rating[a] - d))
        rating[h], rating[a] = rating[h] + d, rating[a] - d
    return out


def test_elo_game_ratings_match_sequential_reference(spark, dataset):
    root = data_root(dataset)
    want = {g[0]: g for g in _sequential_elo(root)}
    got = {r.game_id: r for r in jobs.elo_game_ratings(spark, root).collect()}
    assert set(got) == set(want)
    for gid, r in got.items():
        w = want[gid]
        assert (r.season, r.game_date, r.home_team_id, r.away_team_id) == w[1:5]
        for value, expected in zip((r.home_pre, r.away_pre, r.home_post, r.away_post), w[5:]):
            assert math.isclose(value, expected, abs_tol=1e-6)


def test_season_elo_summary_matches_sequential_reference(spark, dataset):
    root = data_root(dataset)
    want = {}
    for _, season, _, h, a, hpre, apre, hpost, apost in _sequential_elo(root):
        for team, pre, post in ((h, hpre, hpost), (a, apre, apost)):
            s = want.setdefault((season, team), {"games": 0, "start": pre, "peak": post})
            s["games"] += 1
            s["end"] = post
            s["peak"] = max(s["peak"], post)
    got = {(r.season, r.team_id): r for r in jobs.season_elo_summary(spark, root).collect()}
    assert set(got) == set(want)
    for key, r in got.items():
        w = want[key]
        assert r.games == w["games"]
        assert math.isclose(r.start_rating, w["start"], abs_tol=1e-6)
        assert math.isclose(r.end_rating, w["end"], abs_tol=1e-6)
        assert math.isclose(r.peak_rating, w["peak"], abs_tol=1e-6)
        assert math.isclose(r.change, w["end"] - w["start"], abs_tol=1e-6)


def test_simple_rating_system_solves_its_equations(spark, dataset):
    root = data_root(dataset)
    games = duck(root).execute(RATED_GAMES_SQL).fetchall()
    ratings = {(r.season, r.team_id): r for r in jobs.simple_rating_system(spark, root).collect()}
    played = defaultdict(list)
    for _, season, _, h, a, hs, as_ in games:
        played[(season, h)].append((hs - as_, (season, a)))
        played[(season, a)].append((as_ - hs, (season, h)))
    assert set(ratings) == set(played)
    for key, rows in played.items():
        r = ratings[key]
        assert r.games == len(rows)
        rhs = np.mean([m for m, _ in rows]) + np.mean([ratings[o].rating for _, o in rows])
        assert abs(r.rating - rhs) < 1e-6
    for total in _group_sums(played, {k: r.rating for k, r in ratings.items()}).values():
        assert abs(total) < 1e-6


def _group_sums(played, rating):
    """Sum of ratings per connected group of (season, team) keys, found by union-find."""
    parent = {k: k for k in played}

    def find(k):
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    for key, rows in played.items():
        for _, other in rows:
            parent[find(key)] = find(other)
    sums = defaultdict(float)
    for key in played:
        sums[find(key)] += rating[key]
    return sums


def test_sketch_error_bounds(spark, dataset):
    root = data_root(dataset)
    con = duck(root)
    strokes = defaultdict(list)
    for t, s in con.execute("SELECT tournament_id, strokes FROM golf_round_scores").fetchall():
        strokes[t].append(s)
    for r in jobs.approx_round_quantiles(spark, root).collect():
        values = sorted(strokes[r.tournament_id])
        n = len(values)
        assert r.rounds == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
    exact = dict(con.execute("""
        SELECT t.season, count(DISTINCT r.player_id) FROM golf_round_scores r
        JOIN (SELECT DISTINCT tournament_id, season FROM golf_tournaments) t USING (tournament_id)
        GROUP BY t.season""").fetchall())
    approx = {r.season: r.players for r in jobs.approx_distinct_players(spark, root).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[s] - exact[s]) <= 0.02 * exact[s] for s in exact)
    counts = dict(con.execute("SELECT player_id, count(*) FROM golf_round_scores GROUP BY 1").fetchall())
    top = jobs.approx_top_players(spark, root).collect()
    assert len(top) == min(100, len(counts))
    ck = sorted(counts.values(), reverse=True)[len(top) - 1]
    chosen = {r.player_id for r in top}
    assert all(counts[p] >= 0.9 * ck for p in chosen)
    assert all(p in chosen for p, c in counts.items() if c >= 1.1 * ck)
    assert all(abs(r.rounds - counts[r.player_id]) <= 0.05 * counts[r.player_id] for r in top)


def test_win_probability_beats_base_rate(spark):
    root = data_root("sf0.01")
    games = duck(root).execute(RATED_GAMES_SQL).fetchall()
    last = max(g[1] for g in games)
    train = [g for g in games if g[1] < last]
    base = sum(g[5] > g[6] for g in train) / len(train)
    truth = {g[0]: float(g[5] > g[6]) for g in games if g[1] == last}
    pred = {r.game_id: r.home_win_probability for r in jobs.win_probability_model(spark, root).collect()}
    assert set(pred) == set(truth)
    assert all(0.0 <= p <= 1.0 for p in pred.values())
    brier = np.mean([(pred[g] - y) ** 2 for g, y in truth.items()])
    baseline = np.mean([(base - y) ** 2 for y in truth.values()])
    assert brier <= 0.95 * baseline


def test_round_strokes_beats_par_baseline(spark):
    root = data_root("sf0.01")
    rows = duck(root).execute("""
        SELECT r.tournament_id, r.player_id, r.round_number, r.strokes, r.score_to_par, t.season
        FROM (SELECT DISTINCT * FROM golf_round_scores WHERE strokes BETWEEN 55 AND 100
              AND score_to_par IS NOT NULL AND strokes - score_to_par BETWEEN 68 AND 74) r
        JOIN (SELECT DISTINCT tournament_id, season, end_date FROM golf_tournaments) t USING (tournament_id)
    """).fetchall()
    last = max(r[5] for r in rows)
    mu = np.mean([r[4] for r in rows if r[5] < last])
    test = [r for r in rows if r[5] == last]
    pred = jobs.round_strokes_model(spark, root).collect()
    assert len(pred) == len(test)
    by_key = defaultdict(list)
    for r in test:
        by_key[(r[0], r[1], r[2])].append(r)
    err, base = [], []
    for p in pred:
        for r in by_key[(p.tournament_id, p.player_id, p.round_number)]:
            err.append((p.predicted_strokes - r[3]) ** 2)
            base.append((r[3] - r[4] + mu - r[3]) ** 2)
    assert math.sqrt(np.mean(err)) <= 0.95 * math.sqrt(np.mean(base))


def test_style_clusters_cover_each_player_once(spark):
    out = jobs.player_style_clusters(spark, data_root("sf0.01")).collect()
    ids = [r.player_id for r in out]
    assert len(ids) == len(set(ids))
    assert {r.cluster for r in out} <= set(range(4))
    assert len({r.cluster for r in out}) > 1


def test_win_probability_is_scored_without_the_fitted_model(spark):
    """The fitted model holds on to its training run, so the tasks that score get its coefficients only."""
    plan = jobs.win_probability_model(spark, data_root("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "UDF" not in plan
