"""History, merge, audit and quarantine jobs against reference SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from conftest import assert_same_rows, data_root, duck
from scoreline.plans import documents as jobs
from scoreline.plans import strokeplay

CASES = [
    ("team_history_snapshot", jobs.TEAM_HISTORY_SNAPSHOT_SQL),
    ("fetch_audit", jobs.FETCH_AUDIT_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, dataset, name, sql):
    root = data_root(dataset)
    assert_same_rows(getattr(jobs, name)(spark, root), duck(root), sql)


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_quarantines_match_sql(spark, scratch, dataset):
    root = data_root(dataset)
    out = os.path.join(scratch, f"quarantine-{dataset}")
    assert_same_rows(jobs.quarantine_bad_games(spark, root, out + "/games"), duck(root), jobs.QUARANTINE_BAD_GAMES_SQL)
    assert_same_rows(jobs.quarantine_rounds_tables(spark, root, out + "/rounds"), duck(root),
                     strokeplay.QUARANTINE_BAD_ROUNDS_SQL)
    clean = spark.read.parquet(out + "/games/clean")
    assert clean.count() == clean.distinct().count()


def test_merged_teams_of_two_sources_stay_apart(spark):
    small = jobs.merge_team_dimension(spark, data_root("sf0.001")).count()
    jobs.merge_team_dimension(spark, data_root("sf0.01"))
    assert jobs.merge_team_dimension(spark, data_root("sf0.001")).count() == small
