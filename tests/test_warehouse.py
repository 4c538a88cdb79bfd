"""CSV round trips, publishing, and check-gated warehouse builds."""

from __future__ import annotations

import os

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from conftest import assert_same_rows, data_root, duck
from scoreline import schemas
from scoreline.plans import warehouse
from scoreline.sources import files


def test_write_raw_csv_round_trip(spark, scratch):
    root = data_root("odd")
    out = os.path.join(scratch, "csv-odd")
    assert_same_rows(warehouse.write_raw_csv(spark, root, out), duck(root), warehouse.WRITE_RAW_CSV_SQL)
    # Writing twice gives the same rows.
    assert_same_rows(warehouse.write_raw_csv(spark, root, out), duck(root), warehouse.WRITE_RAW_CSV_SQL)


def test_csv_keeps_text_exactly(spark, scratch):
    rows = [(1, ' padded ', 'say "hi"', 'Zürich', '', None, 'a,b')]
    df = spark.createDataFrame(rows, schemas.TEAMS)
    path = os.path.join(scratch, "csv-text")
    files.write_raw_csv(df, path)
    back = files.read_raw_csv(spark, path, schemas.TEAMS).collect()[0]
    assert tuple(back) == (1, ' padded ', 'say "hi"', 'Zürich', None, None, 'a,b')


def test_csv_reader_fails_on_header_or_value(spark, scratch):
    bad_header = os.path.join(scratch, "bad-header")
    os.makedirs(bad_header)
    with open(os.path.join(bad_header, "part.csv"), "w") as fh:
        fh.write("player,name\n1,A\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        files.read_raw_csv(spark, bad_header, schemas.PLAYERS).collect()
    bad_value = os.path.join(scratch, "bad-value")
    os.makedirs(bad_value)
    with open(os.path.join(bad_value, "part.csv"), "w") as fh:
        fh.write("player_id,player_name\nx1,A\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        files.read_raw_csv(spark, bad_value, schemas.PLAYERS).collect()


def test_publish_marts_counts(spark, scratch):
    root = data_root("sf0.01")
    out = os.path.join(scratch, "publish")
    first = warehouse.publish_marts(spark, root, out)
    assert_same_rows(first, duck(root), warehouse.PUBLISH_MARTS_SQL)
    again = warehouse.publish_marts(spark, root, out)
    assert sorted(first.collect()) == sorted(again.collect())
    qa = warehouse.publish_marts(spark, root, out, target="qa")
    assert {r.target for r in qa.collect()} == {"qa"}


def test_failed_checks_keep_previous_marts(spark, scratch):
    out = os.path.join(scratch, "build")
    teams = spark.createDataFrame(
        [(1, "T1", "One", "A", "x", "Coastal Conference", "North"),
         (2, "T2", "Two", "B", "y", "Coastal Conference", "North")], schemas.TEAMS)
    games = spark.createDataFrame(
        [(1, 2023, 1, None, 1, 2, 24, 17), (2, 2023, 2, None, 2, 1, 20, 20)], schemas.GAMES)
    clean = warehouse.build_league(spark, teams, games, out, "dev")
    published = warehouse.target_releases(spark, out, "dev")
    assert clean.published and published.read("standings").count() == 2
    # A repeated game id fails the key check, so the live marts stay as they were.
    dirty_games = games.unionByName(games)
    dirty = warehouse.build_league(spark, teams, dirty_games, out, "dev")
    assert not dirty.published
    assert published.read("fct_games").count() == 2
    assert dirty.marts["fct_games"].count() == 4


def test_refresh_reports_every_check(spark, scratch):
    report = warehouse.refresh_warehouse(spark, data_root("odd"), os.path.join(scratch, "refresh"), strict=False).collect()
    assert len(report) == 43
    assert not all(r.published for r in report)
    with pytest.raises(warehouse.CheckFailure):
        warehouse.refresh_warehouse(spark, data_root("odd"), os.path.join(scratch, "refresh2"))
    extracted = warehouse.refresh_warehouse(
        spark, data_root("odd"), os.path.join(scratch, "refresh3"), extract=True, strict=False).collect()
    assert len(extracted) == 43
