"""Checks that grow load by load, and the shape of landed JSON."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, duck
from scoreline.operators import shapes
from scoreline.plans import load_checks
from scoreline.schemas import GAMES, ROUNDS, TEAMS


def test_checks_after_each_season_match_sql(spark):
    root = data_root("odd")
    assert_same_rows(load_checks.quality_after_each_load(spark, root), duck(root), load_checks.QUALITY_AFTER_EACH_LOAD_SQL)


def test_shapes_of_landed_json(spark):
    documents = [  # made up
        {"season": 2020, "events": [{"id": "1", "score": 3}, {"id": "2", "score": None}]},
        {"events": [{"score": 2.5, "id": "3"}], "season": 2020},
        {"season": 2021, "events": [{"id": 4, "live": True}]},
        {"season": 2021, "other": []},
    ]
    lines = spark.createDataFrame([(json.dumps(d),) for d in documents], "value string").repartition(3)
    found = shapes.marked_new(shapes.response_shapes(lines, "events").withColumn("source", F.lit("s")))
    assert {tuple(r) for r in found.select("season", "path", "type", "documents", "occurrences", "is_new").collect()} == {
        (2020, "events", "array", 2, 2, True), (2020, "events[]", "object", 2, 3, True),
        (2020, "events[].id", "string", 2, 3, True), (2020, "events[].score", "number", 2, 2, True),
        (2020, "events[].score", "null", 1, 1, True),
        (2021, "events", "array", 1, 1, False), (2021, "events[]", "object", 1, 1, False),
        (2021, "events[].id", "number", 1, 1, True), (2021, "events[].live", "boolean", 1, 1, True)}
