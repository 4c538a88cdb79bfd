"""Sliced numbering, global and within groups, against brute-force numbering."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from scoreline.functions.ranking import sequence_number, sequence_within


def _rows():
    # Made-up rows: one group holds most of them, one key is NULL, one group has a single row.
    rng = random.Random(3)
    rows = [(1, rng.randint(0, 50), i) for i in range(400)]
    rows += [(2, rng.randint(0, 50), 1000 + i) for i in range(30)]
    rows += [(None, rng.randint(0, 50), 2000 + i) for i in range(20)]
    rows += [(3, 7, 3000)]
    return rows


def test_sequence_within_numbers_each_group_in_order(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g long, v int, id long")
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        want.update({r[2]: i + 1 for i, r in enumerate(members)})
    for slices in (1, 7, 50):
        numbered = sequence_within(df, ["g"], [F.col("v"), F.col("id")], "n", slices=slices)
        assert {r.id: r.n for r in numbered.collect()} == want


def test_sequence_within_keeps_columns(spark):
    df = spark.createDataFrame(_rows(), "g long, v int, id long")
    out = sequence_within(df, ["g"], [F.col("v"), F.col("id")], "n", slices=3)
    assert out.columns == ["g", "v", "id", "n"]
    assert out.count() == df.count()


def test_sequence_number_is_gap_free(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g long, v int, id long")
    got = {r.id: r.n for r in sequence_number(df, [F.col("v"), F.col("id")], "n", slices=5).collect()}
    order = sorted(rows, key=lambda r: (r[1], r[2]))
    assert got == {r[2]: i + 1 for i, r in enumerate(order)}
