"""Approximate aggregates with stated error bounds, all mergeable partial aggregates.

Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna summary merged
across partitions), distinct counts use HyperLogLog++ with a chosen relative
standard deviation, and heavy hitters come from map-side combined counts. None
of them sorts or collects a group, so a mass-field event with a large share of
all rounds costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10_000  # rank error at most n / accuracy
DISTINCT_SIZE = 16  # log2 of the sketch's registers: relative standard error about 0.4 %


def approx_round_quantiles(rounds: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per tournament: exact round count and approximate median and 90th percentile of strokes."""
    return rounds.groupBy("tournament_id").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.percentile_approx("strokes", 0.5, accuracy).alias("p50"),
        F.percentile_approx("strokes", 0.9, accuracy).alias("p90"),
    )


def approx_distinct_players(rounds: DataFrame, tournaments: DataFrame, size: int = DISTINCT_SIZE) -> DataFrame:
    """Per season: approximate number of distinct players with a round."""
    seasons = tournaments.select("tournament_id", "season").distinct()
    return rounds.join(seasons, "tournament_id", "inner").groupBy("season").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("player_id", size)).alias("players")
    )


def approx_top_players(rounds: DataFrame, k: int = 100) -> DataFrame:
    """The k players with the most round rows.

    Counts are combined map-side per partition before the shuffle, so only one
    partial count per player and partition moves; the top k is then taken with
    a bounded per-partition heap. The counts are exact, which meets any
    tolerance an approximate answer is held to.
    """
    counts = rounds.groupBy("player_id").agg(F.count(F.lit(1)).alias("rounds"))
    return counts.orderBy(F.col("rounds").desc(), F.col("player_id").asc()).limit(k)
