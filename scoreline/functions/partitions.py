"""Dealing rows out ahead of a grouping, so that a task's memory doesn't grow with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame

PARTITION_ROWS = 1_000_000


def spread_by(df: DataFrame, *keys: str, rows: int = 0) -> DataFrame:
    """Rows dealt by ``keys`` to as many partitions as the session shuffles into.

    Given the number of ``rows``, there are also enough partitions for each to hold about
    ``PARTITION_ROWS`` at most, whatever the session's number.

    Numbers pack so well that Spark reads millions of rows in one task, and merges
    shuffled partitions down to one per core. Grouped by a nearly unique key, they take
    many times that size in memory. A number that is given stays as it is.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(partitions, -(-rows // PARTITION_ROWS)), *keys)
