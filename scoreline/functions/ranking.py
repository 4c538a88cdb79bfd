"""Gap-free numbering, global or within groups, without funnelling rows through one task.

A window with no ``partitionBy`` moves every row into a single task. Instead the
rows are range-partitioned on the full sort key into a fixed number of slices,
each slice is sorted locally, and every row gets ``slice offset + position``.
The slice sizes form a table with one row per slice (bounded by the number of
slices we ask for), so its running sum is cheap and it can be broadcast.

Numbering within groups uses the same slices: the group columns lead the range
key, so a group holding a large share of the rows is spread over many slices
instead of landing in one task. Each slice holds a contiguous run of each group,
whose rows are numbered by themselves. Only a slice's first group can have rows in
earlier slices, so the table of their numbers has at most one row per slice.

Range boundaries are sampled each time a plan runs, so the sliced rows are
written once as a reliable checkpoint in the cluster's shared checkpoint folder;
the counts and the numbering both read that one copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreline.functions.partitions import spread_by
from scoreline.session import checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the in-partition position in the low 33 bits


def sequence_number(
    df: DataFrame,
    order: list[Column],
    name: str,
    slices: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1..N following ``order``, which must be a total order on the rows."""
    sliced = _slice_rows(df, order, slices)
    sizes = sliced.groupBy("_seq_slice").agg(F.count(F.lit(1)).alias("_seq_n"))
    # One row per slice: a single-partition running sum over at most `slices` rows.
    offsets = sizes.select(
        "_seq_slice",
        F.sum("_seq_n").over(Window.orderBy("_seq_slice").rowsBetween(Window.unboundedPreceding, -1)).alias("_seq_offset"),
    ).fillna(0, subset=["_seq_offset"])
    return (
        sliced.join(F.broadcast(offsets), "_seq_slice")
        .withColumn(name, F.col("_seq_offset") + F.col("_seq_pos") + F.lit(1))
        .drop("_seq_slice", "_seq_pos", "_seq_offset")
    )


def _slice_rows(df: DataFrame, order: list[Column], slices: int | None) -> DataFrame:
    """Rows range-partitioned and sorted on ``order``, tagged with slice and in-slice position, checkpointed."""
    spark = df.sparkSession
    if slices is None:
        slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(spark)
    return (
        df.repartitionByRange(max(1, slices), *order)
        .sortWithinPartitions(*order)
        .withColumn("_seq_slice", F.spark_partition_id())
        .withColumn("_seq_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
        .checkpoint(eager=True)
    )


def sequence_within(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    name: str,
    slices: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1..n within each group of ``keys`` following ``order``.

    Rows are numbered over range slices, so a group with a large share of all rows
    never sorts in one task. ``order`` must be a total order on a group's rows for
    the numbers to be repeatable. Group keys are matched null-safely, so a NULL key
    is a group too.
    """
    sliced = _slice_rows(df, [*[F.col(k) for k in keys], *order], slices)
    runs = sliced.groupBy("_seq_slice", *keys).agg(F.count(F.lit(1)).alias("_seq_n"))
    # At most one row per group and slice, so even a very large group has few rows here.
    earlier = Window.partitionBy(*keys).orderBy("_seq_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(
        F.col("_seq_slice").alias("_seq_o_slice"), *[F.col(k).alias(f"_seq_o_{k}") for k in keys],
        F.sum("_seq_n").over(earlier).alias("_seq_offset"),
    ).where(F.col("_seq_offset") > 0)
    cond = F.col("_seq_slice") == F.col("_seq_o_slice")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_seq_o_{k}"))
    run = Window.partitionBy("_seq_slice", *keys).orderBy("_seq_pos")
    return (
        spread_by(sliced, "_seq_slice", *keys).withColumn("_seq_nth", F.row_number().over(run))
        .join(F.broadcast(offsets), cond, "left")
        .withColumn(name, F.coalesce(F.col("_seq_offset"), F.lit(0)) + F.col("_seq_nth"))
        .drop("_seq_slice", "_seq_pos", "_seq_nth", "_seq_offset", "_seq_o_slice", *[f"_seq_o_{k}" for k in keys])
    )
