"""Connected groups of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreline.session import checkpoint_dir


def connected_components(edges: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """Label every vertex with the smallest vertex id of its connected group.

    ``edges`` has columns ``src`` and ``dst`` (plus ``scope`` columns; vertices
    with different scope values are never connected). Returns scope, ``vertex``
    and ``component``. Each round takes the smallest label among a vertex's
    neighbours, then jumps to the label of that label (pointer jumping), so long
    chains shrink geometrically. The distinct edge set is materialised once and
    each round's labels are checkpointed, so rounds never recompute the input.
    Labels only ever fall, so the rounds end by themselves.
    """
    scope = scope or []
    spark = edges.sparkSession
    checkpoint_dir(spark)
    both = edges.select(*scope, "src", "dst").unionByName(
        edges.select(*scope, F.col("dst").alias("src"), F.col("src").alias("dst"))
    ).distinct().checkpoint(eager=True)
    labels = both.groupBy(*scope, F.col("src").alias("vertex")).agg(F.min("dst").alias("_m")).select(
        *scope, "vertex", F.least("vertex", "_m").alias("component")
    ).checkpoint(eager=True)
    while True:
        offered = both.join(
            labels.withColumnsRenamed({"vertex": "dst", "component": "_offer"}), [*scope, "dst"], "inner"
        ).groupBy(*scope, F.col("src").alias("vertex")).agg(F.min("_offer").alias("_best"))
        stepped = labels.join(offered, [*scope, "vertex"], "left").select(
            *scope, "vertex", "component", F.least("component", F.coalesce("_best", "component")).alias("_next")
        )
        jumped = stepped.join(
            labels.select(*scope, F.col("vertex").alias("_next"), F.col("component").alias("_via")),
            [*scope, "_next"], "left",
        ).select(
            *scope, "vertex",
            F.least("_next", F.coalesce("_via", "_next")).alias("_new"),
            "component",
        )
        updated = jumped.select(
            *scope, "vertex", F.col("_new").alias("component"), (F.col("_new") < F.col("component")).alias("_changed")
        ).checkpoint(eager=True)
        labels = updated.drop("_changed")
        if updated.where(F.col("_changed")).limit(1).count() == 0:
            return labels
