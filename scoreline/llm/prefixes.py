"""The tree of shared beginnings of conversations: which turns need to be processed only once.

The turns of a conversation stand side by side in columns, so one ROLLUP over them groups
the conversations by all their beginnings together. Longer conversations go on in further
rows of the same columns; these are grouped by the node that the row before ended at.

Every node belongs to its smallest member. What a conversation owns is then one unbroken
stretch of its own turns, and a sum over the nodes below a node is a sum over the
stretches of its members, less what its owner has above it. So sums over whole
subtrees come from a second ROLLUP, and no step walks the tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.functions.ranking import sequence_within
from scoreline.llm.tables import read
from scoreline.session import checkpoint_dir

WIDTH = 8  # turn columns
TURNS = [f"turn_{i}" for i in range(1, WIDTH + 1)]
NODE = ["depth", "one", "two"]  # a node is known by its depth and a 128-bit hash of its turns
STRETCH = 4096
WORD = r"[^\x20\x09-\x0D]+"


def _place_hashes(depth: Column, turn: Column) -> tuple[Column, Column]:
    """Two hashes of a turn at its depth; those of a sequence are the exclusive or of its turns'."""
    one, two = F.xxhash64(depth.cast("long"), turn), F.xxhash64(turn, depth.cast("long"))
    return F.when(turn.isNotNull(), one).otherwise(F.lit(0)), F.when(turn.isNotNull(), two).otherwise(F.lit(0))


def _before(rows: DataFrame, key: str, at: str, columns: list[str], fold: Callable[[str], Column],
            join: Callable[[Column, Column], Column]) -> DataFrame:
    """Each column folded over the group's earlier rows, as ``<column>_before``, stretch by stretch for long groups."""
    rows = rows.withColumn("_stretch", F.floor(F.col(at) / STRETCH))
    earlier = Window.unboundedPreceding, -1
    across = Window.partitionBy(key).orderBy("_stretch").rowsBetween(*earlier)
    within = Window.partitionBy(key, "_stretch").orderBy(at).rowsBetween(*earlier)
    whole = rows.groupBy(key, "_stretch").agg(*[fold(c).alias(c) for c in columns]).select(
        key, "_stretch", *[F.coalesce(fold(c).over(across), F.lit(0)).alias(f"_{c}") for c in columns])
    found = rows.join(whole, [key, "_stretch"])
    return found.withColumns({
        f"{c}_before": join(F.coalesce(fold(c).over(within), F.lit(0)), F.col(f"_{c}")) for c in columns
    }).drop("_stretch", *[f"_{c}" for c in columns])


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """conv_id, pos (from 1), turn (hash of role and text) and words, in order of the turn numbers, null first.

    Null roles and texts are empty. Turns with the same number go by role, then by the
    beginning of the text, then by hash. Rows without a conv_id take no part.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").alias("number"), role.alias("role"), F.substring(text, 1, 64).alias("head"),
        F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))).alias("turn"),
        F.regexp_count(text, F.lit(WORD)).alias("words"))
    order = [F.col("number").asc_nulls_first(), F.col("role"), F.col("head"), F.col("turn")]
    return sequence_within(turns, ["conv_id"], order, "pos").select("conv_id", "pos", "turn", "words")


def _rows(turns: DataFrame) -> DataFrame:
    """A row per conversation and ``WIDTH`` turns: its turn columns and the node that the row before ended at."""
    own = _place_hashes(F.col("pos"), F.col("turn"))
    column = (F.col("pos") - 1) % WIDTH
    entry = F.when(F.col("turn").isNotNull(), F.struct("turn", "words"))
    rows = turns.withColumns({"one": own[0], "two": own[1], "row": F.floor((F.col("pos") - 1) / WIDTH)}).groupBy(
        "conv_id", "row").agg(
        *[F.max(F.when(column == i, entry)).alias(name) for i, name in enumerate(TURNS)],
        F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two"), F.count("turn").alias("n_turns"))
    return _before(rows, "conv_id", "row", ["one", "two"], F.bit_xor, lambda a, b: a.bitwiseXOR(b))


def _nodes(rows: DataFrame, *sums: str) -> DataFrame:
    """A row per node with the aggregates ``sums`` over its members, its parent's hashes and the words of its last turn."""
    rolled = rows.sparkSession.sql(f"""
        SELECT row, one_before, two_before, {", ".join(TURNS)},
               {WIDTH} - bit_count(grouping_id()) AS level, {", ".join(sums)}
        FROM {{rows}} GROUP BY row, one_before, two_before, ROLLUP ({", ".join(TURNS)})""", rows=rows)
    last = F.get(F.array(*TURNS), F.col("level") - 1)
    # Shorter conversations leave columns empty, and a row's start is the end of the row before.
    rolled = rolled.withColumn("last", F.when(F.col("level") > 0, last)).where(
        F.col("last").isNotNull() | ((F.col("level") == 0) & (F.col("row") == 0)))
    first = F.col("row") * WIDTH
    hashes = [_place_hashes(first + i, F.when(F.col("level") >= i, F.col(f"{t}.turn"))) for i, t in enumerate(TURNS, 1)]
    own = _place_hashes(F.col("depth"), F.col("last.turn"))
    return rolled.withColumns({
        "depth": first + F.col("level"),
        "one": reduce(Column.bitwiseXOR, [h[0] for h in hashes], F.col("one_before")),
        "two": reduce(Column.bitwiseXOR, [h[1] for h in hashes], F.col("two_before")),
    }).select(
        *NODE, F.col("one").bitwiseXOR(own[0]).alias("parent_one"), F.col("two").bitwiseXOR(own[1]).alias("parent_two"),
        F.coalesce("last.words", F.lit(0)).cast("long").alias("words"), *[s.split(" AS ")[1] for s in sums])


def _hash_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's ids, whose parts follow each other in order."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *at, ids in batch[[*NODE, "ids"]].itertuples(index=False, name=None):
            if at != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = at, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])


def prefix_tree(turns: DataFrame) -> DataFrame:
    """A row per distinct beginning of the conversations in ``turns`` (conv_id, pos from 1, turn, words).

    A row with a null turn makes a conversation without turns known. Returned are conv_id
    (the smallest member), depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens (words that all members but one can reuse, over the whole subtree) and
    ends_sha256 of the sorted ids of the conversations that end here. Copies of a
    conversation share all nodes; without any conversation there is no row.
    """
    checkpoint_dir(turns.sparkSession)
    rows = _rows(turns).checkpoint()
    nodes = _nodes(rows, "min(conv_id) AS conv_id", "count(*) AS n_convs").withColumn(
        "saved", (F.col("n_convs") - 1) * F.col("words")).checkpoint()
    children = nodes.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("parent_one").alias("one"), F.col("parent_two").alias("two")
    ).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = _before(nodes.join(children, NODE, "left").fillna(0, "n_children"), "conv_id", "depth", ["saved"], F.sum,
                    lambda a, b: a + b).checkpoint()

    owned = nodes.groupBy("conv_id").agg(
        F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = _nodes(rows.join(owned, "conv_id", "left"), "coalesce(sum(saved), 0) AS saved_below", "coalesce(sum(leaves), 0) AS n_leaves")

    ends = rows.groupBy("conv_id").agg(
        F.sum("n_turns").alias("depth"), F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two"))
    listed = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    ended = ends.groupBy(*NODE, F.shiftright("conv_id", 12).alias("part")).agg(listed.alias("ids")).repartition(
        *NODE).sortWithinPartitions(*NODE, "part").mapInPandas(_hash_ends, "depth long, one long, two long, ends_sha256 string")

    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("one").alias("parent_one"), F.col("two").alias("parent_two"),
        F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(below.select(*NODE, "saved_below", "n_leaves"), NODE).join(ended, NODE, "left").join(
        parents, ["depth", "parent_one", "parent_two"], "left"
    ).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("saved_below") - F.col("saved_before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """The tree of shared beginnings of all ``conversations``."""
    return prefix_tree(numbered_turns(read(spark, root, "conversations")))
