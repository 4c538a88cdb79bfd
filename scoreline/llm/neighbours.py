"""Approximate nearest neighbours by cosine, over balanced posting lists.

Centroids fitted on a bounded sample stand for lists of similar vectors. A vector near
the boundary between lists is entered in several of them. A graph that links each
centroid to its nearest ones finds the lists for a vector in a few hops, and lists much
further away than the nearest are left out. Every vector is indexed; within the chosen
lists the comparison is exact, in double precision. How many lists are searched is
settled on the table at hand: some queries are compared with all vectors, and the search
widens until the lists hold nearly all of the neighbours found that way.

Equal vectors are searched and listed once, with the few smallest ids that can matter,
so thousands of copies cost as much as one. Lists are cut into blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.llm.tables import read
from scoreline.session import checkpoint_dir

SAMPLE = 20_000
LIST_ROWS = 250
MAX_LISTS = 4096
BALANCE = 0.05
LINKS = 16
BEAM = 32
COPIES, COPY_RATIO = 4, 1.1
#: Lists searched for a query at first, and the factors by which both limits grow while too few neighbours are reached.
PROBES, PROBE_RATIO = 24, 1.5
MORE_PROBES, MORE_RATIO = 1.25, 1.1
#: Share of the true neighbours to reach, and the most queries that it is measured on.
RECALL, TRIALS = 0.95, 256
BLOCK_ROWS = 4096


@dataclass
class Lists:
    """Unit centroids of the posting lists, and the graph over them."""

    centroids: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    def near(self, vectors: np.ndarray, most: int, ratio: float) -> list[np.ndarray]:
        """Lists of each unit vector, nearest first: at most ``most``, none beyond ``ratio`` times the nearest distance."""
        n, size = len(vectors), len(self.centroids)
        if ratio == np.inf and most >= size:
            return [np.arange(size, dtype=np.int32)] * n
        beam = min(size, max(BEAM, most))
        likeness = np.full((n, size), -np.inf, np.float32)
        likeness[:, self.entries] = vectors @ self.centroids[self.entries].T
        open_, rows = np.ones((n, size), bool), np.arange(n)
        while len(rows):
            known = likeness[rows]
            bar = np.partition(known, size - beam, axis=1)[:, size - beam]
            known[~open_[rows]] = -np.inf
            at = known.argmax(axis=1)
            going = (known[np.arange(len(rows)), at] >= bar) & (known[np.arange(len(rows)), at] > -np.inf)
            rows, at = rows[going], at[going]
            open_[rows, at] = False
            reached = self.links[at]
            likeness[rows[:, None], reached] = np.einsum("nd,nld->nl", vectors[rows], self.centroids[reached])
        order = np.argsort(-likeness, axis=1, kind="stable")[:, :most]
        distance = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(likeness, order, axis=1), 0))
        return [o[d <= ratio * d[0] + 1e-6] for o, d in zip(order.astype(np.int32), distance)]


def _unit(vectors: Iterable) -> np.ndarray:
    rows = np.stack(list(vectors)).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def build_lists(sample: np.ndarray, lists: int, rounds: int = 12, seed: int = 5) -> Lists:
    """Balanced spherical k-means: a list that has grown too long seems further away."""
    unit = (sample / np.linalg.norm(sample, axis=1, keepdims=True)).astype(np.float32)
    lists = max(1, min(lists, len(unit)))
    rng = np.random.default_rng(seed)
    centroids = unit[np.sort(rng.choice(len(unit), lists, replace=False))]
    sizes = np.full(lists, len(unit) / lists)
    for _ in range(rounds):
        own = (unit @ centroids.T - BALANCE * np.float32(sizes * lists / len(unit))).argmax(axis=1)
        sizes = np.bincount(own, minlength=lists).astype(float)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, unit)
        empty = sizes == 0
        sums[empty] = unit[rng.choice(len(unit), int(empty.sum()))]
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(lengths > 0, sums / np.maximum(lengths, 1e-12), centroids).astype(np.float32)
    links = np.argsort(-(centroids @ centroids.T), axis=1, kind="stable")[:, : LINKS + 1]
    return Lists(centroids, links, np.arange(0, lists, max(1, int(lists**0.5))))


def _lists_of(vector: Column, lists: Lists, most: int, ratio: float) -> Column:
    @F.pandas_udf("array<int>")
    def near(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in batches:
            found: list[np.ndarray] = []
            for at in range(0, len(series), 1000):
                found += lists.near(_unit(series.iloc[at : at + 1000]).astype(np.float32), most, ratio)
            yield pd.Series(found)

    return near(vector)


def true_neighbours(vectors: DataFrame, trials: list[list[float]], sample: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of trials and, beside each, one of the ``k`` vectors nearest to it among all others.

    ``sample`` is a part of ``vectors``. None of the nearest is further away than those
    of the sample, so only vectors within that distance leave their partition.
    """
    asked, most = _unit(trials), min(k + 1, len(sample))
    # Sums may differ in their last bits from one machine to another.
    bar = np.partition(asked @ _unit(sample).T, -most, axis=1)[:, [-most]] - 1e-9

    def within(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                score = asked @ _unit(batch["embedding"]).T
                own = min(k + 1, len(batch))
                best = np.argpartition(-score, own - 1, axis=1)[:, :own]
                trial, place = np.nonzero(np.take_along_axis(score, best, axis=1) >= bar)
                at = best[trial, place]
                yield pd.DataFrame({"trial": trial, "score": score[trial, at], "embedding": batch["embedding"].to_numpy()[at]})

    kind = vectors.schema["embedding"].dataType.simpleString()
    found = vectors.select("embedding").mapInPandas(within, f"trial int, score double, embedding {kind}")
    nearest_first = Window.partitionBy("trial").orderBy(F.desc("score"))
    rows = found.withColumn("_n", F.row_number().over(nearest_first)).where(F.col("_n") <= k + 1).orderBy("trial", "_n").collect()
    others: dict[int, list] = {}
    for r in rows:
        if r["embedding"] != trials[r["trial"]]:
            others.setdefault(r["trial"], []).append(r["embedding"])
    pairs = [(trial, v) for trial, own in others.items() for v in own[:k]]
    return np.array([t for t, _ in pairs], int), np.array([v for _, v in pairs])


def search_limits(lists: Lists, trials: list[list[float]], trial: np.ndarray, neighbours: np.ndarray) -> tuple[int, float]:
    """How many lists to search, and up to which ratio, to reach ``RECALL`` of the neighbours: all lists if need be."""
    most, ratio = PROBES, PROBE_RATIO
    if not len(trial):
        return most, ratio
    asked = _unit(trials).astype(np.float32)
    homes = lists.near(_unit(neighbours).astype(np.float32), COPIES, COPY_RATIO)
    while True:
        searched = lists.near(asked, most, ratio)
        if np.mean([np.isin(home, searched[t]).any() for t, home in zip(trial, homes)]) >= RECALL:
            return most, ratio
        if most >= len(lists.centroids):
            return most, np.inf
        most, ratio = int(most * MORE_PROBES), ratio * MORE_RATIO


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding of the vectors that have a direction: not null or zero, all components finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def _compare(k: int):
    """Best ``k`` of a block of listed vectors for each of a block of queries."""

    def compare(queries: pd.DataFrame, listed: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(listed):
            return pd.DataFrame({"query": [], "ids": [], "score": []})
        a, b = (np.stack(x.to_list()).astype(np.float64) for x in (queries["asked"], listed["embedding"]))
        score = a @ b.T / (np.linalg.norm(a, axis=1)[:, None] * np.linalg.norm(b, axis=1))
        first = np.array([ids[0] for ids in listed["ids"]])
        best = np.stack([np.lexsort((first, -row))[:k] for row in score])
        return pd.DataFrame({
            "query": np.repeat(queries["query"].to_numpy(), best.shape[1]),
            "ids": listed["ids"].to_numpy()[best.ravel()], "score": np.take_along_axis(score, best, axis=1).ravel()})

    return compare


def _blocks(rows: DataFrame, name: str) -> DataFrame:
    """How many blocks of at most about ``BLOCK_ROWS`` rows each list needs."""
    return rows.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest vectors found for each query, itself left out.

    ``queries`` has rows of ``vectors``. Ties go to the smaller vec_id. Vectors of
    another dimension than most in the sample, like unusable ones, take no part.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    usable_rows = usable(vectors)
    # Of equal vectors only the k + 1 smallest ids can be among anyone's k nearest.
    ranked = usable_rows.distinct().withColumn(
        "_n", F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))).where(F.col("_n") <= k + 1)
    distinct = ranked.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).checkpoint()
    sample = [r[0] for r in distinct.orderBy(F.xxhash64("embedding"), F.col("ids")[0]).limit(SAMPLE).select("embedding").collect()]
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not sample:
        return empty
    dimension = max({len(v) for v in sample}, key=[len(v) for v in sample].count)
    distinct = distinct.where(F.size("embedding") == dimension)
    fitted = np.array([v for v in sample if len(v) == dimension])
    lists = build_lists(fitted, min(MAX_LISTS, -(-distinct.count() // LIST_ROWS)))

    asked = usable(queries).where(F.size("embedding") == dimension)
    searched = asked.groupBy("embedding").agg(F.min("vec_id").alias("query"))
    trials = [r[0] for r in searched.orderBy(F.xxhash64("embedding"), "query").limit(TRIALS).select("embedding").collect()]
    if not trials:
        return empty
    most, ratio = search_limits(lists, trials, *true_neighbours(distinct, trials, fitted, k))
    listed = distinct.select(
        "embedding", "ids", F.explode(_lists_of(F.col("embedding"), lists, COPIES, COPY_RATIO)).alias("list")).checkpoint()
    probes = searched.select(
        F.col("embedding").alias("asked"), "query", F.explode(_lists_of(F.col("embedding"), lists, most, ratio)).alias("list")).checkpoint()
    # One row per list, at most MAX_LISTS.
    blocks = F.broadcast(_blocks(listed, "_listed").join(_blocks(probes, "_probes"), "list"))
    spread = lambda rows, own, other, own_n, other_n, key: rows.join(blocks, "list").withColumns({
        own: F.pmod(F.xxhash64(key), F.col(own_n)).cast("int"),
        other: F.explode(F.sequence(F.lit(0), F.col(other_n) - 1))}).drop("_listed", "_probes")
    left = spread(probes, "_q", "_v", "_probes", "_listed", "query")
    right = spread(listed, "_v", "_q", "_listed", "_probes", "ids")
    keys = ["list", "_q", "_v"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        _compare(k + 1), "query long, ids array<long>, score double")
    nearest_first = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    # A vector listed twice is compared twice; the last bit of its score may differ.
    each = found.select("query", "score", F.explode("ids").alias("vec_id")).groupBy("query", "vec_id").agg(
        F.max("score").alias("score"))
    best = each.withColumn("_n", F.row_number().over(nearest_first)).where(F.col("_n") <= k + 1).groupBy("query").agg(
        F.array_sort(F.collect_list(F.struct("_n", "vec_id", "score"))).alias("_best"))
    answers = searched.join(best, "query").select(F.col("embedding").alias("_asked"), "_best")
    own = asked.select(F.col("vec_id").alias("query_id"), "embedding").distinct().join(
        answers, F.col("embedding") == F.col("_asked"))
    others = F.slice(F.filter("_best", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return own.select("query_id", F.posexplode(others).alias("_rank", "_hit")).select(
        "query_id", (F.col("_rank") + 1).alias("rank"), F.col("_hit.vec_id").alias("vec_id"), F.col("_hit.score").alias("score"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all."""
    vectors = read(spark, root, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))
