"""Phrases of a language whose words stand together more often than their own frequencies suggest.

Most word sequences of a corpus occur once, and counting all of them exactly would cost
many times the corpus. So candidates are found first:

1. The sequences of up to three words are split by hash into buckets, and each bucket
   keeps a Misra-Gries summary, merged from those that tasks make of their own texts.
   It has more counters than the bucket's occurrences divided by the threshold, so
   every sequence as frequent as that keeps a counter.
2. A second pass over the texts counts exactly the sequences that are left.

What is left is handed to the second pass as a filter of fixed size. On inputs of many
terabytes it fills up and more sequences are counted exactly, with the same result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.llm.tables import largest_per_group, read
from scoreline.session import checkpoint_dir

MAX_WORDS = 3
MIN_COUNT = 10
CONTAINED_PERCENT = 50
TOP = 2000

END = b"A"  # ends a piece of text; words have no capital letters
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + END * 10)
GAP = re.compile(b"[ A]")
SLICE = 1 << 20  # bytes of text whose words are held at a time
CACHED_WORDS = 200_000
HELD = 1 << 22  # hashes a task holds before it summarises them
BUCKET_BYTES = 1 << 23  # text per bucket
MAX_BUCKET_BITS = 18
KEY_BITS = 32  # of a hash within its bucket
FILTER_BITS = 28


class _Words:
    """Numbers for the words met so far; 0 ends a piece. Words keep their number within a batch of texts."""

    def __init__(self):
        self.ids = {END: 0}
        self.names = [END]
        self.hashes = np.zeros(1, np.uint64)

    def slices(self, texts: list[str]) -> Iterator[tuple[np.ndarray, int]]:
        """Word numbers of all texts, slice by slice. The first few repeat the end of the slice before; their number comes along."""
        if len(self.names) > CACHED_WORDS:
            self.__init__()
        data = END.join(t.encode().translate(PLAIN) for t in texts)
        at, before = 0, np.empty(0, np.int64)
        while at < len(data):
            gap = GAP.search(data, at + SLICE)
            end = gap.start() if gap else len(data)
            words = data[at:end].replace(END, b" A ").split()
            for word in set(words).difference(self.ids):
                self.ids[word] = len(self.names)
                self.names.append(word)
            new = [xxhash.xxh64_intdigest(w) for w in self.names[len(self.hashes) :]]
            self.hashes = np.concatenate([self.hashes, np.array(new, np.uint64)])
            ids = np.concatenate([before, np.fromiter(map(self.ids.__getitem__, words), np.int64, len(words))])
            yield ids, len(before)
            at, before = end, ids[max(0, len(ids) - MAX_WORDS + 1) :]


def _sequences(words: _Words, texts: list[str], lang: str) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Hashes and places of the sequences of each length, with the word numbers that the places refer to."""
    seed = np.uint64(xxhash.xxh64_intdigest(lang, seed=1))
    for ids, old in words.slices(texts):
        own, within = words.hashes[ids], ids > 0
        hashes = np.full(len(ids), seed)
        whole = np.ones(len(ids), bool)
        for n in range(1, MAX_WORDS + 1):
            size = len(ids) - n + 1
            if size <= 0:
                break
            hashes = (hashes[:size] ^ own[n - 1 :]) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(32)
            hashes *= np.uint64(0xD6E8FEB86659FD93)
            whole = whole[:size] & within[n - 1 :]
            at = np.flatnonzero(whole)
            at = at[at > old - n]
            yield hashes[at], at, ids, n


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[str]]]:
    rows = pd.DataFrame({"lang": batch.column("lang").to_pylist(), "text": batch.column("text").to_pylist()})
    for lang, group in rows.groupby("lang"):
        yield lang, group["text"].tolist()


def _merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of equal keys, in order of the keys."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first)


def _cells(keys: np.ndarray, bits: int) -> np.ndarray:
    """Two cells of the filter per key, within the 2**``bits`` cells of its bucket."""
    spread = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return np.stack([spread >> np.uint64(64 - bits), (spread >> np.uint64(32 - bits)) & np.uint64((1 << bits) - 1)]).astype(np.int64)


def frequent_filter(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[np.ndarray, int]:
    """Bitmap that holds every sequence occurring ``min_count`` times in its language, few others, and the bucket bits.

    ``docs`` has lang and text without nulls.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MAX_BUCKET_BITS, max(4, (size // BUCKET_BYTES).bit_length()))
    block = FILTER_BITS - bits

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task's counts by bucket. They need not go beyond the threshold, nor do they fall short of it."""
        words, held, n = _Words(), [], 0

        def settled() -> pa.RecordBatch:
            keys = np.sort(np.concatenate(held))
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            counts = np.minimum(np.diff(np.append(first, len(keys))), min(min_count, 255)).astype(np.uint8)
            keys = keys[first]
            buckets, at = np.unique(keys >> np.uint64(KEY_BITS), return_index=True)
            # Keys are stored byte by byte: the upper bytes of sorted keys are nearly constant and compress away.
            parts = [(k.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), c.tobytes(), int(c.sum()))
                     for k, c in zip(np.split(keys, at[1:]), np.split(counts, at[1:]))]
            return pa.RecordBatch.from_arrays([
                pa.array(buckets.astype(np.int32)), pa.array([p[0] for p in parts], pa.binary()),
                pa.array([p[1] for p in parts], pa.binary()), pa.array([p[2] for p in parts], pa.int64()),
            ], ["bucket", "keys", "counts", "mass"])

        for batch in batches:
            for lang, texts in _by_language(batch):
                for hashes, *_ in _sequences(words, texts, lang):
                    held.append(hashes >> np.uint64(64 - KEY_BITS - bits))
                    n += len(hashes)
                    if n >= HELD:
                        yield settled()
                        held, n = [], 0
        if n:
            yield settled()

    def merge(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The Misra-Gries summary of a bucket, as the filter cells of what may reach the threshold."""
        keys, counts, taken, waiting, more = np.empty(0, np.uint32), np.empty(0, np.int64), 0, [], 0
        capacity = 0

        def settle() -> None:
            nonlocal keys, counts, taken, more
            keys, counts = _merge(np.concatenate([keys, *(k for k, _ in waiting)]),
                                  np.concatenate([counts, *(c for _, c in waiting)]))
            waiting.clear()
            more = 0
            if len(keys) > capacity:
                least = np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1]
                keep = counts > least
                keys, counts, taken = keys[keep], counts[keep] - least, taken + int(least)

        for part in parts:
            for packed, few, mass in zip(part["keys"], part["counts"], part["total"]):
                capacity = int(mass) // min_count + 1
                waiting.append((np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel(),
                                np.frombuffer(few, np.uint8).astype(np.int64)))
                more += len(few)
                if more > 4 * capacity:
                    settle()
        settle()
        cells = np.zeros(1 << block, np.uint8)
        cells[_cells(keys[counts + taken >= min_count], block)] = 1
        yield pd.DataFrame({"bucket": [key[0]], "cells": [np.packbits(cells).tobytes()]})

    parts = docs.select("lang", "text").mapInArrow(summaries, "bucket int, keys binary, counts binary, mass long")
    parts = parts.withColumn("total", F.sum("mass").over(Window.partitionBy("bucket"))).drop("mass")
    found = np.zeros((1 << bits, (1 << block) // 8), np.uint8)
    for row in parts.groupBy("bucket").applyInPandas(merge, "bucket int, cells binary").toLocalIterator():
        found[row["bucket"]] = np.frombuffer(row["cells"], np.uint8)
    return found.ravel(), bits


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """lang, phrase and n of all sequences of up to ``MAX_WORDS`` words that occur ``min_count`` times in their language.

    A row without a phrase holds the number of all words of its language.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    found, bits = frequent_filter(docs, min_count)
    frequent = docs.sparkSession.sparkContext.broadcast(found)
    block = FILTER_BITS - bits

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words()
        for batch in batches:
            for lang, texts in _by_language(batch):
                total = 0
                for hashes, at, ids, n in _sequences(words, texts, lang):
                    if n == 1:
                        total += len(at)
                    keys = hashes >> np.uint64(64 - KEY_BITS - bits)
                    cells = _cells(keys & np.uint64((1 << KEY_BITS) - 1), block)
                    cells += (keys >> np.uint64(KEY_BITS)).astype(np.int64) << block
                    at = at[(frequent.value[cells >> 3] >> (7 - (cells & 7)) & 1).all(axis=0)]
                    code = ids[at]
                    for k in range(1, n):
                        if k > 1:
                            code = np.unique(code, return_inverse=True)[1]
                        code = code * len(words.names) + ids[at + k]
                    _, first, counts = np.unique(code, return_index=True, return_counts=True)
                    named = [map(words.names.__getitem__, ids[at[first] + k].tolist()) for k in range(n)]
                    phrases = pa.array(list(map(b" ".join, zip(*named))), pa.binary()).cast(pa.string())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(first), pa.string()), phrases, pa.array(counts, pa.int64())], ["lang", "phrase", "n"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang]), pa.array([None], pa.string()), pa.array([total], pa.int64())], ["lang", "phrase", "n"])

    return docs.mapInArrow(counted, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(
        F.sum("n").alias("n")).where(F.col("phrase").isNull() | (F.col("n") >= min_count))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    A phrase found a times is cut where its parts, found l and r times, explain it best;
    its score is a*a / (l*r) in millionths. Phrases that stand at least every second time
    inside the same longer one are left out. Null languages count as ``und``, null texts
    as empty; repeated rows count each.
    """
    checkpoint_dir(docs.sparkSession)
    counts = phrase_counts(docs, min_count).checkpoint()
    found = counts.where(F.col("phrase").isNotNull())
    size = F.size(F.split("phrase", " "))
    candidates = found.withColumnRenamed("n", "a").withColumn("_size", size).where(F.col("_size") > 1)

    longer = candidates.where(F.col("_size") > 2).withColumn("_words", F.split("phrase", " "))
    parts = F.flatten(F.transform(F.sequence(F.lit(2), F.col("_size") - 1), lambda n: F.transform(
        F.sequence(F.lit(1), F.col("_size") - n + 1), lambda i: F.array_join(F.slice("_words", i, n), " "))))
    inside = longer.select("lang", F.explode(parts).alias("phrase"), "a").groupBy("lang", "phrase").agg(
        F.max("a").alias("_longer"))
    kept = candidates.join(inside, ["lang", "phrase"], "left").where(
        F.col("_longer").isNull() | (100 * F.col("_longer") < CONTAINED_PERCENT * F.col("a")))

    cut = kept.withColumn("_cut", F.explode(F.sequence(F.lit(1), F.col("_size") - 1))).withColumn(
        "_first", F.expr("substring_index(phrase, ' ', _cut)")).withColumn(
        "_rest", F.expr("substring(phrase, length(_first) + 2)"))
    cut = cut.join(found.select("lang", F.col("phrase").alias("_first"), F.col("n").alias("l")), ["lang", "_first"]).join(
        found.select("lang", F.col("phrase").alias("_rest"), F.col("n").alias("r")), ["lang", "_rest"])
    wide = "decimal(16, 0)"  # products of two counts and a million fit into 38 digits
    score = F.expr(f"(cast(a AS {wide}) * cast(a AS {wide}) * 1000000) div (cast(l AS {wide}) * cast(r AS {wide}))")
    scored = cut.withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "_cut", "a", "l", "r")).alias("_best")).select("lang", "phrase", "_best.*")
    best = largest_per_group(scored, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], top, "rank")
    totals = counts.where(F.col("phrase").isNull()).drop("phrase")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 most telling phrases of each language of ``documents``."""
    return collocations(read(spark, root, "documents"))
