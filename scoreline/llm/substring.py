"""Removal of passages that occur more than once anywhere, found window by window.

A passage counts as repeated if a window of 35 consecutive words occurs at two places.
Only few windows do, so a count-min sketch picks the ones worth an exact look:

1. Every window is represented by the smallest hash among the 16-word grams in it.
   Equal windows have equal representatives, and neighbouring windows mostly share
   one, so counting representatives instead of windows loses no repeat and is some
   ten times cheaper. Each partition counts its own in a sketch; the merged sketches
   never underestimate.
2. A second pass over the texts hashes the windows whose representative is estimated
   to recur, and groups exactly those by a 128-bit hash.
3. Words covered by a repeated window are cut from the texts.

The merged sketch is a bitmap of fixed size, so it can be sent to every executor. On
far larger inputs it fills up and lets more windows through to the exact step; the
result stays the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.llm.tables import read

WINDOW = 35
GRAM = 16
SPAN = WINDOW - GRAM + 1  # grams in a window
SKETCH_BITS = 27  # cells in each of the sketch's two rows, as a power of two
BLOCK_BITS = 16
TEXT_BLOCK = 1 << 17  # words hashed at a time
PLACE_BITS = 18  # room for a word's place in its block
ROWS = 2


class _Rolling:
    """Hashes of any stretch of a byte string, from running sums modulo 2^64."""

    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        self.value = rng.integers(0, 1 << 64, 256, np.uint64)
        self.base = int(rng.integers(0, 1 << 61)) * 8 + 5
        self.power, self.inverse = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def stretches(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self.power) <= len(text):
            bases = np.array([[self.base], [pow(self.base, -1, 1 << 64)]], np.uint64)
            steps = np.repeat(bases, 2 * len(text) + 2, axis=1)
            steps[:, 0] = 1
            self.power, self.inverse = np.cumprod(steps, axis=1)
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(self.value[text] * self.power[: len(text)], out=sums[1:])
        out = (sums[ends] - sums[starts]) * self.inverse[starts]
        out ^= out >> np.uint64(32)
        return out * np.uint64(0x9E3779B97F4A7C15)


_HASHES = [_Rolling(seed) for seed in (1, 2)]


def _blocks(text: str) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Parts of a text whose windows are all its windows: first word, bytes, and each word's start and end."""
    words = text.encode().split()
    for first in range(0, len(words) - WINDOW + 1, TEXT_BLOCK):
        part = np.frombuffer(b" ".join(words[first : first + TEXT_BLOCK + WINDOW - 1]), np.uint8)
        gaps = np.flatnonzero(part == 32)
        yield first, part, np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(part)]])


def _representatives(part: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the grams that represent windows, and for each window which of these is its own.

    Of equal hashes the leftmost counts, so a representative has the same place in equal windows.
    """
    grams = _HASHES[0].stretches(part, starts[: len(starts) - GRAM + 1], ends[GRAM - 1 :])
    place = np.uint64((1 << PLACE_BITS) - 1)
    least = grams & ~place | np.arange(len(grams), dtype=np.uint64)
    reach = 1
    while 2 * reach <= SPAN:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < SPAN:
        least = np.minimum(least[: reach - SPAN], least[SPAN - reach :])
    at = (least & place).astype(np.int64)
    new = np.concatenate([[True], at[1:] != at[:-1]])
    return grams[at[new]] & ~place, np.cumsum(new) - 1


def _cells(hashes: np.ndarray) -> np.ndarray:
    """A cell in each row of the sketch, numbered through."""
    shift = np.uint64(64 - SKETCH_BITS)
    second = (hashes * np.uint64(0xD6E8FEB86659FD93)) >> shift
    return np.stack([hashes >> shift, second + np.uint64(1 << SKETCH_BITS)]).astype(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition's sketch, as the used cells of each block; a cell counted more than once stands there twice."""
    seen = np.empty(0, np.int64)
    for batch in batches:
        found = [
            _cells(_representatives(part, starts, ends)[0]).ravel()
            for text in batch.column("text").to_pylist() for _, part, starts, ends in _blocks(text or "")]
        cells = np.sort(np.concatenate([seen, *found]))
        seen = cells[: 2] if len(cells) < 3 else cells[np.concatenate([[True, True], cells[2:] != cells[:-2]])]
    blocks, first = np.unique(seen >> BLOCK_BITS, return_index=True)
    parts = np.split((seen & (1 << BLOCK_BITS) - 1).astype("<u2"), first[1:]) if len(blocks) else []
    yield pa.RecordBatch.from_arrays(
        [pa.array(blocks, pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], ["block", "cells"])


def _merge(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One block of all sketches together: a bit per cell that was counted more than once."""
    count = np.zeros(1 << BLOCK_BITS, np.uint8)
    for part in parts:
        for cells in part["cells"]:
            count = np.minimum(count + np.bincount(np.frombuffer(cells, "<u2"), minlength=len(count)), 2).astype(np.uint8)
    yield pd.DataFrame({"block": [key[0]], "bits": [np.packbits(count > 1).tobytes()]})


def recurring_cells(docs: DataFrame) -> np.ndarray:
    """Bitmap of the sketch cells counted more than once over all texts."""
    sketches = docs.select("text").mapInArrow(_sketch, "block int, cells binary")

    def merge(key: tuple, parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _merge(key, parts)

    bits = np.zeros((ROWS << SKETCH_BITS - BLOCK_BITS, (1 << BLOCK_BITS) // 8), np.uint8)
    for row in sketches.groupBy("block").applyInPandas(merge, "block int, bits binary").collect():
        bits[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _likely_repeats(text: str, bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Two hashes and the first word of every window whose representative is estimated to recur."""
    for first, part, starts, ends in _blocks(text):
        hashes, own = _representatives(part, starts, ends)
        cells = _cells(hashes)
        at = np.flatnonzero((bits[cells >> 3] >> (7 - (cells & 7)) & 1).all(axis=0)[own])
        if len(at):
            one, two = (h.stretches(part, starts[at], ends[at + WINDOW - 1]) for h in _HASHES)
            yield one, two, at + first


def repeated_windows(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash and the first words (array of int arrays) of each document's repeated windows.

    A window that a batch of documents holds twice is settled there and then: the
    batch passes on a single witness of it. So however common a passage is, few rows
    of it meet in one task.
    """
    bits = docs.sparkSession.sparkContext.broadcast(recurring_cells(docs))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, of = [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                for windows in _likely_repeats(text or "", bits.value):
                    found.append(windows)
                    of.append(np.full(len(windows[0]), i))
            if not found:
                continue
            one, two, at = (np.concatenate(x) for x in zip(*found))
            of = np.concatenate(of)
            order = np.lexsort((two, one))
            one, two, at, of = one[order], two[order], at[order], of[order]
            new = np.concatenate([[True], (one[1:] != one[:-1]) | (two[1:] != two[:-1])])
            again = ~new | np.concatenate([~new[1:], [False]])
            settled = np.flatnonzero(again)
            settled = settled[np.lexsort((at[settled], of[settled]))]
            docs_settled, first = np.unique(of[settled], return_index=True)
            lists = [p.astype("<i4").tobytes() for p in np.split(at[settled], first[1:])] if len(first) else []
            at = np.where(again, -1, at)  # a witness has no place of its own
            rows = np.concatenate([of[new], docs_settled])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(rows)), batch.column("text_hash").take(pa.array(rows)),
                pa.array(np.concatenate([one[new].view(np.int64), docs_settled])),
                pa.array(np.concatenate([two[new].view(np.int64), np.arange(len(lists))])),
                pa.array(np.concatenate([at[new], np.full(len(lists), -1)]), pa.int32()),
                pa.array([None] * int(new.sum()) + lists, pa.binary()),
            ], ["doc_id", "text_hash", "one", "two", "at", "settled"])

    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    kind = keyed.schema["doc_id"].dataType.simpleString()
    windows = keyed.mapInArrow(
        candidates, f"doc_id {kind}, text_hash long, one long, two long, at int, settled binary")
    same = Window.partitionBy("one", "two", F.col("settled").isNull())
    repeated = windows.withColumn("n", F.count(F.lit(1)).over(same)).where(
        F.col("settled").isNotNull() | (F.col("n") > 1) & (F.col("at") >= 0))
    # Sets, as repeated rows find the same windows again.
    return repeated.groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.when(F.col("settled").isNull(), F.col("at"))).alias("starts"),
        F.collect_set("settled").alias("settled"))


def _cut(text: str | None, starts: list[np.ndarray]) -> tuple[int, int, str, str | None]:
    """Words, removed words, hash of the kept words and the remaining text."""
    words = (text or "").encode().split()
    edges = np.zeros(len(words) + 1, np.int64)
    for at in starts:
        np.add.at(edges, at, 1)
        np.add.at(edges, at + WINDOW, -1)
    gone = np.cumsum(edges)[:-1] > 0
    removed = int(gone.sum())
    kept = b" ".join([w for w, g in zip(words, gone) if not g] if removed else words)
    return len(words), removed, hashlib.sha256(kept).hexdigest(), kept.decode() if removed else text


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and a struct ``_cut``: n_words, n_removed, kept_sha256.

    Texts that lose words come back with single spaces between the kept ones; others
    stay as they are. A null text has no words. Rows that are repeated count as
    documents of their own, so their windows are repeated too.
    """
    found = repeated_windows(docs).withColumnsRenamed(
        {"doc_id": "_found_id", "text_hash": "_found_hash", "starts": "_starts", "settled": "_settled"})
    joined = docs.withColumn("_text_hash", F.xxhash64("text")).join(
        found, F.col("doc_id").eqNullSafe(F.col("_found_id")) & (F.col("_text_hash") == F.col("_found_hash")), "left")

    @F.pandas_udf("n_words long, n_removed long, kept_sha256 string, text string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, starts, settled in batches:
            rows = [
                _cut(t, [] if s is None else [np.asarray(s, np.int64), *(np.frombuffer(x, "<i4") for x in p)])
                for t, s, p in zip(texts, starts, settled)]
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256", "text"])

    done = joined.withColumn("_done", cut("text", "_starts", "_settled"))
    return done.select(
        *[F.col("_done.text").alias(c) if c == "text" else F.col(c) for c in docs.columns],
        F.struct("_done.n_words", "_done.n_removed", "_done.kept_sha256").alias("_cut"))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many stand in repeated passages, and a hash of the others."""
    return without_repeated_passages(read(spark, root, "documents").select("doc_id", "text")).select("doc_id", "_cut.*")
