"""Packing of tokenised documents into as few fixed-size sequences as possible.

Linear grouping: the long pieces, sorted by length, are cut into groups of equal
cardinality and rounded up to the longest of their group, which leaves few sizes.
Configurations of these sizes fill the sequences; then each place gets an actual
piece of its group, and short pieces go to the fullest sequence that takes them.

A length is a whole number up to the capacity, so the plan is made on the count of
pieces per length alone: one driver-side table of bounded size, however many
documents there are. Equal sequences are handled as one run. The pieces then look up
their place by their length and their number among the pieces of that length.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scoreline.llm.tables import read
from scoreline.session import checkpoint_dir

CAPACITY = 2048
GROUPS = 1000
LONG_SHARE = 3  # pieces over 1/3 of the capacity are grouped and configured
END_OF_TEXT = b"\0\0\0\0"
CACHED_WORDS = 1_000_000
PIECE = "array<struct<piece: int, start: long, length: long, ids_crc32: long>>"


class WordEncoder:
    """Token ids of whole texts for byte-level vocabularies that never join tokens across white space.

    Each word is encoded once and remembered as packed 32-bit ids, up to
    ``CACHED_WORDS`` words at a time. Full stops and commas after a word, and capital
    A-Z, make no difference to the rest of it, so those forms share the work.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: bytes) -> bytes:
        """Ids of a word not seen before."""
        low = word.lower()
        core = low.rstrip(b".,")
        if core != word and core:
            if (ids := self.known.get(core)) is None:
                ids = self.known[core] = self._word(core)
            end = low[len(core) :]
            if not end:
                return ids
            if core.decode()[-1].lower().isalpha():
                if (mark := self.known.get(end)) is None:
                    mark = self.known[end] = self._whole(end.decode())
                return ids + mark
            return self._whole(word.decode())
        text = word.decode()
        if text.isascii() and text.isalpha():  # one token run, spelt the same in the vocabulary
            return array("I", [t.id for t in self.model.tokenize(text)]).tobytes()
        return self._whole(text)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            words = text.encode().split()
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            for word in set(words).difference(self.known):
                self.known[word] = self._word(word)
            yield b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    """One encoder per Python worker, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    return WordEncoder(definition)


def pieces_of(text: Column, definition: str, capacity: int = CAPACITY) -> Column:
    """Array of a text's pieces of at most ``capacity`` ids, the closing id 0 included. Null counts as empty."""

    @F.pandas_udf(PIECE)
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in batches:
            rows = []
            for ids in _encoder(definition).encode([t or "" for t in series]):
                ids += END_OF_TEXT
                rows.append([
                    {"piece": i, "start": at // 4, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                    for i, at in enumerate(range(0, len(ids), 4 * capacity)) for part in [ids[at : at + 4 * capacity]]])
            yield pd.Series(rows)

    return cut(text)


class _Plan:
    """Runs of equal sequences, and the places taken in them."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = dict(counts)
        self.next = dict.fromkeys(counts, 0)
        self.free: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room: (first sequence, how many)
        self.sequences = 0
        self.places: list[tuple[int, int, int, int, int, int]] = []

    def open(self, bins: int) -> int:
        self.sequences += bins
        return self.sequences - bins

    def put(self, length: int, each: int, first: int, bins: int, room: int) -> int:
        """Put ``each`` pieces of a length into every one of ``bins`` sequences; returns the room left in each."""
        self.places.append((length, self.next[length], each * bins, each, first, self.capacity - room))
        self.next[length] += each * bins
        self.left[length] -= each * bins
        return room - each * length


def _configurations(sizes: list[int], counts: list[int], capacity: int) -> Iterator[tuple[dict[int, int], int]]:
    """Configurations (group -> pieces in a sequence) with how often to use each, until all groups are spent.

    Each takes the largest size left and the mix of other sizes that fills the
    rest best. It is used until one of its groups runs short.
    """
    counts = list(counts)
    for g, size in enumerate(sizes):
        while counts[g]:
            room = capacity - size
            counts[g] -= 1
            reach = np.full(room + 1, -1)  # the group whose piece completes a sum; -2 for the empty sum
            reach[0] = -2
            for k in range(g, len(sizes)):
                for _ in range(min(counts[k], room // sizes[k])):
                    sums = np.flatnonzero(reach[: room + 1 - sizes[k]] != -1) + sizes[k]
                    sums = sums[reach[sums] == -1]
                    if not len(sums):
                        break
                    reach[sums] = k
            counts[g] += 1
            mix = {g: 1}
            at = int(np.flatnonzero(reach != -1)[-1])
            while reach[at] >= 0:
                k = int(reach[at])
                mix[k] = mix.get(k, 0) + 1
                at -= sizes[k]
            times = max(1, min(counts[k] // n for k, n in mix.items()))
            for k, n in mix.items():
                counts[k] -= n * times
            yield mix, times


def plan(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts`` pieces of each length.

    A row (length, first, pieces, each, sequence, offset) takes the pieces numbered
    from ``first``: ``each`` of them go to ``sequence``, from ``offset`` on, the next
    ``each`` to the sequence after it, and so on.
    """
    out = _Plan(counts, capacity)
    long = sorted((n for n in counts if n * LONG_SHARE > capacity), reverse=True)
    per_group = max(1, -(-sum(counts[n] for n in long) // groups))
    queues: list[list[list[int]]] = []  # per group: [length, pieces], longest first
    space = 0
    for length in long:
        rest = counts[length]
        while rest:
            if not space:
                queues.append([])
                space = per_group
            taken = min(rest, space)
            queues[-1].append([length, taken])
            rest, space = rest - taken, space - taken
    sizes = [q[0][0] for q in queues]
    for mix, times in _configurations(sizes, [sum(n for _, n in q) for q in queues], capacity):
        while times:  # as many sequences at once as get pieces of the same actual lengths
            bins = min(times, *(max(1, queues[g][0][1] // n) for g, n in mix.items()))
            first, room = out.open(bins), capacity
            for g, n in mix.items():
                while n:
                    run = queues[g][0]
                    each = min(n, run[1] // bins)
                    room = out.put(run[0], each, first, bins, room)
                    run[1] -= each * bins
                    n -= each
                    if not run[1]:
                        queues[g].pop(0)
            out.free[room].append((first, bins))
            times -= bins
    for length in sorted((n for n in counts if n * LONG_SHARE <= capacity), reverse=True):
        while out.left[length]:
            room = next((r for r in range(length, capacity + 1) if out.free[r]), None)
            if room is None:
                bins = max(1, out.left[length] // (capacity // length))
                out.free[capacity].append((out.open(bins), bins))
                continue
            first, bins = out.free[room].pop()
            each = min(room // length, out.left[length])
            used = min(bins, out.left[length] // each)
            out.free[out.put(length, each, first, used, room)].append((first, used))
            if used < bins:
                out.free[room].append((first + used, bins - used))
    return out.places


def pack(docs: DataFrame, definition: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset in that sequence."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    pieces = docs.select("doc_id", F.inline(pieces_of(F.col("text"), definition, capacity))).withColumn(
        "_part", F.spark_partition_id()).checkpoint()
    # Number the pieces of each length: within a partition first, so that no common length meets in one task.
    per_part = pieces.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n")).checkpoint()
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_part")) - F.col("_n")
    order = Window.partitionBy("length", "_part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = pieces.withColumn("_row", F.row_number().over(order)).join(
        per_part.select("length", "_part", before.alias("_before")), ["length", "_part"]
    ).withColumn("_number", F.col("_before") + F.col("_row") - 1)
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    places = spark.createDataFrame(
        plan(counts, capacity), "_length long, _first long, _pieces long, _each long, _sequence long, _offset long")
    nth = F.col("_number") - F.col("_first")
    # The places depend on the lengths that occur, at most ``capacity``, not on the number of pieces.
    return numbered.join(
        F.broadcast(places), (F.col("length") == F.col("_length")) & (nth >= 0) & (nth < F.col("_pieces"))
    ).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"),
        (F.col("_offset") + nth % F.col("_each") * F.col("length")).alias("offset"),
    )


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Definition of a tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of at most 2048 tokens."""
    return pack(read(spark, root, "documents"), read_tokenizer())
