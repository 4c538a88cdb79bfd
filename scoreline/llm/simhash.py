"""Near-duplicate documents by SimHash fingerprints, found through Golay codes.

A fingerprint has 64 bits, one for the majority of the document's shingle hashes at
each bit. Two fingerprints that differ in at most two bits are linked, and linked
documents form groups. To find links without comparing all pairs, a fingerprint is
cut into three segments. With two errors at most, some segment is intact while the
next one has one error at most. The perfect binary Golay code turns that next segment
into a few codeword numbers such that two segments one bit apart share at least one.
So linked fingerprints always share a key made of an intact segment and a codeword
number. Those that share a key with another are then verified: two fingerprints lie
within two bits exactly if some value lies within one bit of both, and only 65 values
lie within one bit of any. Neither step forms pairs, so a dense group costs no more
than a sparse one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.functions.graph import connected_components
from scoreline.llm.tables import read
from scoreline.session import checkpoint_dir

SHINGLE_WORDS = 3
HASH_SEED = 42
BLOCK = 1 << 16
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # lowest bit and width
GOLAY_POLYNOMIAL = 0b110001110101


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's lower-case (A-Z) word shingles, repeats included; 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    shifted = [words[i:] for i in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted))
    total, ones = 0, np.zeros(64, np.int64)
    while block := [xxhash.xxh64_intdigest(s, HASH_SEED) for s in islice(shingles, BLOCK)]:
        total += len(block)
        octets = np.array(block, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprint_of(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text as a signed 64-bit integer. Null counts as empty."""

    @F.pandas_udf("long")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in batches:
            values = np.array([fingerprint(t or "", shingle_words) for t in series], np.uint64)
            yield pd.Series(values.view(np.int64))

    return prints(text)


def _golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Check bits of every 12-bit message, and per syndrome its least error and its errors of weight four."""
    check = np.arange(1 << 12, dtype=np.int64) << 11
    for bit in range(22, 10, -1):
        check ^= np.where(check >> bit & 1, GOLAY_POLYNOMIAL << (bit - 11), 0)
    single = np.array([1 << i for i in range(23)], np.int64)
    single_syndrome = check[single >> 11] ^ (single & 0x7FF)
    least = np.zeros(1 << 11, np.int64)
    four: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(1, 5):
        for bits in map(list, combinations(range(23), weight)):
            syndrome = np.bitwise_xor.reduce(single_syndrome[bits])
            if weight < 4:
                least[syndrome] = single[bits].sum()
            else:
                four[syndrome].append(single[bits].sum())
    return check, least, np.array([f or [-1] * 5 for f in four], np.int64)


def golay_keys(values: np.ndarray) -> np.ndarray:
    """Codeword numbers (value, 6) for 23-bit values; -1 where a value has fewer.

    The first is the nearest codeword. A value three bits from it also gets the five
    codewords four bits away, one of which is the nearest of any neighbour that
    leaves the first one's reach.
    """
    check, least, four = _TABLES
    syndrome = check[values >> 11] ^ (values & 0x7FF)
    nearest = (values ^ least[syndrome]) >> 11
    further = np.where(four[syndrome] < 0, -1, (values[:, None] ^ four[syndrome]) >> 11)
    return np.column_stack([nearest, further])


_TABLES = _golay_tables()


def _keys(prints: pd.Series) -> pd.Series:
    """Per fingerprint: for each segment taken as intact, that segment with each codeword number of the next."""
    bits = prints.to_numpy().view(np.uint64)
    parts = [(bits >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
    keys = []
    for i, intact in enumerate(parts):
        numbers = golay_keys(parts[(i + 1) % len(parts)])
        keys.append(np.where(numbers < 0, -1, i << 34 | intact[:, None] << 12 | numbers))
    return pd.Series([row[row >= 0] for row in np.concatenate(keys, axis=1)])


def _links(prints: DataFrame) -> DataFrame:
    """Edges (src, dst) that connect the distinct fingerprints lying within two bits of each other."""
    keys = prints.select("fingerprint", F.explode(F.pandas_udf(_keys, "array<long>")("fingerprint")).alias("key"))
    shared = keys.groupBy("key").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b")).where("a < b")
    close = keys.join(shared.select("key"), "key", "left_semi").select("fingerprint").distinct()
    around = close.select("fingerprint", F.explode(F.expr(
        "concat(array(fingerprint), transform(sequence(0, 63), i -> fingerprint ^ shiftleft(1L, i)))")).alias("value"))
    # At most 65 distinct fingerprints lie within one bit of a value.
    met = around.groupBy("value").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    edges = met.select(F.explode("members").alias("src"), F.array_min("members").alias("dst"))
    return edges.where("src != dst").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, text_hash, fingerprint and the first document of its group (struct first: nameless, doc_id, text_hash).

    The first document has the smallest doc_id; a null id comes after all others, and
    of equal ids the smaller text hash comes first. Texts are read once; all later
    steps see 64-bit fingerprints.
    """
    checkpoint_dir(docs.sparkSession)
    prints = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), fingerprint_of(F.col("text"), shingle_words).alias("fingerprint"),
    ).checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")
    distinct = prints.groupBy("fingerprint").agg(F.min(order).alias("first")).checkpoint()
    groups = connected_components(_links(distinct)).withColumnsRenamed({"vertex": "fingerprint"})
    linked = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = linked.groupBy("component").agg(F.min("first").alias("first"))
    return prints.join(linked.select("fingerprint", "component").join(firsts, "component"), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "first")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The first document of every group of near duplicates, with all its columns. Repeated rows stay once."""
    firsts = near_duplicates(docs, shingle_words).select("first.doc_id", "first.text_hash").distinct()
    firsts = firsts.withColumnsRenamed({"doc_id": "_first_id", "text_hash": "_first_hash"})
    kept = docs.withColumn("_text_hash", F.xxhash64("text")).join(
        firsts, F.col("doc_id").eqNullSafe(F.col("_first_id")) & (F.col("_text_hash") == F.col("_first_hash")), "left_semi")
    return kept.dropDuplicates(["doc_id", "_text_hash"]).drop("_text_hash")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document and the smallest doc_id that its links reach."""
    found = near_duplicates(read(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("first.doc_id").alias("component_id"))
