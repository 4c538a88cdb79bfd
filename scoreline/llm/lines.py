"""Removal of lines that occurred before: long ones each by itself, short ones in runs.

A short line may recur by chance, so it goes only together with a neighbour, or when it
is all that a document has. Runs are found by winnowing over line hashes.

Every stretch of ``RUN`` consecutive lines is represented by the smallest line hash in
it, so a repeated stretch always has a repeated fingerprint, while most fingerprints
never recur and drop out early. Around each recurring one the match is extended both
ways to all stretches that contain it, and those are compared line by line. Stretches
that overlap join into maximal runs; all but the first occurrence are deleted. Nothing
here forms pairs: a line shared by a third of all documents costs as much as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.tables import read

#: Repeated runs of at least so many lines are found, always, however short the lines.
RUN = 2
#: A line of at least so many words counts without a neighbour.
LONG_WORDS = 10


def repeated_lines(docs: DataFrame, run: int = RUN) -> DataFrame:
    """doc_id, text_hash and the sorted numbers (from 0) of the lines to delete, for documents that have any.

    Lines of white space alone are passed over. Documents count in order of doc_id
    (null first), then of text hash; repeated rows count as one document.
    """
    long = rf"^\s*+(?:\S++\s++){{{LONG_WORDS - 1}}}\S"
    lines = F.filter(
        F.transform(F.split("text", "\n"), lambda line, i: F.struct(
            i.alias("at"), F.when(line.rlike(r"[^\s]"), F.xxhash64(line)).alias("hash"), line.rlike(long).alias("long"))),
        lambda x: x["hash"].isNotNull())
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), lines.alias("lines"))
    each = rows.select("doc_id", "text_hash", (F.size("lines") == 1).alias("whole"), F.explode("lines").alias("line")).select(
        "doc_id", "text_hash", "line.at", "line.hash", (F.col("whole") | F.col("line.long")).alias("alone"))
    line_place = F.struct("doc_id", "text_hash", "at")
    known = each.groupBy(F.col("hash").alias("_hash")).agg(
        F.min(line_place).alias("first"), F.max(F.when(F.col("alone"), line_place)).alias("last")).where("first != last").drop("last")
    single = each.where("alone").join(known, F.col("hash") == F.col("_hash")).where(line_place != F.col("first"))

    stretches = F.transform(F.sequence(F.lit(1), F.size("lines") - (run - 1)), lambda i: F.slice("lines", i, run))
    windows = rows.where(F.size("lines") >= run).select("doc_id", "text_hash", F.explode(stretches).alias("stretch"))
    windows = windows.select(
        "doc_id", "text_hash", F.col("stretch.at").alias("at"), F.col("stretch.hash").alias("hashes"),
        F.array_min(F.transform("stretch", lambda x: F.struct(x["hash"], x["at"]))).alias("least"))
    place = F.struct("doc_id", "text_hash", "least.at")
    recurring = windows.groupBy("least.hash").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b")
    candidates = windows.join(
        recurring.select(F.col("hash").alias("_hash")), F.col("least.hash") == F.col("_hash"), "left_semi")
    start = F.struct("doc_id", "text_hash", F.col("at")[0].alias("at"))
    firsts = candidates.groupBy(F.col("hashes").alias("_hashes")).agg(
        F.min(start).alias("first"), F.max(start).alias("last")).where("first != last").drop("last")
    later = candidates.join(firsts, F.col("hashes") == F.col("_hashes")).where(start != F.col("first"))
    repeated = later.select("doc_id", "text_hash", F.explode("at").alias("at")).unionByName(
        single.select("doc_id", "text_hash", "at"))
    return repeated.groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_set("at")).alias("deleted"))


def without_repeated_lines(docs: DataFrame, run: int = RUN) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, and the array ``_deleted_lines`` of their numbers."""
    deleted = repeated_lines(docs, run).withColumnsRenamed(
        {"doc_id": "_deleted_id", "text_hash": "_deleted_hash", "deleted": "_deleted"})
    split = docs.withColumns({"_text_hash": F.xxhash64("text"), "_lines": F.split("text", "\n")}).drop("text")
    joined = split.join(
        deleted, F.col("doc_id").eqNullSafe(F.col("_deleted_id")) & (F.col("_text_hash") == F.col("_deleted_hash")), "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.coalesce("_deleted", F.array().cast("array<int>")))
    text = F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    return joined.select(
        *[text.alias("text") if c == "text" else F.col(c) for c in docs.columns],
        F.coalesce("_deleted", F.array().cast("array<int>")).alias("_deleted_lines"))


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that an earlier one has, and how many lines that cost it."""
    return without_repeated_lines(read(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", F.size("_deleted_lines").cast("long").alias("n_deleted"), "text")
