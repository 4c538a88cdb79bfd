"""Scans of whole texts for licences, by ordered signatures.

Each text becomes its lower-case words parted by single spaces. A signature is tried
only where its keyword occurs. Matches are then read in order of their start: one that
lies inside another of the same or a better rank is suppressed, so "apache license
version 2" isn't reported again as a mere mention. All of it is built-in Spark
functions over one row at a time: no shuffle, and time linear in the text.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm.license_rules import RULES
from scoreline.llm.tables import read

#: Phrases whose every place is reported, whatever else is found there.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
RANKS = 3
CONFIDENCE = {0: 1.0, 1: 1.0, 2: 0.8, 3: 0.5}
FOUND = "array<struct<start: int, end: int, rank: int, label: string>>"


def signatures(rules: str = RULES) -> dict[str, list[tuple[int, str, str]]]:
    """(rank, label, expression) of every rule by each of its keywords; the phrases have rank 0."""
    out: dict[str, list[tuple[int, str, str]]] = defaultdict(list)
    for phrase, label in PHRASES.items():
        out[phrase.split()[0]].append((0, label, phrase))
    label = ""
    for line in rules.strip().splitlines():
        if line[0] not in "123":
            label = line
            continue
        rank, keywords, expression = line.split(" ", 2)
        for keyword in keywords.split("|"):
            out[keyword].append((int(rank), label, expression))
    return dict(out)


def words_of(text: Column) -> Column:
    """The lower-case words of a text, each with a space before and after it; one space if there are none."""
    return F.concat(F.lit(" "), F.ltrim(F.concat(
        F.trim(F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), SEPARATORS, " "))), F.lit(" "))))


def _places(words: Column, rule: Column) -> Column:
    """Where a rule's expression matches, from its first to its last word."""
    marked = F.regexp_replace(words, rule["expression"], F.lit("\x01$0\x02"))

    def spans(text: Column) -> Column:
        parts = F.split(F.ltrim(text), " ")
        at = lambda mark: F.filter(
            F.transform(parts, lambda w, i: F.when(F.contains(w, F.lit(mark)), i)), lambda i: i.isNotNull())
        return F.zip_with(at("\x01"), at("\x02"), lambda a, b: F.struct(
            a.alias("start"), b.alias("end"), rule["rank"].alias("rank"), rule["label"].alias("label")))

    hit = F.filter(F.array(marked), lambda t: F.contains(t, F.lit("\x01")))
    return F.flatten(F.transform(hit, spans))


def detections(words: Column) -> Column:
    """All matches in ``words``, by start, longest first, then by rank."""
    rules = signatures()
    groups = F.array(*[
        F.struct(F.lit(keyword).alias("keyword"), F.array(*[
            F.struct(F.lit(rank).alias("rank"), F.lit(label).alias("label"),
                     F.lit(f"(?<= ){expression}(?= )").alias("expression"))
            for rank, label, expression in own
        ]).alias("rules"))
        for keyword, own in rules.items()
    ])
    present = F.array_intersect(F.split(words, " "), F.array(*map(F.lit, rules)))
    tried = F.flatten(F.transform(present, lambda k: F.flatten(F.transform(
        F.filter(groups, lambda g: g["keyword"] == k), lambda g: g["rules"]))))
    found = F.flatten(F.transform(F.array_distinct(tried), lambda r: _places(words, r)))
    ordered = F.array_sort(F.transform(found, lambda d: F.struct(
        d["start"].alias("start"), (-d["end"]).alias("back"), d["rank"].alias("rank"), d["label"].alias("label"))))
    return F.transform(ordered, lambda d: F.struct(
        d["start"].alias("start"), (-d["back"]).alias("end"), d["rank"].alias("rank"), d["label"].alias("label"),
    )).cast(FOUND)


def resolved(found: Column) -> Column:
    """struct<labels, rank> of the detections that no other one suppresses; rank is the best, else null.

    ``reach[r]`` is how far detections of rank r or better have come so far. As
    detections are ordered by start, one that ends within reach lies inside another.
    """
    start = F.struct(
        F.array(*[F.lit(-1)] * (RANKS + 1)).alias("reach"), F.array().cast("array<string>").alias("labels"),
        F.lit(None).cast("int").alias("rank"))

    def step(state: Column, d: Column) -> Column:
        new = (d["rank"] == 0) | (F.get(state["reach"], d["rank"]) < d["end"])
        return F.struct(
            F.transform(state["reach"], lambda r, i: F.when((i >= d["rank"]) & (d["rank"] > 0), F.greatest(r, d["end"]))
                        .otherwise(r)).alias("reach"),
            F.when(new, F.array_union(state["labels"], F.array(d["label"]))).otherwise(state["labels"]).alias("labels"),
            F.when(new, F.least(state["rank"], d["rank"])).otherwise(state["rank"]).alias("rank"),
        )

    return F.aggregate(found, start, step, lambda s: F.struct(s["labels"].alias("labels"), s["rank"].alias("rank")))


def scan(docs: DataFrame) -> DataFrame:
    """doc_id, word count, all detections and the resolved labels of every document. Null text counts as empty."""
    words = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    found = words.select(
        "doc_id", F.greatest(F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) - 1, F.lit(0))
        .cast("long").alias("n_words"), detections(F.col("words")).alias("found"))
    return found.select("doc_id", "n_words", "found", resolved(F.col("found")).alias("resolved"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences of every document: places of the base phrases, and the labels of all signatures."""
    scanned = scan(read(spark, root, "documents")).withColumn("base", F.filter("found", lambda d: d["rank"] == 0))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return scanned.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        joined(F.col("base.label")).alias("base_labels"), joined(F.col("resolved.labels")).alias("labels"),
        F.coalesce(*[F.when(F.col("resolved.rank") == r, F.lit(c)) for r, c in CONFIDENCE.items()], F.lit(0.0))
        .alias("score"),
    )
