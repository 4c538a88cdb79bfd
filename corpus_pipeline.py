"""From raw documents to packed training sequences, in stages that each read what the one before has kept.

A stage takes (spark, docs, root) and returns a DataFrame. All but the last return the
columns they were given, so stages can be left out or run on their own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreline.llm import language, lines, packing, simhash, substring
from scoreline.llm.tables import read
from scoreline.session import checkpoint_dir

#: Below this the language of a text is as good as unknown.
MIN_LANGUAGE_SCORE = 0.35


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if it has that column, brought up to date with ``text``."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without text in a recognisable language."""
    found = docs.withColumn("_language", language.language_of(F.col("text"), language.fit(docs)))
    known = (F.col("_language.lang") != language.UNDETERMINED) & (F.col("_language.score") >= MIN_LANGUAGE_SCORE)
    return found.where(known).drop("_language")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that an earlier document, or the same one further up, already has."""
    return _measured(lines.without_repeated_lines(docs).drop("_deleted_lines"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages that still occur at more than one place."""
    return _measured(substring.without_repeated_passages(docs).drop("_cut"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return packing.pack(docs, packing.read_tokenizer())


STAGES = [
    ("language ID", identify_languages),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``. Their results stay as Parquet in a new folder under the checkpoint folder."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
