"""Reads of the text tables, and bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoreline.sources.tables import table_path


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def fold(doc_id: str | Column, folds: int) -> Column:
    """Fold of a document: crc32 of its id as text, modulo ``folds``. A null id counts as empty text."""
    text = (F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string")
    return F.crc32(F.coalesce(text, F.lit(""))) % folds


def largest_per_group(rows: DataFrame, keys: list[str], order: list[Column], n: int, name: str) -> DataFrame:
    """The first ``n`` rows of each group by ``order``, a total order, numbered from 1 as ``name``.

    Each partition cuts its own rows to ``n`` a group before they meet, so a group with
    a large share of all rows isn't sorted in one task.
    """
    own = rows.withColumn("_part", F.spark_partition_id())
    for window in (Window.partitionBy(*keys, "_part"), Window.partitionBy(*keys)):
        own = own.withColumn(name, F.row_number().over(window.orderBy(*order))).where(F.col(name) <= n)
    return own.drop("_part")


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, max_chars: int) -> DataFrame:
    """At most ``per_label`` documents of each label, as (text, label).

    ``docs`` has doc_id and text, ``labels`` doc_id and label. Ids are picked by
    hash order from the narrow label table first, so texts are read only for the
    sample: labels x ``per_label`` ids, which is why they may be broadcast. Texts
    over ``max_chars`` characters are left out, which bounds what reaches the driver.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
    picked = largest_per_group(known, ["label"], [F.xxhash64("doc_id"), F.col("doc_id")], per_label, "_nth").select(
        "doc_id", "label")
    short = docs.select("doc_id", "text").where(F.length("text").between(1, max_chars))
    return short.join(F.broadcast(picked), "doc_id").select("text", "label")
