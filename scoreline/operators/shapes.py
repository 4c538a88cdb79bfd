"""The shape of landed JSON: which field paths hold which kinds of values."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KINDS = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def paths_and_kinds(name: str, value: object) -> Counter[tuple[str, str]]:
    """How often each (path, kind) occurs in a parsed value called ``name``; ``[]`` stands for a list's elements."""
    found, ahead = Counter(), [(name, value)]
    while ahead:
        path, value = ahead.pop()
        found[path, KINDS[type(value)]] += 1
        if isinstance(value, dict):
            ahead += ((f"{path}.{field}", inner) for field, inner in value.items())
        elif isinstance(value, list):
            ahead += ((f"{path}[]", inner) for inner in value)
    return found


def response_shapes(lines: DataFrame, field: str) -> DataFrame:
    """season, path, type, documents and occurrences of what lies in ``field`` of JSON documents.

    ``lines`` has one document per row in ``value``. No schema is declared, so unknown
    fields show up too. Each task sums up its documents before anything is shuffled.
    Documents without the field add nothing; a line that isn't JSON stops the job.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, occurrences = Counter(), Counter()
        for batch in batches:
            for line in batch.column("value"):
                document = json.loads(line.as_py())
                if field in document:
                    for at, n in paths_and_kinds(field, document[field]).items():
                        documents[document.get("season"), *at] += 1
                        occurrences[document.get("season"), *at] += n
        season, path, kind = zip(*documents) if documents else ((), (), ())
        yield pa.RecordBatch.from_arrays([
            pa.array(season, pa.int32()), pa.array(path, pa.string()), pa.array(kind, pa.string()),
            pa.array(documents.values(), pa.int64()), pa.array(occurrences.values(), pa.int64())],
            ["season", "path", "type", "documents", "occurrences"])

    return lines.select("value").mapInArrow(
        count, "season int, path string, type string, documents long, occurrences long"
    ).groupBy("season", "path", "type").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))


def marked_new(shapes: DataFrame) -> DataFrame:
    """``shapes`` of several sources with ``is_new``: no earlier season of the source has the path with that type."""
    first = F.min("season").over(Window.partitionBy("source", "path", "type"))  # one row per season
    return shapes.withColumn("is_new", F.col("season").eqNullSafe(first))
