"""Streaming scans of landed documents under their declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scoreline import schemas
from scoreline.sources.tables import table_path


def document_stream(spark: SparkSession, folder: str, kind: str, pattern: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landed documents of one kind from ``folder``.

    New fetches land as new files, possibly in sub-folders (one per landing run);
    each file is read once. ``pattern`` selects the document files when the folder
    holds other tables too.
    """
    reader = spark.readStream.schema(schemas.DOCUMENT_TABLES[f"{kind}_docs"]).option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Stream a landed document table of ``root``, be it one file or a folder of part files."""
    name = f"{kind}_docs"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isDirectory():
        return document_stream(spark, table_path(root, name), kind)
    return document_stream(spark, root, kind, f"{name}*.parquet")
