"""Scans of landed tables under a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructType

from scoreline import schemas


class SchemaMismatch(ValueError):
    """A landed source does not carry the declared columns and types."""


def _shape(dtype: DataType) -> object:
    """Names and types of a schema, without nullability, for comparison."""
    if isinstance(dtype, StructType):
        return tuple((f.name, _shape(f.dataType)) for f in dtype.fields)
    if isinstance(dtype, ArrayType):
        return ("array", _shape(dtype.elementType))
    # Landed files may store wall-clock timestamps without a zone; the session
    # zone is UTC, so they read as the declared timestamp unchanged.
    if dtype.simpleString() == "timestamp_ntz":
        return "timestamp"
    return dtype.simpleString()


def require_schema(found: StructType, declared: StructType, what: str) -> None:
    """Raise unless ``found`` has exactly the declared names and types."""
    if _shape(found) != _shape(declared):
        raise SchemaMismatch(
            f"{what}: source schema {found.simpleString()} "
            f"does not match declared {declared.simpleString()}"
        )


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one Parquet table of the warehouse root under its declared schema.

    The footer is checked against the declaration first (a metadata read only), then
    the scan itself runs with the declared schema so column pruning and filter
    pushdown reach the Parquet reader.
    """
    declared = schema or schemas.RAW_TABLES.get(name) or schemas.DOCUMENT_TABLES[name]
    path = table_path(root, name)
    require_schema(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)


def read_documents(spark: SparkSession, path: str, kind: str, fmt: str = "parquet") -> DataFrame:
    """Load landed source documents of one kind with their request context.

    ``kind`` is ``standings``, ``scoreboard`` or ``leaderboard``. Documents keep
    every fetch, NULL and empty event lists, and their text exactly as landed.
    Landed JSON lines are parsed under the declared schema in FAILFAST mode, so a
    malformed document stops the load instead of producing a NULL row.
    """
    declared = schemas.DOCUMENT_TABLES[f"{kind}_docs"]
    if fmt == "parquet":
        require_schema(spark.read.parquet(path).schema, declared, path)
        return spark.read.schema(declared).parquet(path)
    if fmt == "json":
        return (
            spark.read.schema(declared)
            .option("mode", "FAILFAST")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .json(path)
        )
    raise ValueError(f"unsupported document format {fmt!r}")
