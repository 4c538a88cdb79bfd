"""Raw CSV tables in and out.

CSV options are set so that a table survives a round trip exactly: quotes are
doubled, text is never trimmed, NULL and the empty string are both an empty
field, and the header must name the declared columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

_CSV_WRITE = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "maxRecordsPerFile": "1000000",  # a file that holds text is read by one task
}

_CSV_READ = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


def read_raw_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load a headed UTF-8 CSV raw table under a declared schema.

    An empty field is NULL. A header that does not name the declared columns, or
    a value that does not parse as its type, fails the read instead of yielding NULL.
    Only text can hold line breaks, so tables without text are split within files.
    """
    text = any(isinstance(f.dataType, StringType) for f in schema.fields)
    return spark.read.options(**_CSV_READ, multiLine=str(text).lower()).schema(schema).csv(path)


def write_raw_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the table as a folder of headed UTF-8 CSV files."""
    df.write.mode("overwrite").options(**_CSV_WRITE).csv(path)
