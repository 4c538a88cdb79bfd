"""A table maintained by a stream: one immutable snapshot folder per micro-batch.

Without a transactional table format, rewriting a Parquet folder that the same
job reads from is unsafe. Each micro-batch therefore writes a new snapshot
``v<batch id>`` derived from the newest snapshot of an earlier batch, and then
appends ``(batch_id, path)`` to a small commit log. A batch replayed after a stop
rebuilds its own snapshot from the same predecessor, so the result is identical
and nothing is lost or counted twice. Readers take the newest logged snapshot.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    """Snapshots per micro-batch, optionally split into hash buckets of a key column.

    With ``bucket_key`` set, every row lives in bucket ``pmod(hash(key), buckets)``
    and a batch writes only the buckets it touches; the commit log then holds one
    ``(batch_id, bucket, path)`` row per written bucket, and a reader takes each
    bucket's newest path. An upsert of a few keys therefore rewrites a few buckets,
    not the whole table.
    """

    def __init__(self, spark: SparkSession, path: str, bucket_key: str | None = None, buckets: int = 64):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = f"{self.path}/_log"
        self.bucket_key = bucket_key
        self.buckets = buckets

    def bucket_of(self, key: Column) -> Column:
        """The bucket a key value belongs to."""
        return F.pmod(F.hash(key), F.lit(self.buckets))

    def _log(self, before: int | None) -> DataFrame | None:
        try:
            log = self.spark.read.parquet(self.log_path)
        except AnalysisException:
            return None
        return log if before is None else log.where(F.col("batch_id") < before)

    def latest(self, before: int | None = None, buckets: list[int] | None = None) -> DataFrame | None:
        """The newest committed rows (of batches before ``before``, if given), else None.

        For a bucketed table, ``buckets`` limits the read to those buckets.
        """
        log = self._log(before)
        if log is None:
            return None
        if self.bucket_key is None:
            row = log.orderBy(F.col("batch_id").desc()).select("path").first()
            return None if row is None else self.spark.read.parquet(row.path)
        newest = log.groupBy("bucket").agg(F.max_by("path", "batch_id").alias("path"))
        if buckets is not None:
            newest = newest.where(F.col("bucket").isin(buckets))
        # The manifest: one path per bucket, at most ``self.buckets`` rows.
        paths = [r.path for r in newest.collect()]
        return self.spark.read.parquet(*paths) if paths else None

    def commit(self, df: DataFrame, batch_id: int, buckets: list[int] | None = None) -> None:
        """Write ``df`` as this batch's snapshot (for a bucketed table: the given buckets, rewritten whole)."""
        path = f"{self.path}/v{batch_id:012d}"
        if self.bucket_key is None:
            df.write.mode("overwrite").parquet(path)
            entries = [(batch_id, path)]
            schema = "batch_id long, path string"
        else:
            # One task per bucket writes it, so a bucket is one file rather than one per input partition.
            tagged = df.withColumn("_bucket", self.bucket_of(F.col(self.bucket_key)))
            tagged.repartition("_bucket").write.mode("overwrite").partitionBy("_bucket").parquet(path)
            entries = [(batch_id, b, f"{path}/_bucket={b}") for b in sorted(set(buckets or []))]
            schema = "batch_id long, bucket int, path string"
            # A bucket the batch touched whose rows all went away still needs an (empty) snapshot.
            for _, b, bucket_path in entries:
                if not self._exists(bucket_path):
                    df.limit(0).write.mode("overwrite").parquet(bucket_path)
        if entries:
            self.spark.createDataFrame(entries, schema).write.mode("append").parquet(self.log_path)

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(hadoop_path)


def run_available(writer, checkpoint: str) -> None:
    """Process every file available now, then stop; progress is kept in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def default_base(spark: SparkSession, name: str, source: str) -> str:
    """State folder for a stream under the shared checkpoint folder, distinct per source."""
    from scoreline.session import checkpoint_dir

    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}-{digest}"
