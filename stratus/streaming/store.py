"""Replay-safe building blocks for ``foreachBatch`` handlers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.session import checkpoint_root

BATCH = "batch_id"


def _dynamic_overwrite(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the partitions that ``df`` has rows for. Rows are brought together by partition first, so that each
    gets a few files and not one from every task."""
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


class BatchStore:
    """Rows received by a stream, partitioned by a bucket column and the micro-batch id.

    Writing batch ``b`` again (a replay after a failure) overwrites exactly the files batch ``b``
    wrote before, so nothing is doubled; reading a set of buckets prunes to their folders.
    """

    def __init__(self, spark: SparkSession, path: str, bucket: str):
        self.spark, self.path, self.bucket = spark, path.rstrip("/"), bucket

    def write(self, df: DataFrame, batch_id: int) -> None:
        _dynamic_overwrite(df.withColumn(BATCH, F.lit(batch_id).cast("bigint")), self.path,
                           [self.bucket, BATCH])

    def read(self, buckets: list | None = None) -> DataFrame:
        df = self.spark.read.parquet(self.path)
        if buckets is not None:
            df = df.filter(in_buckets(F.col(self.bucket), buckets))
        return df.drop(BATCH)

    def exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(p)


class BucketedResult:
    """A result table partitioned by a bucket column, refreshed one bucket at a time.

    ``replace`` rewrites the given buckets from freshly computed rows.  A refreshed bucket may end
    up with no result rows; a marker row (``_marker`` true) keeps it, so the old rows go.
    """

    def __init__(self, spark: SparkSession, path: str, bucket: str):
        self.spark, self.path, self.bucket = spark, path.rstrip("/"), bucket

    def replace(self, rows: DataFrame, buckets: list) -> None:
        if not buckets:
            return
        bucket_type = rows.schema[self.bucket].dataType
        markers = self.spark.createDataFrame([(b,) for b in buckets], f"`{self.bucket}` {bucket_type.simpleString()}")
        cols = [c for c in rows.columns if c != self.bucket]
        markers = markers.select(*[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in cols],
                                 self.bucket).withColumn("_marker", F.lit(True))
        data = rows.select(*cols, self.bucket).withColumn("_marker", F.lit(False))
        _dynamic_overwrite(data.unionByName(markers), self.path, [self.bucket])

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path).filter(~F.col("_marker")).drop("_marker")


def in_buckets(c: Column, buckets: list) -> Column:
    """``c`` is one of ``buckets``; a None entry selects the null bucket."""
    values = [b for b in buckets if b is not None]
    cond = c.isin(values) if values else F.lit(False)
    return cond | c.isNull() if len(values) < len(buckets) else cond


def touched(df: DataFrame, bucket: Column | str) -> list:
    """Distinct bucket values of a micro-batch (dates, hours or id buckets: a short list)."""
    c = F.col(bucket) if isinstance(bucket, str) else bucket
    return [r[0] for r in df.select(c.alias("_b")).distinct().collect()]


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/streams/{name}"


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, then stop; rerun to resume.

    Handlers read a batch more than once, to store it and to find the buckets it touched. It is read from its files
    each time: a copy kept by the executors would be as large as all that has arrived.
    """
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
