"""Input tables stored as Parquet, one file or folder per table under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from stratus import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, tables_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a file stream: all files that arrived since the last run together, oldest
    first, or at most ``files_per_trigger`` at a time.

    A job refreshes its stored results once for every micro-batch, so a backlog that is taken file by file
    refreshes the same results again and again. A table stored as a folder of files streams that folder; a
    table stored as one file streams just that file.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = read_table(spark, tables_dir, name).schema
    if _is_folder(spark, path):
        return read_stream_folder(spark, path, schema, files_per_trigger)
    return _limited(spark.readStream.schema(schema), files_per_trigger).option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _limited(reader: DataStreamReader, files_per_trigger: int | None) -> DataStreamReader:
    return reader if files_per_trigger is None else reader.option("maxFilesPerTrigger", files_per_trigger)


def read_stream_folder(spark: SparkSession, folder: str, schema, files_per_trigger: int | None = 1) -> DataFrame:
    """Read a folder of Parquet files as a stream, oldest file first; None takes all files at once."""
    return _limited(spark.readStream.schema(schema), files_per_trigger).parquet(folder)


def fact_schema(name: str):
    return schemas.TABLE_SCHEMAS[name]
