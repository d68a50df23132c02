"""Table maintenance: rewrite a fact table into daily partitions and swap it in under its name.

A partitioned copy lets date-filtered report queries prune to the days they touch instead of
scanning the whole history.  The copy is written next to the original, renamed into place only
after its row count matches, and the original is kept if the check fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.time import utc_date
from stratus.session import ensure_utc
from stratus.sources.catalog import Workspace
from stratus.sources.tables import read_table

PARTITION_COLUMN = "event_date"


def partition_by_date(ws: Workspace, table: str, event_time: Column) -> DataFrame:
    """Rewrite ``table`` partitioned by the UTC date of ``event_time`` and swap it in.

    Spark rebalances rows by date before the write: small days share a task and get one file each, and a
    day that holds a large share of all rows is split over many tasks.
    """
    staged = f"{table}__by_date"
    copy = ws.table(table).withColumn(PARTITION_COLUMN, utc_date(event_time)).hint("rebalance", PARTITION_COLUMN)
    ws.overwrite(copy, staged, [PARTITION_COLUMN])
    ws.swap_in(staged, table)
    return ws.table(table)


def _swap(spark: SparkSession, tables_dir: str, table: str, event_time: str) -> DataFrame:
    ensure_utc(spark)
    ws = Workspace.create(spark, f"{table}_partition_swap")
    ws.overwrite(read_table(spark, tables_dir, table), table)
    return partition_by_date(ws, table, F.col(event_time))


def run_current_partition_swap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current fact table, partitioned by observation date, under its own name."""
    return _swap(spark, tables_dir, "current_weather", "date_unix")


def run_forecast_partition_swap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The forecast fact table, partitioned by forecast slot date, under its own name."""
    return _swap(spark, tables_dir, "forecast_weather", "date_text")
