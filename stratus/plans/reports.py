"""Report jobs: compute a report from the stored facts and store it, replacing its content."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.time import utc_date
from stratus.operators import reports
from stratus.sources.catalog import Workspace
from stratus.sources.tables import read_table

DAILY_TABLE = "forecast_avg_temperature"
COMPARISON_TABLE = "forecast_vs_current"


def refresh_reports(ws: Workspace, cities: DataFrame, current: DataFrame, forecast: DataFrame) -> DataFrame:
    """Make both reports anew from the given facts, the comparison from the stored day/night summary."""
    daily = store_forecast_daily(ws, cities, forecast)
    return ws.overwrite(reports.forecast_vs_current(cities, current, daily), COMPARISON_TABLE, ["date"]).select(*reports.COMPARISON_COLUMNS)


def store_forecast_daily(ws: Workspace, cities: DataFrame, forecast: DataFrame) -> DataFrame:
    """The day/night summary, stored by date in place of what was there."""
    return ws.overwrite(reports.forecast_daily(cities, forecast).hint("rebalance", "date"), DAILY_TABLE, ["date"]).select(*reports.DAILY_COLUMNS)


def refresh_with_changes(ws: Workspace, cities: DataFrame, forecast: DataFrame) -> DataFrame:
    """Store the day/night summary anew and return what that changed; the version before is kept beside it."""
    before = ws.overwrite(ws.table(DAILY_TABLE), f"{DAILY_TABLE}_before", ["date"])
    return reports.changes(before, store_forecast_daily(ws, cities, forecast))


def freshness(ws: Workspace, current: DataFrame, forecast: DataFrame) -> DataFrame:
    """Per stored report, its latest date against the latest that the facts allow. The reports' own dates are
    those of their partitions, so none of their rows is read."""
    none = F.lit(None).cast("date")
    dates = forecast.agg(F.max(utc_date("date_text")).alias("f"), none.alias("c")).unionAll(current.agg(none, F.max(utc_date("date_unix")))).agg(F.max("f").alias("f"), F.max("c").alias("c"))
    allowed = {DAILY_TABLE: F.col("f"), COMPARISON_TABLE: F.when(F.col("f").isNotNull() & F.col("c").isNotNull(), F.least("f", "c"))}
    rows = [ws.partition_values(table, "date").agg(F.lit(table).alias("report_table"), F.max(F.col("value").cast("date")).alias("report_date")) for table in allowed]
    facts = dates.select(F.explode(F.array(*[F.struct(F.lit(t).alias("report_table"), d.alias("facts_date")) for t, d in allowed.items()])).alias("x")).select("x.*")
    return reduce(DataFrame.unionAll, rows).join(facts, "report_table").withColumn("days_behind", F.date_diff("facts_date", "report_date"))


def run_forecast_daily(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Day/night forecast summary, stored as ``forecast_avg_temperature``."""
    ws = ws or Workspace.create(spark, "forecast_daily")
    return store_forecast_daily(ws, read_table(spark, tables_dir, "target_cities"), read_table(spark, tables_dir, "forecast_weather"))


def run_forecast_vs_current(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Forecast against observation per location and date, read from the stored day/night summary."""
    ws = ws or Workspace.create(spark, "forecast_vs_current")
    return refresh_reports(ws, *(read_table(spark, tables_dir, t) for t in ("target_cities", "current_weather", "forecast_weather")))


def run_daypart_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much warmer each forecast day is than its night, from the day/night summary."""
    daily = reports.forecast_daily(
        read_table(spark, tables_dir, "target_cities"),
        read_table(spark, tables_dir, "forecast_weather"),
    )
    return reports.daypart_gap(daily)


def run_comparison_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank stretches of the comparison per location, and which side was missing."""
    cities, current, forecast = (read_table(spark, tables_dir, t) for t in ("target_cities", "current_weather", "forecast_weather"))
    ws = Workspace.create(spark, "comparison_gaps")
    return reports.comparison_gaps(cities, current, store_forecast_daily(ws, cities, forecast))
