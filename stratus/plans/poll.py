"""One poll run from the location list to appended facts.

The run fetches both feeds for the valid locations and stores the raw answers. Each feed's
answers then go through the ingest: triage, quarantine of failed runs, NDJSON landing in the dated
lake and an append to the fact table. The result is one row per feed describing the run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.feeds import CURRENT, FORECAST
from stratus.operators import fetch as ft
from stratus.operators import locations as loc
from stratus.plans.fetch import Service, fetch_and_store, recorded_service
from stratus.plans.ingest import ingest
from stratus.session import ensure_utc
from stratus.sources.catalog import Workspace
from stratus.sources.tables import read_table

RUN_COLUMNS = ["feed", "run_id", "requests", "failed", "run_ok", "rows_loaded"]


def poll(spark: SparkSession, cities: DataFrame, ws: Workspace, transport: ft.Transport | None = None,
         max_locations: int | None = None, run_id: int | None = None, service: Service | None = None) -> DataFrame:
    """Fetch, store and ingest one run. ``max_locations`` polls only the first locations in the
    repeatable poll order; by default every valid location is polled."""
    if max_locations is not None:
        cities = loc.location_limit(cities, max_locations).drop("rank")
    stored = fetch_and_store(spark, cities, ws, transport=transport, run_id=run_id, service=service)
    reports = []
    for feed in (CURRENT, FORECAST):
        answers = stored.filter(F.col("feed") == feed.service_path).drop("feed")
        result = ingest(answers, feed, ws)
        failed = answers.groupBy("run_id").agg(
            F.count(F.when(F.col("status").isNull() | (F.col("status") != 200), 1)).alias("failed"))
        reports.append(result.report.drop("failed").join(failed, "run_id", "left")
                       .select(F.lit(feed.service_path).alias("feed"), "run_id", "requests",
                               F.coalesce("failed", F.lit(0)).alias("failed"), "run_ok", "rows_loaded"))
    return reduce(DataFrame.unionByName, reports).select(*RUN_COLUMNS)


def run_poll_run(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """One poll of every valid target city, from the service's recorded answers to the fact tables."""
    ensure_utc(spark)
    ws = ws or Workspace.create(spark, "poll_run")
    return poll(spark, read_table(spark, tables_dir, "target_cities"), ws, service=recorded_service(read_table(spark, tables_dir, "service_answers")))
