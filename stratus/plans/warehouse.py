"""The lasting warehouse: polls go through the lake into the fact tables, and the reports follow.

Every step can be repeated. A run lands once, is loaded once (see the table of loads), and a load that broke
off replaces its own rows when it is made again; the reports are made anew from all facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.feeds import FEEDS, Feed
from stratus.plans.ingest import land
from stratus.plans.load import append_facts, load, not_loaded
from stratus.plans.reports import refresh_reports
from stratus.sources import lake
from stratus.sources.catalog import Workspace
from stratus.sources.tables import read_table


def load_landed(ws: Workspace, feed: Feed) -> None:
    """Load every run of the lake that hasn't been loaded yet."""
    folders = lake.landed_runs(ws.spark, ws.root, feed.name)
    known = ws.spark.createDataFrame([(k,) for k in folders], "run_id bigint")
    fresh = [r.run_id for r in not_loaded(known, feed, ws).collect()]
    load(lake.read_runs(ws.spark, feed.name, [folders[k] for k in fresh]), feed, ws)


def refresh(ws: Workspace, cities: DataFrame, responses: dict[str, DataFrame]) -> DataFrame:
    """Land and load the runs in ``responses`` (by feed name) that are new, then make both reports anew."""
    for name, feed in FEEDS.items():
        land(not_loaded(responses[name], feed, ws), feed, ws)
        load_landed(ws, feed)
    return refresh_reports(ws, cities, *(ws.table(FEEDS[name].fact_table) for name in ("current", "forecast")))


def run_warehouse_refresh(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """The comparison report after all polled runs were added to the fact tables.

    ``ws`` is the warehouse, made by ``Workspace.open``; its fact tables start with the given facts.
    """
    ws = ws or Workspace.create(spark, "warehouse_refresh")
    for feed in FEEDS.values():
        if not ws.exists(feed.fact_table):
            append_facts(read_table(spark, tables_dir, feed.fact_table).withColumn("run_id", F.lit(None).cast("bigint")), feed, ws)
    return refresh(ws, read_table(spark, tables_dir, "target_cities"), {name: read_table(spark, tables_dir, f"{name}_responses") for name in FEEDS})


def run_warehouse_rebuild(spark: SparkSession, tables_dir: str, ws: Workspace | None = None) -> DataFrame:
    """The comparison report of a warehouse made from the lake's objects alone."""
    ws = ws or Workspace.create(spark, "warehouse_rebuild")
    objects = read_table(spark, tables_dir, "landed_lines")
    run = F.regexp_extract("object_path", r"([^/]+?)(?:\.json)?$", 1)
    for name, feed in FEEDS.items():
        lines = objects.filter(F.col("feed") == name).select("line", F.regexp_extract("object_path", r"([^/]+)/[^/]+$", 1).alias("date"), run.alias("run"), "run_id")
        lake.land_text(not_loaded(lines, feed, ws), spark, ws.root, name)
        load_landed(ws, feed)
    return refresh_reports(ws, read_table(spark, tables_dir, "target_cities"), *(ws.table(FEEDS[name].fact_table) for name in ("current", "forecast")))
