"""Jobs over the target-city list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import locations as loc
from stratus.session import ensure_utc
from stratus.sources.catalog import Workspace
from stratus.sources.tables import read_table


def _cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, tables_dir, "target_cities")


def run_location_validation(spark, tables_dir):
    return loc.location_validation(_cities(spark, tables_dir))


def run_location_limit(spark, tables_dir):
    return loc.location_limit(_cities(spark, tables_dir))


def run_request_urls(spark, tables_dir):
    return loc.request_urls(_cities(spark, tables_dir))


def run_ambiguous_location_points(spark, tables_dir):
    return loc.ambiguous_location_points(_cities(spark, tables_dir))


def run_clean_city_list(spark, tables_dir, ws: Workspace | None = None):
    """The city list with each city once, stored as ``clean_cities``."""
    return (ws or Workspace.create(spark, "clean_city_list")).overwrite(loc.clean_city_list(_cities(spark, tables_dir)), "clean_cities")
