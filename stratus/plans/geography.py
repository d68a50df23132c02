"""Jobs that relate target cities to each other on the map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus.operators import locations as loc
from stratus.operators import proximity
from stratus.session import checkpoint_root, ensure_utc
from stratus.sources.tables import read_table


def _cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    checkpoint_root(spark)
    return read_table(spark, tables_dir, "target_cities")


def run_nearest_city(spark, tables_dir):
    """Each valid city with its nearest other city and the great-circle distance."""
    return proximity.nearest_city(_cities(spark, tables_dir))


def run_location_clusters(spark, tables_dir):
    """Cities grouped transitively by hops of at most 25 km, to spot duplicate entries."""
    return proximity.location_clusters(_cities(spark, tables_dir))


def run_location_name_conflicts(spark, tables_dir):
    """Names that, normalised, point at more than one place."""
    return loc.location_name_conflicts(_cities(spark, tables_dir))
