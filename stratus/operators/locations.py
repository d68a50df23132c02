"""The location list: validation, the repeatable poll order, request URLs and the map points
that facts are matched to."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions import geo

DEFAULT_BASE_URL = "https://wx.example.invalid/data/2.5"
FEEDS = ("weather", "forecast")  # request path of the current and the forecast feed


def valid_locations(cities: DataFrame) -> DataFrame:
    """Rows whose coordinates can be matched: finite and within the globe's ranges."""
    return cities.filter(geo.valid_coordinates("Latitude", "Longitude"))


def location_dimension(cities: DataFrame) -> DataFrame:
    """One row per (name, city_coord) with its map point.

    ``point_lon``/``point_lat`` are the coordinates rounded to four decimals; ``city_coord`` is
    the unrounded ``'<lat>, <lon>'`` label; ``name`` is the name as stored.  Repeated rows
    collapse; name variants stay separate.
    """
    return (
        valid_locations(cities)
        .select(
            geo.point_coordinate("Longitude").alias("point_lon"),
            geo.point_coordinate("Latitude").alias("point_lat"),
            geo.coordinate_label("Latitude", "Longitude").alias("city_coord"),
            F.col("Name").alias("name"),
        )
        .distinct()
    )


def location_validation(cities: DataFrame) -> DataFrame:
    """Every row with the first reason it cannot be used, and whether it is repeated."""
    lat, lon = F.col("Latitude"), F.col("Longitude")

    def not_finite(c):
        return F.isnan(c) | (F.abs(c) == float("inf"))

    reason = (
        F.when(lat.isNull() | lon.isNull(), "missing_coordinate")
        .when(not_finite(lat) | not_finite(lon), "not_finite")
        .when(~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0), "out_of_range")
        .when(F.col("Name").isNull() | ~F.col("Name").rlike(r"(?U)\S"), "blank_name")
    )
    # Copies are counted by a partial aggregate (one row per distinct row, however often it is
    # repeated) and joined back null-safely; grouping and the join treat NaN as equal to NaN.
    keys = ["Name", "Latitude", "Longitude"]
    counts = cities.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies"))
    counts = counts.select(*[F.col(k).alias(f"_{k}") for k in keys], "_copies")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    joined = cities.join(counts, same[0] & same[1] & same[2], "left")
    return joined.select(
        "Name", "Latitude", "Longitude",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
        (F.col("_copies") > 1).alias("duplicate"),
    )


def location_limit(cities: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows by Name (code points, nulls first), Latitude, Longitude (NaN last)."""
    order = [F.col("Name").asc_nulls_first(), F.col("Latitude").asc_nulls_first(),
             F.col("Longitude").asc_nulls_first()]
    top = cities.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "Name", "Latitude", "Longitude",
    )


def request_urls(cities: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Two requests per valid row, current then forecast, in metric units and without a key."""
    feeds = F.explode(F.array(*[F.lit(f) for f in FEEDS])).alias("feed")
    return valid_locations(cities).select("Name", "Latitude", "Longitude", feeds).select(
        "Name", "Latitude", "Longitude", "feed",
        F.concat(
            F.lit(base_url.rstrip("/") + "/"), F.col("feed"),
            F.lit("?lat="), geo.shortest_decimal("Latitude"),
            F.lit("&lon="), geo.shortest_decimal("Longitude"),
            F.lit("&units=metric"),
        ).alias("url"),
    )


def ambiguous_location_points(cities: DataFrame) -> DataFrame:
    """Map points that two or more distinct valid rows round to; they all get the same facts."""
    rows = valid_locations(cities).select("Name", "Latitude", "Longitude").distinct()
    return (
        rows.groupBy(
            geo.point_coordinate("Longitude").alias("point_longitude"),
            geo.point_coordinate("Latitude").alias("point_latitude"),
        )
        .agg(
            F.count(F.lit(1)).alias("locations"),
            F.array_sort(F.collect_set("Name")).alias("names"),
        )
        .filter(F.col("locations") >= 2)
    )


@F.pandas_udf(T.StringType())
def normalised_name(names: pd.Series) -> pd.Series:
    """A tidy name under full case folding, in NFC again: spellings that mean one name give one value."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", _tidy(s).casefold()))


def _tidy(name: str) -> str:
    """Unicode NFC, outer white space trimmed, inner runs of white space as one space."""
    return " ".join(unicodedata.normalize("NFC", name).split())


@F.pandas_udf(T.StringType())
def tidy_name(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else _tidy(s))


def clean_city_list(cities: DataFrame) -> DataFrame:
    """Each city once: rows with the same four-decimal point and, whatever their case and spacing, the same name
    are merged under their most frequent spelling, the first by code points on a tie.

    ``source_rows`` counts the rows merged. Different names at a point, and a name at different points, stay apart.
    """
    rows = valid_locations(cities).filter(F.col("Name").rlike(r"(?U)\S"))
    key = ["Latitude", "Longitude", "norm_name"]
    spellings = rows.select(geo.point_coordinate("Latitude").alias("Latitude"), geo.point_coordinate("Longitude").alias("Longitude"),
                            normalised_name("Name").alias("norm_name"), tidy_name("Name").alias("Name")).groupBy(*key, "Name").count()
    best = F.min(F.struct((-F.col("count")).alias("less"), "Name"))
    return spellings.groupBy(*key).agg(best.alias("best"), F.sum("count").alias("source_rows")).select("best.Name", "Latitude", "Longitude", "source_rows")


def location_name_conflicts(cities: DataFrame) -> DataFrame:
    """Names that, ignoring case, spacing and Unicode composition, stand for two or more map points.

    ``spellings`` counts the raw names grouped under a normalised name, ``points`` the distinct
    four-decimal points they sit at.
    """
    rows = cities.filter(F.col("Name").isNotNull() & geo.valid_coordinates("Latitude", "Longitude"))
    return (
        rows.select(normalised_name("Name").alias("norm_name"), "Name",
                    F.struct(geo.point_coordinate("Latitude").alias("lat"),
                             geo.point_coordinate("Longitude").alias("lon")).alias("point"))
        .groupBy("norm_name")
        .agg(F.count_distinct("Name").alias("spellings"), F.count_distinct("point").alias("points"))
        .filter(F.col("points") >= 2)
    )
