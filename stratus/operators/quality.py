"""Data-quality checks on the fact tables: repeats, impossible values and unmatched points."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.functions import geo
from stratus.operators.locations import valid_locations

# Physically possible ranges per rule: (rule, column, low, high); None means unbounded.
RANGE_RULES = (
    ("temp", "main_temp", -90.0, 60.0),
    ("humidity", "main_humidity", 0, 100),
    ("pressure", "main_pressure", 850, 1090),
    ("clouds", "clouds_all", 0, 100),
    ("wind_direction", "wind_direction", 0, 360),
    ("wind_speed", "wind_speed", 0.0, None),
)
FORECAST_ONLY_RULES = (("precipitation_probability", "precipitation_probability", 0.0, 1.0),)


def duplicate_summary(df: DataFrame, table_name: str) -> DataFrame:
    """Total, distinct and repeated rows of one table (rows equal in every column)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.sum("_n").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("_n") > 1, 1)).alias("repeated_groups"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        "distinct_rows", "repeated_groups",
        (F.coalesce(F.col("total_rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("surplus_rows"),
    )


def deduplicate(df: DataFrame) -> DataFrame:
    """Each distinct row once; rows differing in any column are all kept."""
    return df.distinct()


def _rules_for(table_name: str):
    return RANGE_RULES + (FORECAST_ONLY_RULES if table_name == "forecast_weather" else ())


def _broken(col: str, low, high):
    c = F.col(col)
    cond = F.lit(False)
    if low is not None:
        cond = cond | (c < low)
    if high is not None:
        cond = cond | (c > high)
    return F.coalesce(cond, F.lit(False))


def range_violations(df: DataFrame, table_name: str) -> DataFrame:
    """Violating rows with the rule they break (a row breaking two rules appears twice)."""
    rules = _rules_for(table_name)
    broken = F.filter(F.array(*[F.when(_broken(c, lo, hi), F.lit(r)) for r, c, lo, hi in rules]),
                      lambda x: x.isNotNull())
    return df.withColumn("rule", F.explode(broken)).withColumn("table_name", F.lit(table_name))


def range_counts(violations: DataFrame, tables: list[str]) -> DataFrame:
    """Violations per table and rule, with a zero row for every rule that nothing breaks."""
    counts = violations.groupBy("table_name", "rule").agg(F.count(F.lit(1)).alias("violations"))
    spark = violations.sparkSession
    all_rules = spark.createDataFrame(
        [(t, r) for t in tables for r, *_ in _rules_for(t)], "table_name string, rule string")
    return all_rules.join(counts, ["table_name", "rule"], "left").select(
        "table_name", "rule", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))


def unmatched_facts(cities: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """Fact coordinates that no valid location's rounded point equals, with their row counts."""
    points = valid_locations(cities).select(
        geo.point_coordinate("Latitude").alias("latitude"),
        geo.point_coordinate("Longitude").alias("longitude")).distinct()
    parts = []
    for feed, df in facts.items():
        per_point = df.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("fact_rows"))
        parts.append(per_point.join(points, ["latitude", "longitude"], "left_anti")
                     .select(F.lit(feed).alias("feed"), "latitude", "longitude", "fact_rows"))
    return reduce(DataFrame.unionByName, parts)
