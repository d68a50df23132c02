"""Polls: current fact rows collapsed over their condition columns.

A poll loaded twice, or reported with several conditions, is several fact rows; most analytics
count it once.  ``polls`` is that distinct set; ``polls_with_rain`` also says whether any of the
poll's conditions was a rain group.  Both are one partial-aggregated shuffle on all poll columns,
which spreads a hot city's rows over every partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions.time import is_rain


def keyed(current: DataFrame) -> DataFrame:
    return current.filter(F.col("id").isNotNull() & F.col("date_unix").isNotNull())


def polls(current: DataFrame, require_keys: bool = True) -> DataFrame:
    """Distinct polls (nulls equal); by default only those with an id and an observation time."""
    src = keyed(current) if require_keys else current
    return src.select(*schemas.poll_columns()).distinct()


def polls_with_rain(current: DataFrame) -> DataFrame:
    """Distinct polls with ``rainy``: some row of the poll has a rain-group condition."""
    return keyed(current).groupBy(*schemas.poll_columns()).agg(
        F.bool_or(is_rain("weather_main")).alias("rainy")
    )


def rainy_times(current: DataFrame) -> DataFrame:
    """Distinct (id, date_unix), both non-null, with ``rainy`` when any row there is rain."""
    return keyed(current).groupBy("id", "date_unix").agg(F.bool_or(is_rain("weather_main")).alias("rainy"))
