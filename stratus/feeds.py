"""The two weather feeds, described as data so one implementation serves both."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus import schemas
from stratus.operators import flatten


@dataclass(frozen=True)
class Feed:
    name: str            # lake and table prefix: 'current' or 'forecast'
    service_path: str    # request path and response label: 'weather' or 'forecast'
    document: str        # DDL of the response body
    fact_table: str
    fact_ddl: str
    required: tuple[str, ...]   # top-level keys a usable document must carry, non-null
    flatten: Callable[[DataFrame], DataFrame]
    fact_count: Callable[[Column], Column]
    partition_time: str  # timestamp column whose UTC date partitions the fact table
    optional_fields: str  # DDL of flattened fields the service adds only sometimes

    def fact_columns(self) -> list[str]:
        return schemas.column_names(self.fact_ddl)

    def missing_array(self, doc: Column) -> Column:
        """True when a required array or header is absent or null."""
        cond = F.lit(False)
        for key in self.required:
            cond = cond | doc[key].isNull()
        return cond


CURRENT = Feed(
    name="current",
    service_path="weather",
    document=schemas.CURRENT_DOCUMENT,
    fact_table="current_weather",
    fact_ddl=schemas.CURRENT_WEATHER,
    required=("weather",),
    flatten=flatten.current_facts,
    fact_count=flatten.current_fact_count,
    partition_time="date_unix",
    optional_fields="rain_1h double",  # rain over the last hour, present only when it rained
)

FORECAST = Feed(
    name="forecast",
    service_path="forecast",
    document=schemas.FORECAST_DOCUMENT,
    fact_table="forecast_weather",
    fact_ddl=schemas.FORECAST_WEATHER,
    required=("list", "city"),
    flatten=flatten.forecast_facts,
    fact_count=flatten.forecast_fact_count,
    partition_time="date_text",
    optional_fields="snow_3h double",  # snow over the slot, present only when snow is forecast
)

FEEDS = {"current": CURRENT, "forecast": FORECAST}
