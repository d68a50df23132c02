"""Schemas of the weather documents, the response envelope and the fact tables, as DDL text.

``struct(ddl)`` turns one into a ``StructType``; it needs a running session.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql.types import StructType

# Texts of the documents are read as they are: a text column would take numbers and objects, too.
CONDITION = "array<struct<id:bigint,main:variant,description:variant,icon:variant>>"

# Current-conditions document, as the weather service returns it.  Fields not listed are dropped.
CURRENT_DOCUMENT = (
    f"""coord struct<lon:double,lat:double>, weather {CONDITION}, base variant,
    main struct<temp:double,feels_like:double,temp_min:double,temp_max:double,pressure:bigint,humidity:bigint>,
    visibility bigint, wind struct<speed:double,deg:bigint,gust:double>, clouds struct<`all`:bigint>,
    dt bigint, sys struct<type:bigint,id:bigint,country:variant,sunrise:bigint,sunset:bigint>,
    timezone bigint, id bigint, name variant, cod bigint, _corrupt_record string"""
)

# Five-day forecast document: a list of three-hour slots and a city header.
FORECAST_DOCUMENT = (
    f"""list array<struct<dt:bigint,
        main:struct<temp:double,feels_like:double,temp_min:double,temp_max:double,pressure:bigint,
                    sea_level:bigint,grnd_level:bigint,humidity:bigint,temp_kf:double>,
        weather:{CONDITION}, clouds:struct<`all`:bigint>, wind:struct<speed:double,deg:bigint,gust:double>,
        visibility:bigint, pop:double, rain:struct<`3h`:double>, sys:struct<pod:variant>, dt_txt:variant>>,
    city struct<id:bigint,name:variant,coord:struct<lat:double,lon:double>,country:variant,
                timezone:bigint,sunrise:bigint,sunset:bigint>,
    _corrupt_record string"""
)

RESPONSES = (
    """request_id bigint, run_id bigint, Name string, url string, datetime_extracted timestamp,
    status int, body string, error string, attempts int"""
)

CURRENT_WEATHER = (
    """weather_id bigint, weather_main string, weather_description string, weather_icon string,
    base string, visibility bigint, date_unix timestamp, timezone bigint, id bigint, name string,
    cod bigint, longitude double, latitude double, main_temp double, main_feels_like double,
    main_temp_min double, main_temp_max double, main_pressure bigint, main_humidity bigint,
    wind_speed double, wind_direction bigint, wind_gust double, clouds_all bigint, sys_type bigint,
    sys_id bigint, country string, sunrise timestamp, sunset timestamp, datetime_extracted timestamp"""
)

FORECAST_WEATHER = (
    """main_id bigint, weather string, main_description string, main_icon string,
    date_unix timestamp, date_text timestamp, visibility bigint, main_temp double,
    main_feels_like double, main_temp_min double, main_temp_max double, main_pressure bigint,
    sea_level_pressure bigint, ground_level_pressure bigint, main_humidity bigint,
    main_temp_kf double, precipitation_probability double, clouds_all bigint, rain_3h double,
    part_of_day string, wind_speed double, wind_direction bigint, wind_gust double, city string,
    latitude double, longitude double, country string, timezone bigint, sunrise timestamp,
    sunset timestamp, datetime_extracted timestamp"""
)

LOCATIONS = "Name string, Latitude double, Longitude double"

TABLE_SCHEMAS = {
    "current_weather": CURRENT_WEATHER,
    "forecast_weather": FORECAST_WEATHER,
    "target_cities": LOCATIONS,
    "current_responses": RESPONSES,
    "forecast_responses": RESPONSES,
}

# The condition columns of each fact table; the other columns identify one poll (or slot).
CURRENT_CONDITION_COLUMNS = ("weather_id", "weather_main", "weather_description", "weather_icon")
FORECAST_CONDITION_COLUMNS = ("main_id", "weather", "main_description", "main_icon")


@lru_cache(maxsize=None)
def struct(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    return [f.name for f in struct(ddl).fields]


def poll_columns() -> list[str]:
    """Current fact columns that describe the poll itself, not one of its conditions."""
    return [f.name for f in struct(CURRENT_WEATHER).fields if f.name not in CURRENT_CONDITION_COLUMNS]


def slot_columns() -> list[str]:
    """Forecast fact columns that describe the slot itself, not one of its conditions."""
    return [f.name for f in struct(FORECAST_WEATHER).fields if f.name not in FORECAST_CONDITION_COLUMNS]
