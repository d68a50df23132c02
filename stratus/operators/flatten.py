"""Weather documents to fact rows.

A feed is described by its document schema and one ``select``: the current feed explodes the
condition array, the forecast feed explodes its slots and then each slot's conditions, carrying
the city header along.  Nothing here shuffles; the plan is one scan, a parse and a generator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions.json import number, text


def _epoch(c: Column) -> Column:
    return F.timestamp_seconds(c)


def current_facts(parsed: DataFrame, doc: str = "doc") -> DataFrame:
    """One row per element of ``doc.weather``: the 29 current columns (plus any kept extras).

    ``parsed`` holds the document struct in ``doc`` and the envelope's ``datetime_extracted``;
    its other columns are carried after the fact columns.
    """
    d = F.col(doc)
    rows = parsed.select("*", F.explode(d["weather"]).alias("_w"))
    w = F.col("_w")
    return rows.select(
        w["id"].alias("weather_id"),
        text(w["main"]).alias("weather_main"),
        text(w["description"]).alias("weather_description"),
        text(w["icon"]).alias("weather_icon"),
        text(d["base"]).alias("base"),
        d["visibility"].alias("visibility"),
        _epoch(d["dt"]).alias("date_unix"),
        d["timezone"].alias("timezone"),
        d["id"].alias("id"),
        text(d["name"]).alias("name"),
        d["cod"].alias("cod"),
        number(d["coord"]["lon"]).alias("longitude"),
        number(d["coord"]["lat"]).alias("latitude"),
        number(d["main"]["temp"]).alias("main_temp"),
        number(d["main"]["feels_like"]).alias("main_feels_like"),
        number(d["main"]["temp_min"]).alias("main_temp_min"),
        number(d["main"]["temp_max"]).alias("main_temp_max"),
        d["main"]["pressure"].alias("main_pressure"),
        d["main"]["humidity"].alias("main_humidity"),
        number(d["wind"]["speed"]).alias("wind_speed"),
        d["wind"]["deg"].alias("wind_direction"),
        number(d["wind"]["gust"]).alias("wind_gust"),
        d["clouds"]["all"].alias("clouds_all"),
        d["sys"]["type"].alias("sys_type"),
        d["sys"]["id"].alias("sys_id"),
        text(d["sys"]["country"]).alias("country"),
        _epoch(d["sys"]["sunrise"]).alias("sunrise"),
        _epoch(d["sys"]["sunset"]).alias("sunset"),
        F.col("datetime_extracted"),
        *[c for c in parsed.columns if c not in (doc, "datetime_extracted")],
    )


def forecast_facts(parsed: DataFrame, doc: str = "doc") -> DataFrame:
    """One row per slot and condition: the 31 forecast columns, city header repeated."""
    d = F.col(doc)
    city = d["city"]
    slots = parsed.select("*", F.explode(d["list"]).alias("_s"))
    rows = slots.select("*", F.explode(F.col("_s")["weather"]).alias("_w"))
    s, w = F.col("_s"), F.col("_w")
    m = s["main"]
    return rows.select(
        w["id"].alias("main_id"),
        text(w["main"]).alias("weather"),
        text(w["description"]).alias("main_description"),
        text(w["icon"]).alias("main_icon"),
        _epoch(s["dt"]).alias("date_unix"),
        F.try_to_timestamp(text(s["dt_txt"]), F.lit("yyyy-MM-dd HH:mm:ss")).alias("date_text"),
        s["visibility"].alias("visibility"),
        number(m["temp"]).alias("main_temp"),
        number(m["feels_like"]).alias("main_feels_like"),
        number(m["temp_min"]).alias("main_temp_min"),
        number(m["temp_max"]).alias("main_temp_max"),
        m["pressure"].alias("main_pressure"),
        m["sea_level"].alias("sea_level_pressure"),
        m["grnd_level"].alias("ground_level_pressure"),
        m["humidity"].alias("main_humidity"),
        number(m["temp_kf"]).alias("main_temp_kf"),
        number(s["pop"]).alias("precipitation_probability"),
        s["clouds"]["all"].alias("clouds_all"),
        number(s["rain"]["3h"]).alias("rain_3h"),
        text(s["sys"]["pod"]).alias("part_of_day"),
        number(s["wind"]["speed"]).alias("wind_speed"),
        s["wind"]["deg"].alias("wind_direction"),
        number(s["wind"]["gust"]).alias("wind_gust"),
        text(city["name"]).alias("city"),
        number(city["coord"]["lat"]).alias("latitude"),
        number(city["coord"]["lon"]).alias("longitude"),
        text(city["country"]).alias("country"),
        city["timezone"].alias("timezone"),
        _epoch(city["sunrise"]).alias("sunrise"),
        _epoch(city["sunset"]).alias("sunset"),
        F.col("datetime_extracted"),
        *[c for c in parsed.columns if c not in (doc, "datetime_extracted")],
    )


def current_fact_count(doc: Column) -> Column:
    """Fact rows a current document yields: its condition elements."""
    return F.greatest(F.coalesce(F.size(doc["weather"]), F.lit(0)), F.lit(0)).cast("bigint")


def forecast_fact_count(doc: Column) -> Column:
    """Fact rows a forecast document yields: condition elements over all slots."""

    def per_slot(acc, slot):
        return acc + F.greatest(F.coalesce(F.size(slot["weather"]), F.lit(0)), F.lit(0))

    return F.aggregate(doc["list"], F.lit(0).cast("bigint"), per_slot)

