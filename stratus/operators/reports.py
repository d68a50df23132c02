"""The two dashboard reports and the day/night gap derived from the first.

``forecast_daily``: per location, UTC date and day or night, the mean forecast temperature and
chance of rain over every stored forecast row.  ``forecast_vs_current``: per location and date,
the observed mean against the mean of that date's day and night forecast means.

Both aggregate the facts by map point *before* matching them to locations: a fact matches every
location at its point, so per-point sums and counts are all a location needs.  The shuffle then
carries one partial row per point, date and day part from each task instead of every fact row,
and one hot city costs no more than any other.  The location side is small and broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import exact
from stratus.functions.time import utc_date
from stratus.operators.locations import location_dimension

DAILY_COLUMNS = ["city_coord", "name", "date", "part_of_day", "average_temp",
                 "avg_precipitation_probability"]
COMPARISON_COLUMNS = ["city_coord", "name", "date", "average_current_temp",
                      "average_forecast_temp", "difference"]


def daypart_label(code) -> F.Column:
    """``'d'`` is day; every other code, null included, is night."""
    return F.when(F.col(code) == "d", "day").otherwise("night")


def _with_locations(point_sums: DataFrame, cities: DataFrame) -> DataFrame:
    dim = location_dimension(cities)
    return point_sums.join(dim, ["point_lon", "point_lat"], "inner")


def _added(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Sums of several batches as one; the columns that aren't keys are whole numbers, so nothing is lost."""
    return sums.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums.columns if c not in keys])


def forecast_sums(forecast: DataFrame) -> DataFrame:
    """Exact sums and counts per map point, date and day part: all that the day/night summary needs of the facts."""
    return (
        forecast.select(
            F.col("longitude").alias("point_lon"),
            F.col("latitude").alias("point_lat"),
            utc_date("date_text").alias("date"),
            daypart_label("part_of_day").alias("part_of_day"),
            exact.scaled("main_temp", 2).alias("t"),
            exact.scaled("precipitation_probability", 4).alias("p"),
        )
        .groupBy("point_lon", "point_lat", "date", "part_of_day")
        .agg(F.sum("t").alias("t_sum"), F.count("t").alias("t_n"),
             F.sum("p").alias("p_sum"), F.count("p").alias("p_n"))
    )


def forecast_daily(cities: DataFrame, forecast: DataFrame) -> DataFrame:
    """Day/night forecast means per (name, city_coord, date, part_of_day), exactly rounded."""
    return forecast_daily_of(cities, forecast_sums(forecast))


def forecast_daily_of(cities: DataFrame, sums: DataFrame) -> DataFrame:
    """The day/night summary from ``forecast_sums`` of one or several batches."""
    per_point = _added(sums, ["point_lon", "point_lat", "date", "part_of_day"])
    return _with_locations(per_point, cities).select(
        "city_coord", "name", "date", "part_of_day",
        exact.rounded_mean(F.col("t_sum"), F.col("t_n")).alias("average_temp"),
        exact.rounded_mean(F.col("p_sum"), F.col("p_n")).alias("avg_precipitation_probability"),
    )


def observed_sums(current: DataFrame) -> DataFrame:
    """Exact sums and counts of observed temperature per map point and date."""
    return (
        current.select(
            F.col("longitude").alias("point_lon"),
            F.col("latitude").alias("point_lat"),
            utc_date("date_unix").alias("date"),
            exact.scaled("main_temp", 2).alias("t"),
        )
        .groupBy("point_lon", "point_lat", "date")
        .agg(F.sum("t").alias("c_sum"), F.count("t").alias("c_n"))
    )


def forecast_vs_current(cities: DataFrame, current: DataFrame, daily: DataFrame) -> DataFrame:
    """Observed daily mean per location against the mean of the same name's day/night means."""
    return comparison_of(cities, observed_sums(current), daily)


def comparison_of(cities: DataFrame, sums: DataFrame, daily: DataFrame) -> DataFrame:
    """The comparison from ``observed_sums`` of one or several batches.

    ``daily`` is a ``forecast_daily`` result, live or stored.  Its rows join on name and date
    only, so same-named locations share forecasts; each daily row counts once however many
    observations meet it, which is why observations are summed per location first.
    """
    observed = _with_locations(_added(sums, ["point_lon", "point_lat", "date"]), cities)
    forecast = daily.groupBy("name", "date").agg(
        F.sum(exact.scaled("average_temp", 2)).alias("f_sum"),
        F.count("average_temp").alias("f_n"),
    )
    j = observed.join(forecast, ["name", "date"], "inner")
    c_sum, c_n, f_sum, f_n = F.col("c_sum"), F.col("c_n"), F.col("f_sum"), F.col("f_n")
    diff = exact.rounded_ratio(f_sum * c_n - c_sum * f_n, f_n * c_n).cast("double") / 100
    return j.select(
        "city_coord", "name", "date",
        exact.rounded_mean(c_sum, c_n).alias("average_current_temp"),
        exact.exact_mean(f_sum, f_n).alias("average_forecast_temp"),
        diff.alias("difference"),
    )


def daypart_gap(daily: DataFrame) -> DataFrame:
    """Per location and date, how much warmer the forecast day is than the night."""
    day = F.max(F.when(F.col("part_of_day") == "day", F.col("average_temp")))
    night = F.max(F.when(F.col("part_of_day") == "night", F.col("average_temp")))
    g = (
        daily.groupBy("name", "city_coord", "date")
        .agg(day.alias("day_temp"), night.alias("night_temp"))
        .filter(F.col("day_temp").isNotNull() & F.col("night_temp").isNotNull())
    )
    gap = (exact.scaled("day_temp") - exact.scaled("night_temp")).cast("double") / 100
    return g.select("name", "city_coord", "date", "day_temp", "night_temp", gap.alias("gap"))


def comparison_gaps(cities: DataFrame, current: DataFrame, daily: DataFrame) -> DataFrame:
    """Per location, the longest stretches of dates without a difference in the comparison, and which side was there.

    The dates run from the first to the last of the whole comparison; without one there are no gaps.
    """
    sums, place = observed_sums(current), ["name", "city_coord"]
    first, last = comparison_of(cities, sums, daily).agg(F.min("date"), F.max("date")).first()
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")))
    grid = location_dimension(cities).select(*place).distinct().select(*place, days.alias("date"), F.lit(False).alias("seen"))
    seen = _with_locations(sums, cities).filter(F.col("c_n") > 0).select(*place, "date", F.lit(True).alias("seen")).filter(F.col("date").between(first, last))
    forecast = daily.filter(F.col("average_temp").isNotNull()).select("name", "date").distinct().withColumn("told", F.lit(True))
    # Joined before they are grouped: rows dealt out by name and date also lie right for grouping by location and date.
    flags = grid.unionByName(seen).join(forecast, ["name", "date"], "left").groupBy(*place, "date").agg(
        F.bool_or("seen").alias("has_observation"), F.coalesce(F.bool_or("told"), F.lit(False)).alias("has_forecast"))
    same = [*place, "has_observation", "has_forecast"]
    blank = flags.filter(~(F.col("has_observation") & F.col("has_forecast")))
    run = F.date_sub("date", F.row_number().over(Window.partitionBy(*same).orderBy("date")))  # the same within an unbroken stretch
    return blank.withColumn("run", run).groupBy(*same, "run").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").cast("int").alias("days")).select(
        *place, "first_date", "last_date", "days", "has_observation", "has_forecast")


def changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What differs between two versions of the day/night summary: rows added, removed or changed, with both
    versions' values. Keys and values are compared null-safely; applying the rows to ``old`` gives ``new``."""
    keys, values = ["city_coord", "name", "date", "part_of_day"], ["average_temp", "avg_precipitation_probability"]
    both = old.withColumn("version", F.lit("old")).unionByName(new.withColumn("version", F.lit("new")))
    sides = both.groupBy(*keys).agg(*[F.max(F.when(F.col("version") == v, F.struct(*values))).alias(v) for v in ("old", "new")])
    kind = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return sides.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        *keys, kind.alias("change"), *[F.col(v)[c].alias(f"{v}_{c}") for c in values for v in ("old", "new")])


# Reference SQL (DuckDB) for the reports, over views named like the input tables.  It restates
# the rules with the same exact integer arithmetic.
LOCATION_POINTS_SQL = """
    SELECT DISTINCT
        round(CAST(CAST(Longitude AS VARCHAR) AS DECIMAL(38,12)), 4)::DOUBLE AS point_lon,
        round(CAST(CAST(Latitude AS VARCHAR) AS DECIMAL(38,12)), 4)::DOUBLE AS point_lat,
        CAST(Latitude AS VARCHAR) || ', ' || CAST(Longitude AS VARCHAR) AS city_coord,
        Name AS name
    FROM target_cities
    WHERE Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180
      AND isfinite(Latitude) AND isfinite(Longitude)
"""

FORECAST_DAILY_SQL = f"""
WITH loc AS ({LOCATION_POINTS_SQL}),
f AS (
    SELECT longitude AS point_lon, latitude AS point_lat,
           CAST(timezone('UTC', date_text) AS DATE) AS date,
           CASE WHEN part_of_day = 'd' THEN 'day' ELSE 'night' END AS part_of_day,
           CAST(round(main_temp * 100) AS BIGINT) AS t,
           CAST(round(precipitation_probability * 10000) AS BIGINT) AS p
    FROM forecast_weather
),
s AS (
    SELECT l.city_coord, l.name, f.date, f.part_of_day,
           sum(t) AS ts, count(t) AS tn, sum(p) AS ps, count(p) AS pn
    FROM f JOIN loc l ON f.point_lon = l.point_lon AND f.point_lat = l.point_lat
    GROUP BY ALL
)
SELECT city_coord, name, date, part_of_day,
       CASE WHEN tn > 0 THEN (sign(ts)::BIGINT * ((2 * abs(ts) + tn) // (2 * tn)))::DOUBLE / 100 END
           AS average_temp,
       CASE WHEN pn > 0 THEN (sign(ps)::BIGINT * ((2 * abs(ps) + pn) // (2 * pn)))::DOUBLE / 100 END
           AS avg_precipitation_probability
FROM s
"""

FORECAST_VS_CURRENT_SQL = f"""
WITH loc AS ({LOCATION_POINTS_SQL}),
daily AS ({FORECAST_DAILY_SQL}),
obs AS (
    SELECT l.city_coord, l.name, CAST(timezone('UTC', c.date_unix) AS DATE) AS date,
           sum(CAST(round(c.main_temp * 100) AS BIGINT)) AS cs, count(c.main_temp) AS cn
    FROM current_weather c JOIN loc l ON c.longitude = l.point_lon AND c.latitude = l.point_lat
    GROUP BY ALL
),
fc AS (
    SELECT name, date, sum(CAST(round(average_temp * 100) AS BIGINT)) AS fs,
           count(average_temp) AS fn
    FROM daily GROUP BY ALL
),
j AS (SELECT o.*, fc.fs, fc.fn FROM obs o JOIN fc ON o.name = fc.name AND o.date = fc.date)
SELECT city_coord, name, date,
       CASE WHEN cn > 0 THEN (sign(cs)::BIGINT * ((2 * abs(cs) + cn) // (2 * cn)))::DOUBLE / 100 END
           AS average_current_temp,
       CASE WHEN fn > 0 THEN fs::DOUBLE / (100 * fn) END AS average_forecast_temp,
       CASE WHEN fn > 0 AND cn > 0 THEN
           (sign(fs * cn - cs * fn)::BIGINT
            * ((2 * abs(fs * cn - cs * fn) + fn * cn) // (2 * fn * cn)))::DOUBLE / 100 END
           AS difference
FROM j
"""

COMPARISON_GAPS_SQL = f"""
WITH c AS ({FORECAST_VS_CURRENT_SQL}),
loc AS (SELECT DISTINCT name, city_coord, point_lon, point_lat FROM ({LOCATION_POINTS_SQL})),
days AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM c),
obs AS (SELECT DISTINCT longitude, latitude, CAST(timezone('UTC', date_unix) AS DATE) AS date FROM current_weather WHERE main_temp IS NOT NULL),
fc AS (SELECT DISTINCT name, date FROM ({FORECAST_DAILY_SQL}) WHERE average_temp IS NOT NULL),
f AS (
    SELECT l.name, l.city_coord, d.date,
           EXISTS (SELECT 1 FROM obs o WHERE o.longitude = l.point_lon AND o.latitude = l.point_lat AND o.date = d.date) AS has_observation,
           EXISTS (SELECT 1 FROM fc WHERE fc.name = l.name AND fc.date = d.date) AS has_forecast
    FROM loc l, days d
),
r AS (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY name, city_coord, has_observation, has_forecast ORDER BY date) AS INTEGER) AS run
    FROM f WHERE NOT (has_observation AND has_forecast)
)
SELECT name, city_coord, min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS INTEGER) AS days, has_observation, has_forecast
FROM r GROUP BY name, city_coord, has_observation, has_forecast, run
"""

DAYPART_GAP_SQL = f"""
WITH daily AS ({FORECAST_DAILY_SQL}),
g AS (
    SELECT name, city_coord, date,
           max(CASE WHEN part_of_day = 'day' THEN average_temp END) AS day_temp,
           max(CASE WHEN part_of_day = 'night' THEN average_temp END) AS night_temp
    FROM daily GROUP BY ALL
)
SELECT name, city_coord, date, day_temp, night_temp,
       (CAST(round(day_temp * 100) AS BIGINT) - CAST(round(night_temp * 100) AS BIGINT))::DOUBLE / 100
           AS gap
FROM g WHERE day_temp IS NOT NULL AND night_temp IS NOT NULL
"""
