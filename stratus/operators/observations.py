"""Analytics over the current-conditions fact table.

Every function takes the ``current_weather`` DataFrame and returns a result DataFrame.  Grouped
statistics run as partial then final aggregates; ordered ones use the bucketed helpers of
``sequences`` so one busy city does not become one busy task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions import time as tm
from stratus.operators import sequences as seq
from stratus.operators.polls import keyed, polls, polls_with_rain, rainy_times

CONDITION_GROUPS = ("Clear", "Clouds", "Rain", "Drizzle", "Thunderstorm", "Mist", "Haze")  # pivot columns
WIND_BANDS = (2.0, 5.0, 10.0)  # m/s upper bounds of speed bands 0, 1 and 2; band 3 is the rest
HOUR_MICROS = 3600 * 1_000_000


def daily_observed_extremes(current: DataFrame) -> DataFrame:
    return polls(current).groupBy("id", tm.utc_date("date_unix").alias("date")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.min("main_temp").alias("min_temp"),
        F.max("main_temp").alias("max_temp"),
        F.avg("main_temp").alias("mean_temp"),
    )


def feels_like_gap(current: DataFrame) -> DataFrame:
    p = polls(current).filter(F.col("main_temp").isNotNull() & F.col("main_feels_like").isNotNull())
    gap = F.col("main_feels_like") - F.col("main_temp")
    return p.groupBy("id", tm.utc_date("date_unix").alias("date")).agg(
        F.count(F.lit(1)).alias("polls"), F.avg(gap).alias("mean_gap"), F.max(gap).alias("max_gap"),
    )


def grid_daily_summary(current: DataFrame) -> DataFrame:
    p = polls(current).filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return p.groupBy(
        F.floor("latitude").cast("int").alias("cell_lat"),
        F.floor("longitude").cast("int").alias("cell_lon"),
        tm.utc_date("date_unix").alias("date"),
    ).agg(
        F.count(F.lit(1)).alias("polls"),
        F.countDistinct("id").alias("cities"),
        F.avg("main_temp").alias("mean_temp"),
        F.max("wind_speed").alias("max_wind"),
    )


def country_date_rollup(current: DataFrame) -> DataFrame:
    """Per country and date, per country, and overall, in one rollup."""
    g = polls(current).rollup("country", tm.utc_date("date_unix").alias("date")).agg(
        F.count(F.lit(1)).alias("polls"), F.avg("main_temp").alias("mean_temp"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "country_date").when(F.col("_gid") == 1, "country").otherwise("all")
    return g.select(level.alias("level"), "country", "date", "polls", "mean_temp")


def condition_pivot(current: DataFrame) -> DataFrame:
    rows = current.filter(F.col("id").isNotNull()).distinct()
    counts = [F.sum(F.when(F.col("weather_main") == g, 1).otherwise(0)).cast("bigint").alias(g.lower())
              for g in CONDITION_GROUPS]
    other = F.sum(F.when(F.col("weather_main").isin(*CONDITION_GROUPS), 0).otherwise(1)).cast("bigint")
    return rows.groupBy("id").agg(*counts, other.alias("other"))


def condition_frequency(current: DataFrame) -> DataFrame:
    carried = keyed(current).select(*schemas.poll_columns(), "weather_main").distinct()
    per_main = carried.groupBy("id", "weather_main").agg(F.count(F.lit(1)).alias("polls"))
    per_id = polls(current).groupBy("id").agg(F.count(F.lit(1)).alias("_all"))
    return per_main.join(per_id, "id").select(
        "id", "weather_main", "polls", (F.col("polls") / F.col("_all")).alias("share"))


def monthly_city_climate(current: DataFrame) -> DataFrame:
    p = polls_with_rain(current)
    return p.groupBy("id", F.trunc(tm.utc_date("date_unix"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.avg("main_temp").alias("mean_temp"),
        F.min("main_temp").alias("min_temp"),
        F.max("main_temp").alias("max_temp"),
        F.avg(F.col("rainy").cast("double")).alias("rainy_share"),
    )


def humidity_temp_correlation(current: DataFrame) -> DataFrame:
    p = polls(current).filter(F.col("main_temp").isNotNull() & F.col("main_humidity").isNotNull())
    g = p.groupBy("id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.corr(F.col("main_humidity").cast("double"), "main_temp").alias("_r"),
        F.min("main_humidity").alias("_hmin"), F.max("main_humidity").alias("_hmax"),
        F.min("main_temp").alias("_tmin"), F.max("main_temp").alias("_tmax"),
    ).filter(F.col("polls") >= 3)
    flat = (F.col("_hmin") == F.col("_hmax")) | (F.col("_tmin") == F.col("_tmax"))
    return g.select("id", "polls", F.when(~flat, F.col("_r")).alias("correlation"))


TREND_ORIGIN = "2025-06-01 00:00:00"  # t = 0 of the fitted trend line, UTC


def temperature_trend(current: DataFrame) -> DataFrame:
    """Least-squares line of temperature against time in days, per city id."""
    p = polls(current).filter(F.col("main_temp").isNotNull())
    t = (F.unix_micros("date_unix") - F.unix_micros(F.lit(TREND_ORIGIN).cast("timestamp"))) / 86_400_000_000
    g = p.withColumn("t", t).groupBy("id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.covar_pop("t", "main_temp").alias("_cov"), F.var_pop("t").alias("_var"),
        F.avg("t").alias("_tm"), F.avg("main_temp").alias("_ym"),
        F.min("date_unix").alias("_first"), F.max("date_unix").alias("_last"),
    ).filter(F.col("_first") < F.col("_last"))
    slope = F.col("_cov") / F.col("_var")
    return g.select("id", "polls", slope.alias("slope_per_day"),
                    (F.col("_ym") - slope * F.col("_tm")).alias("intercept"))


def daily_means(current: DataFrame) -> DataFrame:
    """Per (id, UTC date): mean temperature of its polls with a temperature."""
    p = polls(current).filter(F.col("main_temp").isNotNull())
    return p.groupBy("id", tm.utc_date("date_unix").alias("date")).agg(F.avg("main_temp").alias("mean_temp"))


def rolling_7day_mean(current: DataFrame) -> DataFrame:
    """Seven-day rolling mean of daily means; windows run over the small per-day summary."""
    d = daily_means(current).withColumn("_day", F.unix_date("date"))
    w = Window.partitionBy("id").orderBy("_day").rangeBetween(-6, 0)
    return d.select(
        "id", "date",
        F.count("mean_temp").over(w).cast("int").alias("days_in_window"),
        F.avg("mean_temp").over(w).alias("rolling_mean_7d"),
    )


def hottest_cities_daily(current: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` ids by daily mean temperature per date (a per-group top-k)."""
    w = Window.partitionBy("date").orderBy(F.col("mean_temp").desc(), F.col("id").asc())
    ranked = daily_means(current).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("date", F.col("rank").cast("int"), "id", "mean_temp")


def wind_rose(current: DataFrame) -> DataFrame:
    p = polls(current).filter(F.col("wind_direction").isNotNull() & F.col("wind_speed").isNotNull())
    sector = F.floor(F.pmod(F.col("wind_direction") + 11.25, F.lit(360.0)) / 22.5).cast("int")
    speed = F.col("wind_speed")
    band = (F.when(speed < WIND_BANDS[0], 0).when(speed < WIND_BANDS[1], 1)
            .when(speed < WIND_BANDS[2], 2).otherwise(3))
    g = p.groupBy("id", sector.alias("sector"), band.alias("band")).agg(F.count(F.lit(1)).alias("polls"))
    total = F.sum("polls").over(Window.partitionBy("id"))
    return g.select("id", "sector", "band", "polls", (F.col("polls") / total).alias("share"))


def daylight_length(current: DataFrame) -> DataFrame:
    pairs = (
        current.select("id", "sunrise", "sunset")
        .filter(F.col("id").isNotNull() & F.col("sunrise").isNotNull() & F.col("sunset").isNotNull()
                & (F.col("sunset") > F.col("sunrise")))
        .distinct()
    )
    minutes = (F.unix_micros("sunset") - F.unix_micros("sunrise")) / 60_000_000
    return pairs.groupBy("id", tm.utc_date("sunrise").alias("date")).agg(
        F.avg(minutes).alias("daylight_minutes"), F.count(F.lit(1)).alias("variants"))


def stale_observations(current: DataFrame, max_delay_seconds: int = 7200) -> DataFrame:
    p = polls(current, require_keys=False).filter(F.col("date_unix").isNotNull())
    delay = tm.seconds_between("datetime_extracted", "date_unix")
    return p.filter(delay > max_delay_seconds).select(
        "id", "name", "latitude", "longitude", "date_unix", "datetime_extracted",
        delay.cast("bigint").alias("delay_seconds"))


def poll_delay_profile(current: DataFrame) -> DataFrame:
    """Per poll date: count, nearest-rank median and 90th percentile, and maximum delay.

    Exact percentiles without gathering a date's polls in one place: delays are counted per
    (date, delay) value first, and the running share is taken over those counts.
    """
    p = polls(current, require_keys=False).filter(F.col("date_unix").isNotNull())
    d = p.select(tm.utc_date("datetime_extracted").alias("date"),
                 tm.seconds_between("datetime_extracted", "date_unix").cast("bigint").alias("delay"))
    counts = d.groupBy("date", "delay").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("date").orderBy("delay").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.select("date", "delay", F.sum("n").over(w).alias("cum"),
                        F.sum("n").over(Window.partitionBy("date")).alias("total"))

    def nearest_rank(q):
        return F.min(F.when(F.col("cum") >= F.col("total") * q, F.col("delay")))

    return cum.groupBy("date").agg(
        F.first("total").alias("polls"),
        nearest_rank(0.5).alias("p50_delay_s"),
        nearest_rank(0.9).alias("p90_delay_s"),
        F.max("delay").alias("max_delay_s"),
    )


def temperature_anomalies(current: DataFrame, min_polls: int = 5, z_limit: float = 3.0) -> DataFrame:
    p = polls(current).filter(F.col("main_temp").isNotNull() & F.col("timezone").isNotNull())
    p = p.withColumn("local_hour", tm.local_hour("date_unix", "timezone"))
    stats = p.groupBy("id", "local_hour").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("main_temp").alias("_mean"),
        F.stddev_pop("main_temp").alias("_std"))
    # One stats row per city and hour: broadcast it, so a city holding most polls is not one task.
    stats = stats.filter((F.col("_n") >= min_polls) & (F.col("_std") > 0))
    j = p.join(stats, ["id", "local_hour"])
    z = (F.col("main_temp") - F.col("_mean")) / F.col("_std")
    return j.withColumn("z", z).filter(F.abs("z") >= z_limit).select(
        "id", "date_unix", "datetime_extracted", "local_hour", "main_temp", "z")


def observation_gaps(current: DataFrame, max_hours: float = 6.0) -> DataFrame:
    times = keyed(current).select("id", "date_unix").distinct()
    t = seq.with_previous(times, ["id"], ["date_unix"], ["date_unix"], seq.day_bucket(F.col("date_unix")))
    hours = tm.hours_between("date_unix", "prev_date_unix")
    return t.filter(F.col("prev_date_unix").isNotNull() & (hours > max_hours)).select(
        "id", F.col("prev_date_unix").alias("gap_start"), F.col("date_unix").alias("gap_end"),
        hours.alias("gap_hours"))


def poll_cadence(current: DataFrame) -> DataFrame:
    times = (current.filter(F.col("id").isNotNull()).select("id", "datetime_extracted").distinct()
             .withColumn("date", tm.utc_date("datetime_extracted")))
    w = Window.partitionBy("id", "date").orderBy("datetime_extracted")
    gap = (F.unix_micros("datetime_extracted") - F.unix_micros(F.lag("datetime_extracted").over(w))) / 60_000_000
    return times.withColumn("_gap", gap).groupBy("id", "date").agg(
        F.count(F.lit(1)).alias("polls"), F.max("_gap").alias("max_gap_minutes"))


def condition_transitions(current: DataFrame) -> DataFrame:
    """How the main condition changes between consecutive polls of a city, over all cities."""
    cond = F.min(F.struct(F.col("weather_id").isNull().alias("a"), F.col("weather_id").alias("b"),
                          F.col("weather_main").isNull().alias("c"), F.col("weather_main").alias("d")))
    p = keyed(current).groupBy(*schemas.poll_columns()).agg(cond["d"].alias("condition"))
    p = p.select("id", "date_unix", "datetime_extracted", "condition")
    order = ["date_unix", "datetime_extracted", "condition"]
    t = seq.with_previous(p, ["id"], order, ["condition", "date_unix"], seq.day_bucket(F.col("date_unix")))
    return (t.filter(F.col("prev_date_unix").isNotNull())
            .groupBy(F.col("prev_condition").alias("from_main"), F.col("condition").alias("to_main"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def rain_spells(current: DataFrame, max_step_hours: float = 3.0) -> DataFrame:
    """Maximal runs of rainy times per city with steps of at most ``max_step_hours``."""
    times = rainy_times(current)
    bucket = seq.day_bucket(F.col("date_unix"))
    t = seq.with_previous(times, ["id"], ["date_unix"], ["date_unix", "rainy"], bucket)
    step = tm.hours_between("date_unix", "prev_date_unix")
    starts = F.col("rainy") & (F.col("prev_date_unix").isNull() | ~F.col("prev_rainy") | (step > max_step_hours))
    t = t.filter("rainy").withColumn("_start", starts)
    t = seq.with_running_count(t, ["id"], ["date_unix"], "_start", bucket, "_spell")
    return t.groupBy("id", "_spell").agg(
        F.min("date_unix").alias("spell_start"), F.max("date_unix").alias("spell_end"),
        F.count(F.lit(1)).alias("times"),
    ).select("id", "spell_start", "spell_end", "times",
             tm.hours_between("spell_end", "spell_start").alias("hours"))


def pressure_drop_alerts(current: DataFrame, min_drop: int = 5, hours: int = 3) -> DataFrame:
    p = polls(current).filter(F.col("main_pressure").isNotNull()).select(
        "id", "date_unix", "main_pressure").withColumn("_t", F.unix_micros("date_unix"))
    m = seq.lookback_max(p, ["id"], "_t", "main_pressure", hours * HOUR_MICROS, "prior_max")
    drop = F.col("prior_max") - F.col("main_pressure")
    return (m.filter(F.col("prior_max").isNotNull() & (drop >= min_drop))
            .select("id", "date_unix", "main_pressure", "prior_max", drop.alias("drop")).distinct())


def hourly_gap_fill(current: DataFrame) -> DataFrame:
    """Hourly temperature per city, observed where a poll falls on the hour, else interpolated."""
    p = polls(current).filter(F.col("main_temp").isNotNull())
    v = p.groupBy("id", "date_unix").agg(F.avg("main_temp").alias("v"))
    n = seq.with_next(v, ["id"], ["date_unix"], ["date_unix", "v"], seq.day_bucket(F.col("date_unix")))
    a, b = F.unix_micros("date_unix"), F.unix_micros("next_date_unix")
    first_hour = F.ceil(a / HOUR_MICROS) * HOUR_MICROS
    # Hours h in [a, b) for each consecutive pair; the last time contributes itself if on the hour.
    upper = F.when(b.isNotNull(), b - 1).otherwise(a)
    hours = F.sequence(first_hour.cast("bigint"), (F.floor(upper / HOUR_MICROS) * HOUR_MICROS).cast("bigint"),
                       F.lit(HOUR_MICROS).cast("bigint"))
    e = n.withColumn("_h", F.explode(F.when(first_hour <= upper, hours)))
    h = F.col("_h")
    observed = h == a
    interp = F.col("v") + (F.col("next_v") - F.col("v")) * (h - a) / (b - a)
    return e.select("id", F.timestamp_micros(h).alias("hour"),
                    F.when(observed, F.col("v")).otherwise(interp).alias("temp"),
                    observed.alias("observed"))
