"""Reference SQL (DuckDB) for the forecast-quality analytics, over ``forecast_weather`` and
``current_weather``; slot-observation pairs are found with a plain range join."""

SLOT_COLUMNS = """date_unix, date_text, visibility, main_temp, main_feels_like, main_temp_min,
    main_temp_max, main_pressure, sea_level_pressure, ground_level_pressure, main_humidity,
    main_temp_kf, precipitation_probability, clouds_all, rain_3h, part_of_day, wind_speed,
    wind_direction, wind_gust, city, latitude, longitude, country, timezone, sunrise, sunset,
    datetime_extracted"""

POLL_COLUMNS = """base, visibility, date_unix, timezone, id, name, cod, longitude, latitude, main_temp,
    main_feels_like, main_temp_min, main_temp_max, main_pressure, main_humidity, wind_speed,
    wind_direction, wind_gust, clouds_all, sys_type, sys_id, country, sunrise, sunset,
    datetime_extracted"""

TEMPERATURE_PAIRS = f"""slots AS (
    SELECT DISTINCT {SLOT_COLUMNS} FROM forecast_weather WHERE main_temp IS NOT NULL AND date_unix IS NOT NULL
),
sl AS (SELECT row_number() OVER () AS sid, * FROM slots),
polls AS (SELECT DISTINCT {POLL_COLUMNS} FROM current_weather WHERE main_temp IS NOT NULL),
pairs AS (
    SELECT s.sid, any_value(s.main_temp) - avg(p.main_temp) AS error,
           any_value(epoch(s.date_unix) - epoch(s.datetime_extracted)) AS lead,
           any_value(s.latitude) AS latitude, any_value(s.longitude) AS longitude,
           any_value(s.timezone) AS timezone, any_value(epoch(s.date_unix)) AS t,
           any_value(CAST(s.date_unix AS DATE)) AS slot_day
    FROM sl s JOIN polls p ON p.latitude = s.latitude AND p.longitude = s.longitude
         AND p.date_unix >= s.date_unix AND epoch_us(p.date_unix) < epoch_us(s.date_unix) + 3 * 3600000000
    GROUP BY s.sid
)"""

SCORES = "count(*) AS pairs, avg(abs(error)) AS mae, avg(error) AS bias, sqrt(avg(error * error)) AS rmse"

FORECAST_ERROR_BY_LEAD_SQL = f"""
WITH {TEMPERATURE_PAIRS}
SELECT CAST(floor(lead / 86400) AS INTEGER) AS lead_day, {SCORES} FROM pairs GROUP BY 1
"""

FORECAST_VS_PERSISTENCE_SQL = f"""
WITH slots AS (SELECT DISTINCT {SLOT_COLUMNS} FROM forecast_weather WHERE main_temp IS NOT NULL AND date_unix IS NOT NULL),
sl AS (SELECT row_number() OVER () AS sid, * FROM slots),
polls AS (SELECT DISTINCT {POLL_COLUMNS} FROM current_weather WHERE main_temp IS NOT NULL),
o AS (
    SELECT s.sid, any_value(s.latitude) AS latitude, any_value(s.longitude) AS longitude, any_value(s.main_temp) AS t,
           any_value(s.datetime_extracted) AS made, avg(p.main_temp) AS observed,
           any_value(epoch(s.date_unix) - epoch(s.datetime_extracted)) AS lead
    FROM sl s JOIN polls p ON p.latitude = s.latitude AND p.longitude = s.longitude
         AND p.date_unix >= s.date_unix AND epoch_us(p.date_unix) < epoch_us(s.date_unix) + 3 * 3600000000
    GROUP BY s.sid
),
known AS (
    SELECT o.sid, p.main_temp, rank() OVER (PARTITION BY o.sid ORDER BY p.date_unix DESC) AS age
    FROM o JOIN polls p ON p.latitude = o.latitude AND p.longitude = o.longitude AND p.date_unix <= o.made AND p.datetime_extracted <= o.made
),
naive AS (SELECT sid, avg(main_temp) AS naive FROM known WHERE age = 1 GROUP BY sid),
d AS (
    SELECT CAST(floor(lead / 86400) AS INTEGER) AS lead_day, count(*) AS pairs, avg(abs(t - observed)) AS forecast_mae,
           avg(abs(naive - observed)) AS naive_mae
    FROM o JOIN naive USING (sid) GROUP BY 1
)
SELECT *, CASE WHEN naive_mae >= 1e-9 THEN 1 - forecast_mae / naive_mae END AS skill FROM d
"""

FORECAST_SKILL_BY_POINT_SQL = f"""
WITH {TEMPERATURE_PAIRS}
SELECT latitude, longitude, count(*) AS pairs, avg(lead / 3600.0) AS lead_hours_mean,
       avg(abs(error)) AS mae, avg(error) AS bias, sqrt(avg(error * error)) AS rmse
FROM pairs GROUP BY ALL
"""

FORECAST_SKILL_BY_WEEK_SQL = f"""
WITH {TEMPERATURE_PAIRS}
SELECT latitude, longitude, CAST(isoyear(slot_day) AS INTEGER) AS iso_year,
       CAST(weekofyear(slot_day) AS INTEGER) AS iso_week, {SCORES}
FROM pairs GROUP BY ALL
"""

FORECAST_BIAS_BY_LOCAL_HOUR_SQL = f"""
WITH {TEMPERATURE_PAIRS}
SELECT CAST(floor(((CAST(t AS BIGINT) + timezone) % 86400 + 86400) % 86400 / 3600) AS INTEGER) AS local_hour,
       {SCORES}
FROM pairs WHERE timezone IS NOT NULL GROUP BY 1
"""

RAIN_PAIRS = f"""slots AS (
    SELECT DISTINCT {SLOT_COLUMNS} FROM forecast_weather
    WHERE precipitation_probability IS NOT NULL AND date_unix IS NOT NULL
),
sl AS (SELECT row_number() OVER () AS sid, * FROM slots),
pairs AS (
    SELECT s.sid, any_value(s.precipitation_probability) AS p,
           max(CASE WHEN c.weather_main IN ('Rain', 'Drizzle', 'Thunderstorm') THEN 1 ELSE 0 END) AS o,
           any_value(s.latitude) AS latitude, any_value(s.longitude) AS longitude
    FROM sl s JOIN current_weather c ON c.latitude = s.latitude AND c.longitude = s.longitude
         AND c.date_unix >= s.date_unix AND epoch_us(c.date_unix) < epoch_us(s.date_unix) + 3 * 3600000000
    GROUP BY s.sid
)"""

RAIN_FORECAST_BRIER_SQL = f"""
WITH {RAIN_PAIRS}
SELECT latitude, longitude, count(*) AS pairs, avg((p - o) * (p - o)) AS brier, avg(o) AS base_rate
FROM pairs GROUP BY ALL
"""

POP_CALIBRATION_SQL = f"""
WITH {RAIN_PAIRS}
SELECT CAST(least(CAST(round(p * 100) AS BIGINT) // 10, 9) AS INTEGER) AS bin, count(*) AS pairs,
       avg(p) AS mean_p, avg(o) AS observed_frequency
FROM pairs GROUP BY 1
"""
