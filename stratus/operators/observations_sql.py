"""Reference SQL (DuckDB) for the observation analytics, over a view named ``current_weather``.

Each constant restates one rule set independently of the DataFrame code, for tests.
"""

POLL_COLUMNS = """base, visibility, date_unix, timezone, id, name, cod, longitude, latitude, main_temp,
    main_feels_like, main_temp_min, main_temp_max, main_pressure, main_humidity, wind_speed,
    wind_direction, wind_gust, clouds_all, sys_type, sys_id, country, sunrise, sunset,
    datetime_extracted"""

POLLS = f"""polls AS (
    SELECT DISTINCT {POLL_COLUMNS} FROM current_weather
    WHERE id IS NOT NULL AND date_unix IS NOT NULL
)"""

ALL_POLLS = f"""all_polls AS (SELECT DISTINCT {POLL_COLUMNS} FROM current_weather)"""

RAIN = "weather_main IN ('Rain', 'Drizzle', 'Thunderstorm')"


def utc_date(c: str) -> str:
    return f"CAST(timezone('UTC', {c}) AS DATE)"


DAILY_OBSERVED_EXTREMES_SQL = f"""
WITH {POLLS}
SELECT id, {utc_date('date_unix')} AS date, count(*) AS polls, min(main_temp) AS min_temp,
       max(main_temp) AS max_temp, avg(main_temp) AS mean_temp
FROM polls GROUP BY ALL
"""

FEELS_LIKE_GAP_SQL = f"""
WITH {POLLS}
SELECT id, {utc_date('date_unix')} AS date, count(*) AS polls,
       avg(main_feels_like - main_temp) AS mean_gap, max(main_feels_like - main_temp) AS max_gap
FROM polls WHERE main_temp IS NOT NULL AND main_feels_like IS NOT NULL GROUP BY ALL
"""

GRID_DAILY_SUMMARY_SQL = f"""
WITH {POLLS}
SELECT CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
       {utc_date('date_unix')} AS date, count(*) AS polls, count(DISTINCT id) AS cities,
       avg(main_temp) AS mean_temp, max(wind_speed) AS max_wind
FROM polls WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
"""

COUNTRY_DATE_ROLLUP_SQL = f"""
WITH {POLLS}
SELECT CASE grouping(country, {utc_date('date_unix')}) WHEN 0 THEN 'country_date' WHEN 1 THEN 'country'
       ELSE 'all' END AS level,
       country, {utc_date('date_unix')} AS date, count(*) AS polls, avg(main_temp) AS mean_temp
FROM polls GROUP BY ROLLUP (country, {utc_date('date_unix')})
"""

CONDITION_PIVOT_SQL = """
WITH r AS (SELECT DISTINCT * FROM current_weather WHERE id IS NOT NULL)
SELECT id,
       count(*) FILTER (WHERE weather_main = 'Clear') AS clear,
       count(*) FILTER (WHERE weather_main = 'Clouds') AS clouds,
       count(*) FILTER (WHERE weather_main = 'Rain') AS rain,
       count(*) FILTER (WHERE weather_main = 'Drizzle') AS drizzle,
       count(*) FILTER (WHERE weather_main = 'Thunderstorm') AS thunderstorm,
       count(*) FILTER (WHERE weather_main = 'Mist') AS mist,
       count(*) FILTER (WHERE weather_main = 'Haze') AS haze,
       count(*) FILTER (WHERE weather_main IS NULL OR weather_main NOT IN
           ('Clear', 'Clouds', 'Rain', 'Drizzle', 'Thunderstorm', 'Mist', 'Haze')) AS other
FROM r GROUP BY id
"""

CONDITION_FREQUENCY_SQL = f"""
WITH {POLLS},
carried AS (
    SELECT DISTINCT {POLL_COLUMNS}, weather_main FROM current_weather
    WHERE id IS NOT NULL AND date_unix IS NOT NULL
),
per_id AS (SELECT id, count(*) AS n FROM polls GROUP BY id)
SELECT c.id, c.weather_main, count(*) AS polls, count(*) / any_value(p.n) AS share
FROM carried c JOIN per_id p ON c.id = p.id GROUP BY c.id, c.weather_main
"""

MONTHLY_CITY_CLIMATE_SQL = f"""
WITH p AS (
    SELECT {POLL_COLUMNS}, bool_or(coalesce({RAIN}, false)) AS rainy FROM current_weather
    WHERE id IS NOT NULL AND date_unix IS NOT NULL GROUP BY ALL
)
SELECT id, date_trunc('month', {utc_date('date_unix')})::DATE AS month, count(*) AS polls,
       avg(main_temp) AS mean_temp, min(main_temp) AS min_temp, max(main_temp) AS max_temp,
       avg(CASE WHEN rainy THEN 1.0 ELSE 0.0 END) AS rainy_share
FROM p GROUP BY ALL
"""

HUMIDITY_TEMP_CORRELATION_SQL = f"""
WITH {POLLS}
SELECT id, count(*) AS polls,
       CASE WHEN min(main_humidity) < max(main_humidity) AND min(main_temp) < max(main_temp)
            THEN corr(main_humidity, main_temp) END AS correlation
FROM polls WHERE main_temp IS NOT NULL AND main_humidity IS NOT NULL
GROUP BY id HAVING count(*) >= 3
"""

TEMPERATURE_TREND_SQL = f"""
WITH {POLLS},
p AS (SELECT id, main_temp AS y, date_unix,
             (epoch_us(date_unix) - epoch_us(TIMESTAMPTZ '2025-06-01 00:00:00+00')) / 86400000000.0 AS x
      FROM polls WHERE main_temp IS NOT NULL)
SELECT id, count(*) AS polls, regr_slope(y, x) AS slope_per_day, regr_intercept(y, x) AS intercept
FROM p GROUP BY id HAVING min(date_unix) < max(date_unix)
"""

DAILY_MEANS = f"""daily AS (
    SELECT id, {utc_date('date_unix')} AS date, avg(main_temp) AS mean_temp
    FROM polls WHERE main_temp IS NOT NULL GROUP BY ALL
)"""

ROLLING_7DAY_MEAN_SQL = f"""
WITH {POLLS}, {DAILY_MEANS}
SELECT a.id, a.date, CAST(count(b.mean_temp) AS INTEGER) AS days_in_window,
       avg(b.mean_temp) AS rolling_mean_7d
FROM daily a JOIN daily b ON a.id = b.id AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY a.id, a.date
"""

HOTTEST_CITIES_DAILY_SQL = f"""
WITH {POLLS}, {DAILY_MEANS},
r AS (SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY mean_temp DESC, id) AS INTEGER)
             AS rank, id, mean_temp FROM daily)
SELECT * FROM r WHERE rank <= 10
"""

WIND_ROSE_SQL = f"""
WITH {POLLS},
p AS (SELECT id,
             CAST(floor(((wind_direction + 11.25) - 360 * floor((wind_direction + 11.25) / 360)) / 22.5)
                  AS INTEGER) AS sector,
             CASE WHEN wind_speed < 2 THEN 0 WHEN wind_speed < 5 THEN 1 WHEN wind_speed < 10 THEN 2
                  ELSE 3 END AS band
      FROM polls WHERE wind_direction IS NOT NULL AND wind_speed IS NOT NULL),
g AS (SELECT id, sector, band, count(*) AS polls FROM p GROUP BY ALL)
SELECT id, sector, band, polls, polls / sum(polls) OVER (PARTITION BY id) AS share FROM g
"""

DAYLIGHT_LENGTH_SQL = f"""
WITH d AS (SELECT DISTINCT id, sunrise, sunset FROM current_weather
           WHERE id IS NOT NULL AND sunrise IS NOT NULL AND sunset IS NOT NULL AND sunset > sunrise)
SELECT id, {utc_date('sunrise')} AS date,
       avg((epoch_us(sunset) - epoch_us(sunrise)) / 60000000.0) AS daylight_minutes,
       count(*) AS variants
FROM d GROUP BY ALL
"""

STALE_OBSERVATIONS_SQL = f"""
WITH {ALL_POLLS}
SELECT id, name, latitude, longitude, date_unix, datetime_extracted,
       CAST(epoch(datetime_extracted) - epoch(date_unix) AS BIGINT) AS delay_seconds
FROM all_polls
WHERE date_unix IS NOT NULL AND epoch(datetime_extracted) - epoch(date_unix) > 7200
"""

POLL_DELAY_PROFILE_SQL = f"""
WITH {ALL_POLLS},
d AS (SELECT {utc_date('datetime_extracted')} AS date,
             CAST(epoch(datetime_extracted) - epoch(date_unix) AS BIGINT) AS delay
      FROM all_polls WHERE date_unix IS NOT NULL)
SELECT date, count(*) AS polls, quantile_disc(delay, 0.5) AS p50_delay_s,
       quantile_disc(delay, 0.9) AS p90_delay_s, max(delay) AS max_delay_s
FROM d GROUP BY date
"""

TEMPERATURE_ANOMALIES_SQL = f"""
WITH {POLLS},
p AS (SELECT id, date_unix, datetime_extracted, main_temp,
             CAST(floor(((CAST(epoch(date_unix) AS BIGINT) + timezone) % 86400 + 86400) % 86400 / 3600)
                  AS INTEGER) AS local_hour
      FROM polls WHERE main_temp IS NOT NULL AND timezone IS NOT NULL),
s AS (SELECT id, local_hour, count(*) AS n, avg(main_temp) AS m, stddev_pop(main_temp) AS sd
      FROM p GROUP BY ALL)
SELECT p.id, p.date_unix, p.datetime_extracted, p.local_hour, p.main_temp, (p.main_temp - s.m) / s.sd AS z
FROM p JOIN s USING (id, local_hour)
WHERE s.n >= 5 AND s.sd > 0 AND abs((p.main_temp - s.m) / s.sd) >= 3
"""

OBSERVATION_GAPS_SQL = """
WITH t AS (SELECT DISTINCT id, date_unix FROM current_weather WHERE id IS NOT NULL AND date_unix IS NOT NULL),
l AS (SELECT id, lag(date_unix) OVER (PARTITION BY id ORDER BY date_unix) AS gap_start, date_unix AS gap_end FROM t)
SELECT id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours
FROM l WHERE gap_start IS NOT NULL AND epoch_us(gap_end) - epoch_us(gap_start) > 6 * 3600000000
"""

POLL_CADENCE_SQL = f"""
WITH t AS (SELECT DISTINCT id, datetime_extracted, {utc_date('datetime_extracted')} AS date
           FROM current_weather WHERE id IS NOT NULL),
l AS (SELECT id, date, (epoch_us(datetime_extracted) - epoch_us(lag(datetime_extracted) OVER
          (PARTITION BY id, date ORDER BY datetime_extracted))) / 60000000.0 AS gap FROM t)
SELECT id, date, count(*) AS polls, max(gap) AS max_gap_minutes FROM l GROUP BY ALL
"""

CONDITION_TRANSITIONS_SQL = f"""
WITH p AS (
    SELECT id, date_unix, datetime_extracted,
           min({{'a': weather_id IS NULL, 'b': weather_id, 'c': weather_main IS NULL, 'd': weather_main}}).d
               AS condition
    FROM current_weather WHERE id IS NOT NULL AND date_unix IS NOT NULL
    GROUP BY {POLL_COLUMNS}
),
l AS (SELECT lag(condition) OVER (PARTITION BY id ORDER BY date_unix, datetime_extracted, condition NULLS FIRST)
             AS from_main, condition AS to_main,
             row_number() OVER (PARTITION BY id ORDER BY date_unix, datetime_extracted, condition NULLS FIRST) AS rn
      FROM p)
SELECT from_main, to_main, count(*) AS transitions FROM l WHERE rn > 1 GROUP BY ALL
"""

RAIN_SPELLS_SQL = f"""
WITH t AS (SELECT id, date_unix, bool_or(coalesce({RAIN}, false)) AS rainy FROM current_weather
           WHERE id IS NOT NULL AND date_unix IS NOT NULL GROUP BY ALL),
l AS (SELECT *, lag(date_unix) OVER w AS pt, lag(rainy) OVER w AS pr FROM t
      WINDOW w AS (PARTITION BY id ORDER BY date_unix)),
s AS (SELECT id, date_unix,
             CASE WHEN pt IS NULL OR NOT pr OR epoch_us(date_unix) - epoch_us(pt) > 3 * 3600000000
                  THEN 1 ELSE 0 END AS st
      FROM l WHERE rainy),
n AS (SELECT id, date_unix, sum(st) OVER (PARTITION BY id ORDER BY date_unix) AS spell FROM s)
SELECT id, min(date_unix) AS spell_start, max(date_unix) AS spell_end, count(*) AS times,
       (epoch_us(max(date_unix)) - epoch_us(min(date_unix))) / 3600000000.0 AS hours
FROM n GROUP BY id, spell
"""

PRESSURE_DROP_ALERTS_SQL = f"""
WITH {POLLS},
p AS (SELECT id, date_unix, main_pressure, epoch_us(date_unix) AS t FROM polls WHERE main_pressure IS NOT NULL),
m AS (SELECT a.id, a.date_unix, a.main_pressure, max(b.main_pressure) AS prior_max
      FROM p a JOIN p b ON a.id = b.id AND b.t >= a.t - 3 * 3600000000 AND b.t < a.t
      GROUP BY a.id, a.date_unix, a.main_pressure, a.t)
SELECT DISTINCT id, date_unix, main_pressure, prior_max, prior_max - main_pressure AS "drop"
FROM m WHERE prior_max - main_pressure >= 5
"""

HOURLY_GAP_FILL_SQL = f"""
WITH {POLLS},
v AS (SELECT id, epoch_us(date_unix) AS a, avg(main_temp) AS v FROM polls WHERE main_temp IS NOT NULL GROUP BY ALL),
n AS (SELECT id, a, v, lead(a) OVER w AS b, lead(v) OVER w AS vb FROM v WINDOW w AS (PARTITION BY id ORDER BY a)),
h AS (SELECT id, a, v, b, vb, unnest(generate_series(
          CAST(ceil(a / 3600000000.0) * 3600000000 AS BIGINT),
          CAST(floor((CASE WHEN b IS NULL THEN a ELSE b - 1 END) / 3600000000.0) * 3600000000 AS BIGINT),
          3600000000)) AS hr
      FROM n)
SELECT id, make_timestamptz(hr) AS hour,
       CASE WHEN hr = a THEN v ELSE v + (vb - v) * (hr - a) / (b - a) END AS temp, hr = a AS observed
FROM h
"""
