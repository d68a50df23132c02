"""Reference SQL (DuckDB) for the forecast analytics, over a view named ``forecast_weather``."""

EXTRACTIONS = """ex AS (
    SELECT latitude, longitude, date_unix, datetime_extracted, min(city) AS city,
           max({'a': main_temp IS NOT NULL, 't': main_temp, 'b': precipitation_probability IS NOT NULL,
                'p': precipitation_probability, 'c': rain_3h IS NOT NULL, 'r': rain_3h,
                'd': part_of_day IS NOT NULL, 'o': part_of_day}) AS pick
    FROM forecast_weather WHERE date_unix IS NOT NULL GROUP BY ALL
),
e AS (SELECT latitude, longitude, date_unix, datetime_extracted, city, pick.t AS main_temp,
             pick.p AS precipitation_probability, pick.r AS rain_3h, pick.o AS part_of_day FROM ex)"""

LATEST = """l AS (
    SELECT *, row_number() OVER w AS rn, count(*) OVER w2 AS polls FROM e
    WINDOW w AS (PARTITION BY latitude, longitude, date_unix ORDER BY datetime_extracted DESC),
           w2 AS (PARTITION BY latitude, longitude, date_unix)
)"""

LATEST_FORECAST_PER_SLOT_SQL = f"""
WITH {EXTRACTIONS}, {LATEST}
SELECT latitude, longitude, date_unix, datetime_extracted, city, main_temp, precipitation_probability,
       rain_3h, part_of_day, polls
FROM l WHERE rn = 1
"""

FORECAST_HISTORY_SQL = f"""
WITH {EXTRACTIONS},
c AS (
    SELECT *, count(*) OVER w = 1 OR main_temp IS DISTINCT FROM lag(main_temp) OVER w
              OR precipitation_probability IS DISTINCT FROM lag(precipitation_probability) OVER w AS starts
    FROM e WINDOW w AS (PARTITION BY latitude, longitude, date_unix ORDER BY datetime_extracted)
),
v AS (
    SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY latitude, longitude, date_unix ORDER BY datetime_extracted) AS version FROM c
),
g AS (
    SELECT latitude, longitude, date_unix, version, min(datetime_extracted) AS valid_from, any_value(main_temp) AS main_temp,
           any_value(precipitation_probability) AS precipitation_probability, count(*) AS extractions
    FROM v GROUP BY latitude, longitude, date_unix, version
)
SELECT latitude, longitude, date_unix, valid_from,
       lead(valid_from) OVER (PARTITION BY latitude, longitude, date_unix ORDER BY valid_from) AS valid_to,
       main_temp, precipitation_probability, extractions
FROM g
"""

FORECAST_REVISIONS_SQL = f"""
WITH {EXTRACTIONS}
SELECT latitude, longitude, date_unix, count(*) AS polls,
       arg_min(main_temp, datetime_extracted) AS first_temp, arg_max(main_temp, datetime_extracted) AS last_temp,
       arg_max(main_temp, datetime_extracted) - arg_min(main_temp, datetime_extracted) AS revision,
       max(main_temp) - min(main_temp) AS temp_range
FROM e WHERE main_temp IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
"""

RAIN_ACCUMULATION_DAILY_SQL = f"""
WITH {EXTRACTIONS}, {LATEST}
SELECT latitude, longitude, CAST(timezone('UTC', date_unix) AS DATE) AS date, count(*) AS slots,
       sum(coalesce(rain_3h, 0)) AS rain_mm, count(*) FILTER (WHERE rain_3h > 0) AS rainy_slots
FROM l WHERE rn = 1 GROUP BY ALL
"""

FORECAST_POLL_COMPLETENESS_SQL = """
WITH s AS (SELECT DISTINCT city, latitude, longitude, datetime_extracted, date_unix FROM forecast_weather),
g AS (SELECT city, latitude, longitude, datetime_extracted, count(date_unix) AS slots,
             min(date_unix) AS first_slot, max(date_unix) AS last_slot FROM s GROUP BY ALL)
SELECT *, slots = 40 AND coalesce(epoch(last_slot) - epoch(first_slot) = 117 * 3600, false) AS complete FROM g
"""
