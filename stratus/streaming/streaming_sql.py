"""Reference SQL for the streaming jobs: the batch result each stream must equal once every
file has arrived, whatever the batch sizes, arrival order and restarts were.

The queries read the tables as views under their own names.
"""

DAILY_OBSERVED_SQL = """
SELECT id, CAST(date_unix AS DATE) AS date, count(*) AS rows, avg(main_temp) AS mean_temp
FROM current_weather
WHERE id IS NOT NULL AND date_unix IS NOT NULL
GROUP BY 1, 2
"""

HOURLY_WINDOWS_SQL = """
SELECT id, date_trunc('hour', date_unix) AS window_start, count(*) AS rows,
       min(main_temp) AS min_temp, max(main_temp) AS max_temp, avg(main_temp) AS mean_temp
FROM current_weather
WHERE id IS NOT NULL AND date_unix IS NOT NULL
GROUP BY 1, 2
"""

# A row at time t lies in the six windows starting at the whole hours floor(t) - k, k = 0..5.
SLIDING_MEAN_SQL = """
SELECT latitude, longitude, date_trunc('hour', date_unix) - k * INTERVAL 1 HOUR AS window_start,
       count(*) AS rows, avg(main_temp) AS mean_temp
FROM forecast_weather, (SELECT unnest(range(0, 6)) AS k)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND date_unix IS NOT NULL
GROUP BY 1, 2, 3
"""

RESPONSE_MONITOR_SQL = """
WITH requests AS (
    SELECT DISTINCT 'weather' AS feed, request_id, datetime_extracted, status, attempts
    FROM current_responses
    UNION ALL
    SELECT DISTINCT 'forecast' AS feed, request_id, datetime_extracted, status, attempts
    FROM forecast_responses
)
SELECT feed, date_trunc('hour', datetime_extracted) AS hour, count(*) AS requests,
       count(*) FILTER (WHERE status IS NULL OR status <> 200) AS failed,
       count(*) FILTER (WHERE attempts > 1) AS retried
FROM requests
GROUP BY 1, 2
"""

DEDUP_RESPONSES_SQL = """
SELECT DISTINCT 'weather' AS feed, request_id, run_id, Name, url, datetime_extracted, status, body,
       error, attempts
FROM current_responses
UNION ALL
SELECT DISTINCT 'forecast' AS feed, request_id, run_id, Name, url, datetime_extracted, status, body,
       error, attempts
FROM forecast_responses
"""

LATEST_OBSERVATION_SQL = """
SELECT id, name, date_unix, datetime_extracted, main_temp, main_humidity, wind_speed, weather_main
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id
        ORDER BY date_unix DESC, datetime_extracted DESC, main_temp DESC NULLS LAST,
                 weather_id ASC NULLS LAST, name DESC NULLS LAST, main_humidity DESC NULLS LAST,
                 wind_speed DESC NULLS LAST, weather_main DESC NULLS LAST) AS rn
    FROM current_weather
    WHERE id IS NOT NULL AND date_unix IS NOT NULL
)
WHERE rn = 1
"""

RAIN_ONSETS_SQL = """
WITH times AS (
    SELECT id, date_unix,
           bool_or(coalesce(weather_main IN ('Rain', 'Drizzle', 'Thunderstorm'), false)) AS rainy
    FROM current_weather
    WHERE id IS NOT NULL AND date_unix IS NOT NULL
    GROUP BY 1, 2
),
ordered AS (
    SELECT *, lag(rainy) OVER (PARTITION BY id ORDER BY date_unix) AS prev_rainy FROM times
)
SELECT id, date_unix FROM ordered WHERE rainy AND NOT coalesce(prev_rainy, false)
"""
