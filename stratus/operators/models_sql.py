"""Reference SQL (DuckDB) for the rows the learned models score: which test pairs and examples
exist and their observed outcomes.  The model outputs themselves are checked by their error
against simple baselines, not by SQL."""

from stratus.operators.skill_sql import POLL_COLUMNS, SLOT_COLUMNS

# Test pairs of the forecast correction: slots from the cut-off on, with the mean observation.
CORRECTION_TEST_PAIRS_SQL = f"""
WITH slots AS (
    SELECT DISTINCT {SLOT_COLUMNS} FROM forecast_weather
    WHERE main_temp IS NOT NULL AND date_unix IS NOT NULL
),
sl AS (SELECT row_number() OVER () AS sid, * FROM slots),
polls AS (SELECT DISTINCT {POLL_COLUMNS} FROM current_weather WHERE main_temp IS NOT NULL)
SELECT any_value(s.latitude) AS latitude, any_value(s.longitude) AS longitude,
       any_value(s.date_unix) AS date_unix, any_value(s.datetime_extracted) AS datetime_extracted,
       any_value(s.main_temp) AS forecast_temp, avg(p.main_temp) AS observed_temp
FROM sl s JOIN polls p ON p.latitude = s.latitude AND p.longitude = s.longitude
     AND p.date_unix >= s.date_unix AND epoch_us(p.date_unix) < epoch_us(s.date_unix) + 3 * 3600000000
WHERE s.date_unix >= TIMESTAMP '2025-08-01 00:00:00'
GROUP BY s.sid
"""

# Test examples of the rain nowcast: observation times from the cut-off on whose next time at the
# same id follows within six hours, labelled by whether that next time is rainy.
NOWCAST_TEST_EXAMPLES_SQL = """
WITH times AS (
    SELECT id, date_unix,
           bool_or(coalesce(weather_main IN ('Rain', 'Drizzle', 'Thunderstorm'), false)) AS rainy
    FROM current_weather
    WHERE id IS NOT NULL AND date_unix IS NOT NULL
    GROUP BY 1, 2
),
ordered AS (
    SELECT *, lead(date_unix) OVER w AS next_time, lead(rainy) OVER w AS next_rainy
    FROM times WINDOW w AS (PARTITION BY id ORDER BY date_unix)
)
SELECT id, date_unix, next_rainy AS label
FROM ordered
WHERE next_time IS NOT NULL AND epoch(next_time) - epoch(date_unix) <= 6 * 3600
  AND date_unix >= TIMESTAMP '2025-08-01 00:00:00'
"""
