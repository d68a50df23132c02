"""Reference SQL (DuckDB) for the data-quality checks."""

DUPLICATE_FACT_REPORT_SQL = """
WITH c AS (SELECT *, count(*) AS n FROM current_weather GROUP BY ALL),
f AS (SELECT *, count(*) AS n FROM forecast_weather GROUP BY ALL)
SELECT 'current_weather' AS table_name, sum(n)::BIGINT AS total_rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE n > 1) AS repeated_groups, (sum(n) - count(*))::BIGINT AS surplus_rows FROM c
UNION ALL
SELECT 'forecast_weather', sum(n)::BIGINT, count(*), count(*) FILTER (WHERE n > 1), (sum(n) - count(*))::BIGINT FROM f
"""

_RULES = [
    ("temp", "main_temp NOT BETWEEN -90 AND 60"),
    ("humidity", "main_humidity NOT BETWEEN 0 AND 100"),
    ("pressure", "main_pressure NOT BETWEEN 850 AND 1090"),
    ("clouds", "clouds_all NOT BETWEEN 0 AND 100"),
    ("wind_direction", "wind_direction NOT BETWEEN 0 AND 360"),
    ("wind_speed", "wind_speed < 0"),
]


def _rule_rows(table: str, rules) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{r}' AS rule, count(*) FILTER (WHERE {cond}) AS violations FROM {table}"
        for r, cond in rules)


VALUE_RANGE_CHECK_SQL = (
    _rule_rows("current_weather", _RULES) + "\nUNION ALL\n"
    + _rule_rows("forecast_weather", _RULES + [("precipitation_probability",
                                                "precipitation_probability NOT BETWEEN 0 AND 1")])
)

UNMATCHED_FACTS_SQL = """
WITH pts AS (
    SELECT DISTINCT round(CAST(CAST(Latitude AS VARCHAR) AS DECIMAL(38,12)), 4)::DOUBLE AS latitude,
                    round(CAST(CAST(Longitude AS VARCHAR) AS DECIMAL(38,12)), 4)::DOUBLE AS longitude
    FROM target_cities
    WHERE Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180
      AND isfinite(Latitude) AND isfinite(Longitude)
)
SELECT 'current' AS feed, latitude, longitude, count(*) AS fact_rows FROM current_weather c
WHERE NOT EXISTS (SELECT 1 FROM pts WHERE pts.latitude = c.latitude AND pts.longitude = c.longitude)
GROUP BY ALL
UNION ALL
SELECT 'forecast', latitude, longitude, count(*) FROM forecast_weather f
WHERE NOT EXISTS (SELECT 1 FROM pts WHERE pts.latitude = f.latitude AND pts.longitude = f.longitude)
GROUP BY ALL
"""
