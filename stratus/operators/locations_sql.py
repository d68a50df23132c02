"""Reference SQL (DuckDB) for the location-list checks, over a view named ``target_cities``."""

VALID = """Latitude BETWEEN -90 AND 90 AND Longitude BETWEEN -180 AND 180
      AND isfinite(Latitude) AND isfinite(Longitude)"""

LOCATION_VALIDATION_SQL = """
SELECT Name, Latitude, Longitude, reason IS NULL AS valid, reason,
       count(*) OVER (PARTITION BY Name, Latitude, Longitude) > 1 AS duplicate
FROM (
    SELECT *, CASE
        WHEN Latitude IS NULL OR Longitude IS NULL THEN 'missing_coordinate'
        WHEN NOT isfinite(Latitude) OR NOT isfinite(Longitude) THEN 'not_finite'
        WHEN Latitude NOT BETWEEN -90 AND 90 OR Longitude NOT BETWEEN -180 AND 180 THEN 'out_of_range'
        WHEN Name IS NULL OR trim(Name, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) = ''
            THEN 'blank_name'
    END AS reason
    FROM target_cities
)
"""

LOCATION_LIMIT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY Name COLLATE "C" ASC NULLS FIRST, Latitude ASC NULLS FIRST,
                              Longitude ASC NULLS FIRST) AS INTEGER) AS rank, Name, Latitude, Longitude
FROM target_cities
ORDER BY rank LIMIT 10
"""

REQUEST_URLS_SQL = f"""
SELECT Name, Latitude, Longitude, feed,
       'https://wx.example.invalid/data/2.5/' || feed || '?lat=' || CAST(Latitude AS VARCHAR)
           || '&lon=' || CAST(Longitude AS VARCHAR) || '&units=metric' AS url
FROM target_cities, (VALUES ('weather'), ('forecast')) f(feed)
WHERE {VALID}
"""

AMBIGUOUS_LOCATION_POINTS_SQL = f"""
WITH r AS (SELECT DISTINCT Name, Latitude, Longitude FROM target_cities WHERE {VALID})
SELECT round(CAST(CAST(Longitude AS VARCHAR) AS DECIMAL(38,12)), 4)::DOUBLE AS point_longitude,
       round(CAST(CAST(Latitude AS VARCHAR) AS DECIMAL(38,12)), 4)::DOUBLE AS point_latitude,
       count(*) AS locations,
       list_sort(list_distinct(list(Name) FILTER (WHERE Name IS NOT NULL))) AS names
FROM r GROUP BY 1, 2 HAVING count(*) >= 2
"""
