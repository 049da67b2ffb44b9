-- One row per zip prefix, with its median position and its most frequent city and state.
WITH points AS (
    SELECT DISTINCT try_cast(f[1] AS INTEGER) AS zip_code_prefix, try_cast(f[2] AS DOUBLE) AS lat,
           try_cast(f[3] AS DOUBLE) AS lng, f[4] AS city, f[5] AS state
    FROM {{undamaged_records}}
    WHERE file_kind = 'geolocation' AND zip_code_prefix IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180
),
weighed AS (
    SELECT *, count(city) OVER (PARTITION BY zip_code_prefix, city) AS of_city,
           count(state) OVER (PARTITION BY zip_code_prefix, state) AS of_state
    FROM points
)
SELECT zip_code_prefix, count(*) AS point_count, median(lat) AS lat, median(lng) AS lng,
       first(city ORDER BY of_city DESC, city) AS city, first(state ORDER BY of_state DESC, state) AS state
FROM weighed GROUP BY zip_code_prefix
