WITH cells AS (
    SELECT measure, CASE WHEN isfinite(stored) THEN stored END AS value
    FROM (SELECT DISTINCT * FROM area_profiles)
    UNPIVOT INCLUDE NULLS (stored FOR measure IN (COLUMNS(* EXCLUDE geo_id)))
)
SELECT column_name AS measure, count(value) AS present, count(cells.measure) - count(value) AS missing,
       count(*) FILTER (value = 0) AS zeros, min(value) AS minimum, max(value) AS maximum,
       avg(value) AS mean, stddev_samp(value) AS stddev
FROM (DESCRIBE area_profiles) LEFT JOIN cells ON cells.measure = column_name
WHERE column_name != 'geo_id'
GROUP BY column_name
