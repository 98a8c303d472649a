WITH usual AS (
    SELECT block, longitude, latitude, count(DISTINCT unique_key) AS support
    FROM incidents
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
    GROUP BY block, longitude, latitude
    QUALIFY row_number() OVER (PARTITION BY block ORDER BY support DESC, longitude, latitude) = 1
)
SELECT DISTINCT unique_key, usual.longitude, usual.latitude, coalesce(support, 0) AS support
FROM incidents LEFT JOIN usual USING (block)
WHERE incidents.latitude IS NULL OR incidents.longitude IS NULL
