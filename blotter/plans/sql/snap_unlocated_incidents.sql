WITH unlocated AS (
    SELECT DISTINCT unique_key, longitude AS x, latitude AS y
    FROM incidents ANTI JOIN point_areas USING (longitude, latitude)
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), projected AS (
    SELECT *, ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / nullif((x2 - x1) ^ 2 + (y2 - y1) ^ 2, 0) AS foot,
           least(1, greatest(0, foot)) AS along
    FROM unlocated
    JOIN shape_boxes ON x BETWEEN xmin - 0.003 AND xmax + 0.003 AND y BETWEEN ymin - 0.003 AND ymax + 0.003
    JOIN shape_edges USING (geo_id)
), nearest AS (
    SELECT unique_key, geo_id, sqrt((x1 + along * (x2 - x1) - x) ^ 2 + (y1 + along * (y2 - y1) - y) ^ 2) AS distance
    FROM projected
    WINDOW incident AS (PARTITION BY unique_key)
    QUALIFY min(distance) OVER incident <= 0.002 AND distance <= min(distance) OVER incident + 1e-9
)
SELECT unique_key, min(geo_id) AS geo_id FROM unlocated LEFT JOIN nearest USING (unique_key) GROUP BY unique_key
