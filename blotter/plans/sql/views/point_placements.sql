-- Every point against every edge of the shapes whose box holds it, with a ray to the east.
WITH points AS (
    SELECT longitude, latitude FROM incidents UNION SELECT longitude, latitude FROM incident_changes
), sided AS (
    SELECT *, (x2 - x1) * (latitude - y1) - (y2 - y1) * (longitude - x1) AS side
    FROM points
    JOIN shape_boxes ON longitude BETWEEN xmin AND xmax AND latitude BETWEEN ymin AND ymax
    JOIN shape_edges USING (geo_id)
)
SELECT longitude, latitude, geo_id,
       bool_or(side = 0 AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2)
                        AND latitude BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_ring,
       count(*) FILTER ((y1 > latitude) != (y2 > latitude) AND (side > 0) = (y2 > y1)) AS crossings
FROM sided
GROUP BY ALL
