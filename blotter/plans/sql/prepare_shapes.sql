WITH sized AS (
    SELECT geo_id, polygons::INT AS polygons, count(*)::INT AS rings, sum(len(points) - 1)::INT AS edges
    FROM shape_rings
    GROUP BY ALL
)
SELECT geo_id, rings IS NOT NULL AS readable, polygons, rings, edges, xmin, ymin, xmax, ymax
FROM block_groups LEFT JOIN sized USING (geo_id) LEFT JOIN shape_boxes USING (geo_id)
