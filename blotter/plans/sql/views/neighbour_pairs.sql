WITH corners AS (SELECT DISTINCT geo_id, x1, y1 FROM shape_edges)
SELECT a.geo_id, b.geo_id AS neighbour_id, count(*)::INT AS shared_points
FROM corners a JOIN corners b USING (x1, y1)
WHERE a.geo_id != b.geo_id
GROUP BY ALL
