WITH borders AS (
    SELECT geo_id, list_sort([[x1, y1], [x2, y2]]) AS ends FROM shape_edges WHERE x1 != x2 OR y1 != y2
), bordering AS (
    SELECT DISTINCT a.geo_id, b.geo_id AS neighbour_id, true AS found FROM borders a JOIN borders b USING (ends)
)
SELECT geo_id, neighbour_id, shared_points, found IS NOT NULL AS shares_edge
FROM neighbour_pairs LEFT JOIN bordering USING (geo_id, neighbour_id)
