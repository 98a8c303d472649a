WITH RECURSIVE hot AS (SELECT geo_id, crimes FROM area_figures WHERE crimes >= 5),
reached(geo_id, origin) AS (
    SELECT geo_id, geo_id FROM hot
    UNION
    SELECT neighbour_id, origin
    FROM reached JOIN neighbour_pairs USING (geo_id)
    WHERE neighbour_id IN (SELECT geo_id FROM hot) AND origin < neighbour_id
)
SELECT *, count(*) OVER region AS region_areas, (sum(crimes) OVER region)::BIGINT AS region_crimes
FROM hot JOIN (SELECT geo_id, min(origin) AS region_id FROM reached GROUP BY geo_id) USING (geo_id)
WINDOW region AS (PARTITION BY region_id)
