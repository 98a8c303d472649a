WITH mapped AS (SELECT geo_id, crimes FROM area_figures SEMI JOIN shape_boxes USING (geo_id)),
overall AS (SELECT count(*) AS n, avg(crimes) AS mean, stddev_pop(crimes) AS spread FROM mapped),
around AS (
    SELECT own.geo_id, own.crimes, count(other.geo_id) + 1 AS w,
           (own.crimes + coalesce(sum(other.crimes), 0))::BIGINT AS local_crimes
    FROM mapped own LEFT JOIN neighbour_pairs USING (geo_id) LEFT JOIN mapped other ON other.geo_id = neighbour_id
    GROUP BY own.geo_id, own.crimes
)
SELECT geo_id, crimes, (w - 1)::INT AS neighbours, local_crimes,
       CASE WHEN spread > 0 AND w < n THEN (local_crimes - mean * w) / (spread * sqrt((n * w - w * w) / (n - 1))) END
           AS z_score
FROM around, overall
