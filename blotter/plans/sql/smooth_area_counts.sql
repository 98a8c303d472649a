WITH RECURSIVE mapped AS (SELECT geo_id, crimes FROM area_figures SEMI JOIN shape_boxes USING (geo_id)),
scores(geo_id, score, step) AS (
    SELECT geo_id, crimes::DOUBLE, 0 FROM mapped
    UNION ALL
    SELECT mapped.geo_id, (crimes + avg(score)) / 2, step + 1
    FROM mapped JOIN neighbour_pairs USING (geo_id) JOIN scores ON scores.geo_id = neighbour_id
    WHERE step < 10
    GROUP BY mapped.geo_id, crimes, step
)
SELECT geo_id, crimes, coalesce(score, crimes) AS smoothed
FROM mapped LEFT JOIN (SELECT * FROM scores WHERE step = 10) USING (geo_id)
