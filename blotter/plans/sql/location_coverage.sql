WITH points AS (
    SELECT longitude, latitude, bool_or(on_ring) AS on_ring, count(*) FILTER (inside) AS areas,
           bool_or(inside AND geo_id NOT IN (SELECT geo_id FROM area_profiles)) AS lacks_profile
    FROM (SELECT *, NOT on_ring AND crossings % 2 = 1 AS inside FROM point_placements)
    GROUP BY longitude, latitude
)
SELECT year, count(*) AS homicides,
       count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS no_point,
       count(*) FILTER (areas = 1) AS one_area,
       count(*) FILTER (areas > 1) AS several_areas,
       count(*) FILTER (areas = 0 AND on_ring) AS on_border,
       homicides - no_point - one_area - several_areas - on_border AS outside,
       count(*) FILTER (lacks_profile) AS no_profile
FROM homicide_rows LEFT JOIN points USING (longitude, latitude)
GROUP BY year
