WITH assigned AS (
    SELECT geo_id, district
    FROM incidents JOIN point_areas USING (longitude, latitude)
    WHERE district IS NOT NULL
    GROUP BY geo_id, district
    QUALIFY row_number() OVER (PARTITION BY geo_id ORDER BY count(*) DESC, district) = 1
), served AS (
    SELECT district, count(*) AS areas, sum(population) AS population
    FROM assigned JOIN area_figures USING (geo_id)
    GROUP BY district
), counted AS (
    SELECT district, count(*) FILTER (primary_type = 'HOMICIDE' AND year(local_ts) BETWEEN 2015 AND 2019) AS crimes
    FROM local_incidents
    WHERE district IS NOT NULL
    GROUP BY district
)
SELECT district, coalesce(areas, 0) AS areas, population, crimes,
       CASE WHEN population > 0 THEN crimes / 5 / population * 100000 END AS annual_rate
FROM counted LEFT JOIN served USING (district)
