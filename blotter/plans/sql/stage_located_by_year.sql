SELECT year(local_ts)::INT AS local_year, count(DISTINCT (unique_key, geo_id)) AS row_count,
       count(DISTINCT unique_key) AS incidents, count(DISTINCT geo_id) AS areas
FROM local_incidents JOIN point_areas USING (longitude, latitude)
WHERE date IS NOT NULL
GROUP BY local_year
