SELECT unique_key, geo_id, (count(geo_id) OVER (PARTITION BY unique_key))::INT AS matches
FROM (SELECT DISTINCT unique_key, longitude, latitude FROM incidents) LEFT JOIN point_areas USING (longitude, latitude)
