SELECT unique_key, geo_id, local_ts,
       max(total_pop) FILTER (isfinite(total_pop)) AS total_pop,
       max(median_age) FILTER (isfinite(median_age)) AS median_age,
       max(income_per_capita) FILTER (isfinite(income_per_capita)) AS income_per_capita
FROM located_homicides LEFT JOIN area_profiles USING (geo_id)
WHERE local_ts >= '2015-01-01'
GROUP BY unique_key, geo_id, local_ts
