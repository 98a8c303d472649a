SELECT 'incident_profile' AS table_name, count(*) AS row_count, 67 AS column_count
FROM located_homicides LEFT JOIN (SELECT DISTINCT * FROM area_profiles) USING (geo_id)
WHERE local_ts >= '2015-01-01'
UNION ALL
SELECT 'monthly_counts', count(*), 3 FROM monthly_homicides
UNION ALL
SELECT 'forecast', 12, 3
