SELECT geo_id, strftime(local_ts, '%Y-%m-%d') AS dates, hour(local_ts)::VARCHAR AS hours, count(*) AS crimes
FROM winning_versions JOIN point_areas USING (longitude, latitude)
WHERE NOT is_deleted AND primary_type = 'HOMICIDE' AND local_ts >= '2010-01-01'
GROUP BY ALL
