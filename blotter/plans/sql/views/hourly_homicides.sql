SELECT count(*) AS crimes, geo_id, dayname(local_ts) AS dow, monthname(local_ts) AS month,
       strftime(local_ts, '%Y-%m-%d') AS dates, hour(local_ts)::VARCHAR AS hours
FROM located_homicides
WHERE local_ts >= '2010-01-01'
GROUP BY ALL
