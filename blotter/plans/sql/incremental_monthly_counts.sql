SELECT monthname(local_ts) AS available_months, year,
       count(*) FILTER (step = -1) AS crimes_before, count(*) FILTER (step = 1) AS crimes_after,
       sum(step)::BIGINT AS delta
FROM (
    SELECT DISTINCT unique_key, local_ts, year, -1 AS step FROM homicide_rows
    UNION ALL
    SELECT unique_key, local_ts, year, 1 FROM winning_versions WHERE NOT is_deleted AND primary_type = 'HOMICIDE'
)
GROUP BY ALL
