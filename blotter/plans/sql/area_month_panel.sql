WITH paired AS (
    SELECT geo_id, month_start::DATE AS month_start, datediff('month', local_ts, month_start) AS months_back
    FROM block_groups
    CROSS JOIN range(DATE '2015-01-01', DATE '2020-01-01', INTERVAL 1 MONTH) months(month_start)
    LEFT JOIN located_homicides USING (geo_id)
)
SELECT geo_id, month_start,
       count(*) FILTER (months_back = 0) AS crimes,
       count(*) FILTER (months_back = 1) AS previous_month,
       count(*) FILTER (months_back BETWEEN 1 AND 12) AS previous_12,
       (min(months_back) FILTER (months_back >= 1))::INT AS months_since_last
FROM paired
GROUP BY ALL
