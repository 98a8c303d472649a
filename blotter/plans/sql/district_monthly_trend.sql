WITH counted AS (
    SELECT district, date_trunc('month', local_ts) AS month_start, count(*) AS found
    FROM homicide_rows
    WHERE district IS NOT NULL AND local_ts >= '2001-01-01' AND local_ts < '2020-04-01'
    GROUP BY ALL
), series AS (
    SELECT district, month_start::DATE AS month_start, coalesce(found, 0) AS crimes
    FROM (SELECT DISTINCT district FROM counted)
    CROSS JOIN range(DATE '2001-01-01', DATE '2020-04-01', INTERVAL 1 MONTH) months(month_start)
    LEFT JOIN counted USING (district, month_start)
)
SELECT *,
       CASE WHEN month_start >= '2001-12-01' THEN sum(crimes) OVER (in_order ROWS 11 PRECEDING)
       END::BIGINT AS trailing_12,
       lag(crimes, 12) OVER in_order AS year_before,
       (crimes - year_before) / nullif(year_before, 0) AS change
FROM series
WINDOW in_order AS (PARTITION BY district ORDER BY month_start)
