WITH marked AS (
    SELECT *, date > lag(date) OVER (PARTITION BY block ORDER BY date) + INTERVAL 72 HOUR AS after_pause
    FROM (SELECT DISTINCT unique_key, block, date, primary_type FROM incidents)
    WHERE block IS NOT NULL AND date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY block ORDER BY date) AS burst FROM marked
)
SELECT block, min(date) AS burst_start, max(date) AS burst_end, count(*) AS incidents,
       count(*) FILTER (primary_type = 'HOMICIDE') AS homicides
FROM numbered
GROUP BY block, burst
HAVING count(*) >= 2
