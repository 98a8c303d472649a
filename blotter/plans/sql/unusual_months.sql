WITH counted AS (
    SELECT district, date_trunc('month', local_ts)::DATE AS month_start, count(*) AS crimes
    FROM homicide_rows
    WHERE district IS NOT NULL AND local_ts < '2020-04-01'
    GROUP BY ALL
)
SELECT own.*,
       coalesce(sum(earlier.crimes), 0) / 5 AS usual,
       2 * (sqrt(own.crimes + 3 / 8) - sqrt(usual + 3 / 8)) AS score
FROM counted own
LEFT JOIN counted earlier
    ON earlier.district = own.district
    AND date_diff('month', earlier.month_start, own.month_start) IN (12, 24, 36, 48, 60)
WHERE own.month_start >= '2006-01-01'
GROUP BY own.district, own.month_start, own.crimes
HAVING score >= 2
