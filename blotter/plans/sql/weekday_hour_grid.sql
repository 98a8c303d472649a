WITH recent AS (SELECT * FROM homicide_rows WHERE local_ts >= '2015-01-01'),
week AS (
    SELECT dayname(moment) AS day, hour(moment)::INT AS hour
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-08', INTERVAL 1 HOUR) any_week(moment)
), counted AS (
    SELECT districts.district, day, hour, count(unique_key) AS crimes, count(*) FILTER (arrest) AS arrests
    FROM (SELECT DISTINCT district FROM recent) districts
    CROSS JOIN week
    LEFT JOIN recent
        ON recent.district IS NOT DISTINCT FROM districts.district AND dayname(local_ts) = day AND hour(local_ts) = hour
    GROUP BY ALL
)
SELECT *, crimes / sum(crimes) OVER (PARTITION BY district) AS share FROM counted
