SELECT district,
       count(*) FILTER (year(local_ts) = 2020) AS this_year,
       count(*) FILTER (year(local_ts) = 2019) AS last_year,
       count(*) FILTER (year(local_ts) < 2020) / 5 AS usual,
       (this_year - last_year) / nullif(last_year, 0) AS change
FROM homicide_rows
WHERE year(local_ts) BETWEEN 2015 AND 2020 AND strftime(local_ts, '%m-%d') <= '03-31'
GROUP BY district
