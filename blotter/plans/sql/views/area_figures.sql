-- Every block group with its homicides of 2015 through 2019 and its largest finite census figures.
WITH counted AS (
    SELECT geo_id, count(*) AS crimes FROM located_homicides WHERE year(local_ts) BETWEEN 2015 AND 2019 GROUP BY geo_id
), census AS (
    SELECT geo_id, max(total_pop) FILTER (isfinite(total_pop)) AS population,
           max(income_per_capita) FILTER (isfinite(income_per_capita)) AS income
    FROM area_profiles
    GROUP BY geo_id
)
SELECT geo_id, coalesce(crimes, 0) AS crimes, population, income
FROM block_groups LEFT JOIN counted USING (geo_id) LEFT JOIN census USING (geo_id)
