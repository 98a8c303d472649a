SELECT local_year, (row_number() OVER (PARTITION BY local_year ORDER BY crimes DESC, geo_id))::INT AS position,
       geo_id, crimes, crimes / sum(crimes) OVER (PARTITION BY local_year) AS share
FROM (
    SELECT year(local_ts)::INT AS local_year, geo_id, count(*) AS crimes
    FROM located_homicides
    WHERE date IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 10
