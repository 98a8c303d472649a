SELECT geo_id, crimes, population,
       crimes / 5 / population * 100000 AS annual_rate,
       sum(crimes) OVER county / 5 / sum(population) OVER county * 100000 AS county_rate,
       (annual_rate * population + county_rate * 1000) / (population + 1000) AS steadied_rate
FROM area_figures
WHERE population > 0
WINDOW county AS (PARTITION BY left(geo_id, 5))
