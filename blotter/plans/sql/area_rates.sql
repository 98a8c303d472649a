SELECT geo_id, crimes, population, CASE WHEN population > 0 THEN crimes / 5 / population * 100000 END AS annual_rate
FROM area_figures
