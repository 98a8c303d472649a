SELECT level, left(geo_id, digits) AS code, count(*) AS areas, sum(area.crimes)::BIGINT AS crimes,
       sum(area.population) AS population,
       CASE WHEN sum(area.population) > 0 THEN sum(area.crimes) / 5 / sum(area.population) * 100000 END AS annual_rate,
       weighted_avg(income, CASE WHEN area.population > 0 THEN area.population END) AS income_per_capita
FROM area_figures area, (VALUES ('state', 2), ('county', 5), ('tract', 11)) levels(level, digits)
GROUP BY level, code
