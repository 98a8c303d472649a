WITH ranked AS (
    SELECT *, (10 * (row_number() OVER (ORDER BY income, geo_id) - 1) // count(*) OVER () + 1)::INT AS decile
    FROM area_figures
    WHERE income IS NOT NULL AND population > 0
)
SELECT decile, count(*) AS areas, min(income) AS min_income, max(income) AS max_income,
       sum(ranked.population) AS population, sum(ranked.crimes)::BIGINT AS crimes,
       sum(ranked.crimes) / 5 / sum(ranked.population) * 100000 AS annual_rate
FROM ranked
GROUP BY decile
