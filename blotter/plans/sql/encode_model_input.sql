WITH categories AS (
    SELECT *, unnest([1, 2, 3, 4]) AS part, unnest([geo_id, dow, month, hours]) AS value FROM hourly_homicides
), numbered AS (
    SELECT *, (dense_rank() OVER (ORDER BY part, value) - 1)::INT AS slot FROM categories
)
SELECT geo_id, dates, hours, crimes, list(slot ORDER BY slot) AS slots, (SELECT max(slot) + 1 FROM numbered) AS width
FROM numbered
GROUP BY geo_id, dates, hours, crimes
