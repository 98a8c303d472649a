WITH settled AS (
    SELECT geo_id, measure, max(value) AS value
    FROM (UNPIVOT area_profiles ON COLUMNS(* EXCLUDE geo_id) INTO NAME measure VALUE value)
    WHERE isfinite(value)
    GROUP BY ALL
), ranked AS (
    SELECT measure, value, crimes,
           rank() OVER (PARTITION BY measure ORDER BY value) + count(*) OVER (PARTITION BY measure, value) / 2 AS x,
           rank() OVER (PARTITION BY measure ORDER BY crimes) + count(*) OVER (PARTITION BY measure, crimes) / 2 AS y
    FROM settled JOIN area_figures USING (geo_id) JOIN shape_boxes USING (geo_id)
), correlated AS (
    SELECT measure, count(*) AS areas, min(value) < max(value) AND min(crimes) < max(crimes) AS both_vary,
           corr(value, crimes) AS pearson, corr(x, y) AS spearman
    FROM ranked
    GROUP BY measure
)
SELECT column_name AS measure, coalesce(areas, 0) AS areas,
       CASE WHEN both_vary THEN pearson END AS pearson, CASE WHEN both_vary THEN spearman END AS spearman
FROM (DESCRIBE area_profiles) LEFT JOIN correlated ON correlated.measure = column_name
WHERE column_name != 'geo_id'
