WITH years AS (SELECT range::INT AS local_year FROM range(2004, 2020)),
panel AS (
    SELECT local_year, geo_id, count(*) FILTER (year(local_ts) = local_year) AS crimes,
           count(*) FILTER (local_year - year(local_ts) BETWEEN 1 AND 3) AS past
    FROM years CROSS JOIN shape_boxes LEFT JOIN located_homicides USING (geo_id)
    GROUP BY local_year, geo_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY local_year ORDER BY past DESC, geo_id) AS by_past,
           row_number() OVER (PARTITION BY local_year ORDER BY crimes DESC) AS by_hindsight
    FROM panel
), shares AS (
    SELECT "percent", ((SELECT count(*) FROM shape_boxes) * "percent" + 99) // 100 AS areas
    FROM (VALUES (1), (5), (10), (25)) percents("percent")
), sums AS (
    SELECT local_year, "percent", areas, coalesce(sum(crimes) FILTER (by_past <= areas), 0)::BIGINT AS hits,
           coalesce(sum(crimes) FILTER (by_hindsight <= areas), 0)::BIGINT AS best_hits,
           coalesce(sum(crimes), 0)::BIGINT AS crimes
    FROM years CROSS JOIN shares LEFT JOIN ranked USING (local_year)
    GROUP BY local_year, "percent", areas
)
SELECT *, hits / nullif(crimes, 0) AS hit_rate FROM sums
