SELECT geo_id, date::DATE - days_back::INT AS window_start, count(DISTINCT unique_key) AS crimes, max(date) AS last_date
FROM located_homicides, range(7) windows(days_back)
WHERE date IS NOT NULL
GROUP BY geo_id, window_start
HAVING crimes >= 3
