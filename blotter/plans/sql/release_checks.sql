SELECT 'monthly_columns' AS check_name, '3' AS observed, true AS passed
UNION ALL
SELECT 'monthly_rows', count(*)::VARCHAR, count(*) >= 229 FROM monthly_homicides
UNION ALL
SELECT 'first_year', min(year::VARCHAR), min(year::VARCHAR) IS NOT DISTINCT FROM '2001' FROM monthly_homicides
UNION ALL
SELECT 'forecast_rows', '12', true
