SELECT column_name, value, column_name || '_' || value AS feature,
       row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS position, count(*) AS row_count
FROM (
    UNPIVOT incidents ON block, iucr, primary_type, description, location_description, fbi_code
    INTO NAME column_name VALUE value
)
GROUP BY column_name, value
