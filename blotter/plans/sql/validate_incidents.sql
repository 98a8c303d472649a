SELECT rule, failed_rows, total_rows
FROM (
    SELECT count(*) AS total_rows,
           count(*) - count(DISTINCT unique_key) AS repeated,
           count(*) - count(date) AS no_date,
           count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS no_point,
           count(latitude + longitude) FILTER (
               abs(latitude) > 90 OR abs(longitude) > 180 OR latitude = 0 AND longitude = 0
           ) AS bad_point,
           count(date) FILTER (year IS DISTINCT FROM year(local_ts)) AS year_mismatch,
           count(*) FILTER (updated_on < date) AS updated_before_date,
           count(*) FILTER (
               coalesce(primary_type, '') = '' OR primary_type GLOB '*[a-z]*' OR primary_type != trim(primary_type, ' ')
           ) AS odd_type
    FROM local_incidents
) UNPIVOT (failed_rows FOR rule IN (COLUMNS(* EXCLUDE total_rows)))
