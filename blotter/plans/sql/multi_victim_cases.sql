SELECT case_number, count(DISTINCT unique_key) AS victims, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT block) AS blocks, coalesce(bool_or(arrest), false) AS any_arrest,
       list(DISTINCT unique_key ORDER BY unique_key) AS unique_keys
FROM homicide_rows
WHERE case_number IS NOT NULL
GROUP BY case_number
HAVING victims >= 2
