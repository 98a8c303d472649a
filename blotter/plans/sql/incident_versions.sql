WITH standing AS (
    SELECT * FROM all_versions
    WHERE updated_on IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_key, updated_on ORDER BY change_id DESC NULLS LAST) = 1
), closed AS (
    SELECT *, lead(updated_on) OVER (PARTITION BY unique_key ORDER BY updated_on) AS valid_to FROM standing
)
SELECT unique_key, updated_on AS valid_from, valid_to, valid_to IS NULL AS is_current,
       change_id, date, primary_type, arrest, latitude, longitude
FROM closed
WHERE NOT is_deleted
