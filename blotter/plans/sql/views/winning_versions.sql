SELECT *, timezone('US/Central', timezone('UTC', date)) AS local_ts
FROM all_versions
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY updated_on DESC NULLS LAST, change_id DESC NULLS LAST) = 1
