SELECT line_id, f[1]::BIGINT AS unique_key, f[2] AS case_number, f[3]::TIMESTAMP AS date, f[4] AS block, f[5] AS iucr,
       f[6] AS primary_type, f[7] AS description, f[8] AS location_description, f[9]::BOOLEAN AS arrest,
       f[10]::BOOLEAN AS domestic, f[11]::INT AS beat, f[12]::INT AS district, f[13]::INT AS ward,
       f[14]::INT AS community_area, f[15] AS fbi_code, f[16]::DOUBLE AS x_coordinate, f[17]::DOUBLE AS y_coordinate,
       f[18]::INT AS year, f[19]::TIMESTAMP AS updated_on, f[20]::DOUBLE AS latitude, f[21]::DOUBLE AS longitude,
       f[22] AS location
FROM judged_lines
WHERE outcome = 'accepted'
