-- Each export line with its unquoted fields `f` and its outcome.
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),){22}') THEN [
               nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)
           ] END AS f
    FROM incident_lines
), checked AS (
    SELECT *, f[1] IS NOT NULL AND list_bool_and(flatten([
               [f[1] SIMILAR TO '-?\d+' AND try_cast(f[1] AS BIGINT) IS NOT NULL],
               [v IS NULL OR v SIMILAR TO '-?\d+' AND try_cast(v AS INT) IS NOT NULL
                FOR v IN list_select(f, [11, 12, 13, 14, 18])],
               [v SIMILAR TO '-?\d+(\.\d+)?([eE][-+]?\d+)?' AND isfinite(try_cast(v AS DOUBLE))
                FOR v IN list_select(f, [16, 17, 20, 21])],
               [v IN ('true', 'false') FOR v IN list_select(f, [9, 10])],
               [v IS NULL OR v IS NOT DISTINCT FROM strftime(try_cast(v[:19] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S UTC')
                FOR v IN list_select(f, [3, 19])]
           ])) AS well_formed
    FROM split
)
SELECT line_id, file_name, f,
       CASE WHEN coalesce(line, '') IN ('', 'unique_key,case_number,date,block,iucr,primary_type,description,'
                || 'location_description,arrest,domestic,beat,district,ward,community_area,fbi_code,'
                || 'x_coordinate,y_coordinate,year,updated_on,latitude,longitude,location') THEN 'skipped'
            WHEN well_formed THEN 'accepted'
            ELSE 'rejected' END AS outcome
FROM checked
