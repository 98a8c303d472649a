WITH typed AS (
    SELECT zoom, floor(longitude * 2 ^ zoom)::INT AS cell_x, floor(latitude * 2 ^ zoom)::INT AS cell_y,
           primary_type, count(*) AS found
    FROM incidents, (VALUES (6), (8), (10)) zooms(zoom)
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY ALL
)
SELECT zoom, cell_x, cell_y, sum(found)::BIGINT AS incidents,
       sum(if(primary_type = 'HOMICIDE', found, 0))::BIGINT AS homicides,
       first(primary_type ORDER BY found DESC, primary_type) FILTER (primary_type IS NOT NULL) AS top_type
FROM typed
GROUP BY ALL
