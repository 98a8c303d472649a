-- One row per ring of a readable shape; `points` is a list of [x, y].
WITH tidied AS (
    SELECT geo_id,
           trim(regexp_replace(regexp_replace(upper(blockgroup_geom), '\s+', ' ', 'g'),
                               ' ?([(),]) ?', '\1', 'g')) AS wkt,
           '[-+]?(\d+\.?\d*|\.\d+)(E[-+]?\d+)?' AS number
    FROM block_groups
), outlined AS (
    SELECT geo_id, wkt,
           regexp_replace(regexp_replace(wkt, number || ' ' || number, 'p', 'g'), '\(p(,p)*\)', 'r', 'g') AS outline
    FROM tidied
), listed AS (
    SELECT geo_id, len(regexp_extract_all(outline, '\(r')) AS polygons,
           unnest(regexp_extract_all(wkt, '\(([^()]+)\)', 1)) AS ring
    FROM outlined
    WHERE regexp_full_match(outline, 'POLYGON\(r(,r)*\)|MULTIPOLYGON\(\(r(,r)*\)(,\(r(,r)*\))*\)')
), parsed AS (
    SELECT geo_id, polygons, [string_split(point, ' ')::DOUBLE[] FOR point IN string_split(ring, ',')] AS points
    FROM listed
)
SELECT * FROM parsed
QUALIFY bool_and(
    len(points) >= 4 AND points[1] = points[-1] AND list_bool_and([isfinite(n) FOR n IN flatten(points)])
) OVER (PARTITION BY geo_id)
