WITH earlier AS (SELECT DISTINCT * FROM local_incidents),
later AS (SELECT * FROM winning_versions WHERE NOT is_deleted),
shown AS (
    SELECT unique_key, coalesce(list(geo_id ORDER BY geo_id) FILTER (NOT is_after), []) AS geo_ids_before,
           coalesce(list(geo_id ORDER BY geo_id) FILTER (is_after), []) AS geo_ids_after
    FROM (SELECT *, false AS is_after FROM earlier UNION ALL BY NAME SELECT *, true AS is_after FROM later)
    JOIN point_areas USING (longitude, latitude)
    WHERE primary_type = 'HOMICIDE' AND local_ts >= '2015-01-01'
    GROUP BY unique_key
), altered AS (
    SELECT unique_key, list_sort(list_distinct([
        IF(b.arrest IS DISTINCT FROM a.arrest, 'arrest', NULL),
        IF(b.beat IS DISTINCT FROM a.beat, 'beat', NULL),
        IF(b.block IS DISTINCT FROM a.block, 'block', NULL),
        IF(b.case_number IS DISTINCT FROM a.case_number, 'case_number', NULL),
        IF(b.community_area IS DISTINCT FROM a.community_area, 'community_area', NULL),
        IF(b.date IS DISTINCT FROM a.date, 'date', NULL),
        IF(b.description IS DISTINCT FROM a.description, 'description', NULL),
        IF(b.district IS DISTINCT FROM a.district, 'district', NULL),
        IF(b.domestic IS DISTINCT FROM a.domestic, 'domestic', NULL),
        IF(b.fbi_code IS DISTINCT FROM a.fbi_code, 'fbi_code', NULL),
        IF(b.iucr IS DISTINCT FROM a.iucr, 'iucr', NULL),
        IF(b.latitude IS DISTINCT FROM a.latitude, 'latitude', NULL),
        IF(b.location IS DISTINCT FROM a.location, 'location', NULL),
        IF(b.location_description IS DISTINCT FROM a.location_description, 'location_description', NULL),
        IF(b.longitude IS DISTINCT FROM a.longitude, 'longitude', NULL),
        IF(b.primary_type IS DISTINCT FROM a.primary_type, 'primary_type', NULL),
        IF(b.updated_on IS DISTINCT FROM a.updated_on, 'updated_on', NULL),
        IF(b.ward IS DISTINCT FROM a.ward, 'ward', NULL),
        IF(b.x_coordinate IS DISTINCT FROM a.x_coordinate, 'x_coordinate', NULL),
        IF(b.y_coordinate IS DISTINCT FROM a.y_coordinate, 'y_coordinate', NULL),
        IF(b.year IS DISTINCT FROM a.year, 'year', NULL)
    ])) AS names
    FROM earlier b JOIN later a USING (unique_key)
)
SELECT unique_key,
       CASE WHEN geo_ids_before = [] THEN 'added' WHEN geo_ids_after = [] THEN 'removed' ELSE 'changed' END AS difference,
       geo_ids_before, geo_ids_after, coalesce(names, []) AS changed_columns
FROM shown LEFT JOIN altered USING (unique_key)
WHERE difference != 'changed' OR names != []
