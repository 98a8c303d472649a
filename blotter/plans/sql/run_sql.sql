SELECT primary_type, year, count(*) AS incidents, count(*) FILTER (arrest) AS arrests, max(updated_on) AS last_update,
       (SELECT count(*) FROM block_groups) AS block_groups,
       (SELECT count(*) FROM block_groups SEMI JOIN area_profiles USING (geo_id)) AS profiled_areas
FROM incidents
GROUP BY primary_type, year
