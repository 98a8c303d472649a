SELECT profile.geo_id, blockgroup_geom, profile.* EXCLUDE (geo_id)
FROM block_groups LEFT JOIN area_profiles profile ON profile.geo_id = block_groups.geo_id
