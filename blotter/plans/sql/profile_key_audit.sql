WITH counted AS (
    SELECT geo_id, count(*) AS profile_rows, count(DISTINCT profile) AS distinct_profiles
    FROM area_profiles profile
    GROUP BY geo_id
), disputed AS (
    SELECT geo_id, measure
    FROM area_profiles UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE geo_id)))
    GROUP BY ALL
    HAVING count(DISTINCT [value]) > 1
)
SELECT geo_id, block_groups.geo_id IS NOT NULL AS in_map, coalesce(profile_rows, 0) AS profile_rows,
       coalesce(distinct_profiles, 0) AS distinct_profiles, coalesce(differing, []) AS differing
FROM block_groups
FULL JOIN counted USING (geo_id)
LEFT JOIN (SELECT geo_id, list(measure ORDER BY measure) AS differing FROM disputed GROUP BY geo_id) USING (geo_id)
