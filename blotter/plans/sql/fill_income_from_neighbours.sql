WITH RECURSIVE filled(geo_id, income, filled_round) USING KEY (geo_id) AS (
    SELECT geo_id, income, 0 FROM area_figures WHERE income IS NOT NULL
    UNION ALL
    SELECT pair.geo_id, avg(donor.income), max(donor.filled_round) + 1
    FROM neighbour_pairs pair JOIN recurring.filled donor ON donor.geo_id = pair.neighbour_id
    WHERE pair.geo_id NOT IN (SELECT geo_id FROM recurring.filled)
    GROUP BY pair.geo_id
)
SELECT geo_id, income, filled_round FROM block_groups LEFT JOIN filled USING (geo_id)
