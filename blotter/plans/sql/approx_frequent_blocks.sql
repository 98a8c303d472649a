SELECT district, block, count(*) AS estimate, (sum(count(*)) OVER (PARTITION BY district))::BIGINT AS district_rows
FROM incidents
WHERE district IS NOT NULL AND block IS NOT NULL
GROUP BY district, block
QUALIFY estimate * 100 >= district_rows
