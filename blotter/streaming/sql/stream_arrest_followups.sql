SELECT notice.change_id, notice.unique_key, notice.published_at, min(later.published_at) AS arrest_published_at
FROM incident_changes notice
LEFT JOIN (SELECT * FROM incident_changes WHERE arrest AND NOT is_deleted) later
    ON later.unique_key = notice.unique_key
    AND later.published_at > notice.published_at
    AND later.published_at <= notice.published_at + INTERVAL 720 HOUR
WHERE NOT notice.is_deleted AND notice.primary_type = 'HOMICIDE' AND NOT notice.arrest
GROUP BY ALL
