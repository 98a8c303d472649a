SELECT *, false AS is_deleted FROM incidents
UNION BY NAME
SELECT * EXCLUDE (published_at) FROM incident_changes
