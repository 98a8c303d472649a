SELECT unique_key, change_id, is_deleted, updated_on, date, primary_type, arrest
FROM winning_versions SEMI JOIN incident_changes USING (unique_key)
