SELECT * EXCLUDE (change_id, is_deleted, local_ts) FROM winning_versions WHERE NOT is_deleted
