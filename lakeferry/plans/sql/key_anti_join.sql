SELECT r.* FROM users_replica r
WHERE NOT EXISTS (SELECT 1 FROM app_users a WHERE a.updated_at > (SELECT coalesce((SELECT max(CASE WHEN regexp_full_match(cdc_column_max_value, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(replace(cdc_column_max_value, 'T', ' ') AS TIMESTAMP) END) FROM run_events WHERE status = 'LOADED' AND mapping_id = 1), (SELECT CASE WHEN regexp_full_match(cdc_column_max_value, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(replace(cdc_column_max_value, 'T', ' ') AS TIMESTAMP) END FROM table_mappings WHERE mapping_id = 1))) AND a.id = r.id)
