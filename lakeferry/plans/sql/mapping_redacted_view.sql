SELECT * EXCLUDE (source_password, target_password) FROM table_mappings
