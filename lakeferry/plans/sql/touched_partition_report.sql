WITH b AS (SELECT id, CAST(created_at AS DATE) AS pt_created_at FROM app_users WHERE updated_at > (SELECT coalesce((SELECT max(CASE WHEN regexp_full_match(cdc_column_max_value, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(replace(cdc_column_max_value, 'T', ' ') AS TIMESTAMP) END) FROM run_events WHERE status = 'LOADED' AND mapping_id = 1), (SELECT CASE WHEN regexp_full_match(cdc_column_max_value, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(replace(cdc_column_max_value, 'T', ' ') AS TIMESTAMP) END FROM table_mappings WHERE mapping_id = 1)))),
known AS (SELECT DISTINCT id FROM users_replica),
per AS (SELECT b.pt_created_at, count(*) AS batch_rows, count(k.id) AS batch_known_ids
        FROM b LEFT JOIN known k ON b.id = k.id GROUP BY b.pt_created_at),
rep AS (SELECT pt_created_at, count(*) AS n FROM users_replica GROUP BY pt_created_at)
SELECT per.pt_created_at, per.batch_rows::BIGINT AS batch_rows, per.batch_known_ids::BIGINT AS batch_known_ids,
       (per.batch_rows - per.batch_known_ids)::BIGINT AS batch_new_ids, coalesce(rep.n, 0)::BIGINT AS replica_rows
FROM per LEFT JOIN rep ON per.pt_created_at IS NOT DISTINCT FROM rep.pt_created_at
