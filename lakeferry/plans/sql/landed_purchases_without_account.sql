WITH mark AS (SELECT coalesce(
    (SELECT max(CASE WHEN regexp_full_match(cdc_column_max_value, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                     THEN TRY_CAST(replace(cdc_column_max_value, 'T', ' ') AS TIMESTAMP) END)
     FROM run_events WHERE status = 'LOADED' AND mapping_id = 1),
    (SELECT CASE WHEN regexp_full_match(cdc_column_max_value, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                 THEN TRY_CAST(replace(cdc_column_max_value, 'T', ' ') AS TIMESTAMP) END
     FROM table_mappings WHERE mapping_id = 1)) AS w),
buyers AS (
  SELECT mobile_number, count(DISTINCT id) AS purchases FROM purchase_log WHERE mobile_number IS NOT NULL GROUP BY ALL)
SELECT mobile_number, purchases,
       CASE WHEN EXISTS (SELECT 1 FROM app_users u, mark WHERE u.mobile_number = b.mobile_number AND u.updated_at > w) THEN 'waiting'
            WHEN EXISTS (SELECT 1 FROM app_users u WHERE u.mobile_number = b.mobile_number) THEN 'missed'
            ELSE 'no_account' END AS cause
FROM buyers b
WHERE NOT EXISTS (SELECT 1 FROM users_replica r WHERE r.mobile_number = b.mobile_number)
