WITH k AS (SELECT id FROM purchases UNION SELECT id FROM purchase_log),
per AS (
  SELECT k.id,
         EXISTS (SELECT 1 FROM purchases p WHERE p.id = k.id) AS in_src,
         EXISTS (SELECT 1 FROM purchase_log l WHERE l.id = k.id) AS in_log,
         EXISTS (SELECT 1 FROM purchases p JOIN purchase_log l ON p.id = l.id WHERE p.id = k.id AND p.id IS NOT DISTINCT FROM l.id AND p.mobile_number IS NOT DISTINCT FROM l.mobile_number AND p.transaction_id IS NOT DISTINCT FROM l.transaction_id AND p.created_at IS NOT DISTINCT FROM l.created_at AND p.platform IS NOT DISTINCT FROM l.platform AND p.course_id_purchased IS NOT DISTINCT FROM l.course_id_purchased AND p.gateway IS NOT DISTINCT FROM l.gateway AND p.bank_id IS NOT DISTINCT FROM l.bank_id AND p.payment_method IS NOT DISTINCT FROM l.payment_method AND p.status_id IS NOT DISTINCT FROM l.status_id AND p.ip IS NOT DISTINCT FROM l.ip AND p.updated_at IS NOT DISTINCT FROM l.updated_at) AS has_equal
  FROM k)
SELECT per.id,
       CASE WHEN NOT in_log THEN 'missing' WHEN NOT in_src THEN 'extra' ELSE 'differs' END AS status,
       coalesce((SELECT p.updated_at > (SELECT coalesce((SELECT max(CASE WHEN regexp_full_match(cdc_column_max_value, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(replace(cdc_column_max_value, 'T', ' ') AS TIMESTAMP) END) FROM run_events WHERE status = 'LOADED' AND mapping_id = 2), (SELECT CASE WHEN regexp_full_match(cdc_column_max_value, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(replace(cdc_column_max_value, 'T', ' ') AS TIMESTAMP) END FROM table_mappings WHERE mapping_id = 2))) FROM purchases p WHERE p.id = per.id), false) AS pending
FROM per WHERE NOT has_equal
