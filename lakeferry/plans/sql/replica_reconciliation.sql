WITH k AS (SELECT id FROM app_users UNION SELECT id FROM users_replica),
per AS (
  SELECT k.id,
         EXISTS (SELECT 1 FROM app_users a WHERE a.id = k.id) AS in_source,
         (SELECT count(*) FROM users_replica r WHERE r.id = k.id) AS replica_rows,
         EXISTS (SELECT 1 FROM app_users a JOIN users_replica r ON a.id = r.id
                 WHERE a.id = k.id AND a.id IS NOT DISTINCT FROM r.id AND a.mobile_number IS NOT DISTINCT FROM r.mobile_number AND a.created_at IS NOT DISTINCT FROM r.created_at AND a.platform IS NOT DISTINCT FROM r.platform AND a.email_id IS NOT DISTINCT FROM r.email_id AND a.device_id IS NOT DISTINCT FROM r.device_id AND a.name IS NOT DISTINCT FROM r.name AND a.dob IS NOT DISTINCT FROM r.dob AND a.gender IS NOT DISTINCT FROM r.gender AND a.address IS NOT DISTINCT FROM r.address AND a.city IS NOT DISTINCT FROM r.city AND a.ip IS NOT DISTINCT FROM r.ip AND a.updated_at IS NOT DISTINCT FROM r.updated_at) AS has_equal
  FROM k)
SELECT id,
       CASE WHEN replica_rows = 0 THEN 'missing' WHEN NOT in_source THEN 'extra'
            WHEN NOT has_equal THEN 'changed' WHEN replica_rows > 1 THEN 'duplicated' END AS status,
       replica_rows::BIGINT AS replica_rows
FROM per
WHERE replica_rows = 0 OR NOT in_source OR NOT has_equal OR replica_rows > 1
