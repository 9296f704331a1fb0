WITH single AS (SELECT id FROM users_replica GROUP BY id HAVING count(*) = 1),
pairs AS (
  SELECT (a.mobile_number IS DISTINCT FROM r.mobile_number) AS d_mobile_number, (a.created_at IS DISTINCT FROM r.created_at) AS d_created_at, (a.platform IS DISTINCT FROM r.platform) AS d_platform, (a.email_id IS DISTINCT FROM r.email_id) AS d_email_id, (a.device_id IS DISTINCT FROM r.device_id) AS d_device_id, (a.name IS DISTINCT FROM r.name) AS d_name, (a.dob IS DISTINCT FROM r.dob) AS d_dob, (a.gender IS DISTINCT FROM r.gender) AS d_gender, (a.address IS DISTINCT FROM r.address) AS d_address, (a.city IS DISTINCT FROM r.city) AS d_city, (a.ip IS DISTINCT FROM r.ip) AS d_ip, (a.updated_at IS DISTINCT FROM r.updated_at) AS d_updated_at
  FROM app_users a JOIN single s ON a.id = s.id JOIN users_replica r ON r.id = a.id
  WHERE NOT (a.id IS NOT DISTINCT FROM r.id AND a.mobile_number IS NOT DISTINCT FROM r.mobile_number AND a.created_at IS NOT DISTINCT FROM r.created_at AND a.platform IS NOT DISTINCT FROM r.platform AND a.email_id IS NOT DISTINCT FROM r.email_id AND a.device_id IS NOT DISTINCT FROM r.device_id AND a.name IS NOT DISTINCT FROM r.name AND a.dob IS NOT DISTINCT FROM r.dob AND a.gender IS NOT DISTINCT FROM r.gender AND a.address IS NOT DISTINCT FROM r.address AND a.city IS NOT DISTINCT FROM r.city AND a.ip IS NOT DISTINCT FROM r.ip AND a.updated_at IS NOT DISTINCT FROM r.updated_at))
SELECT 'mobile_number' AS column_name, count(*) FILTER (WHERE d_mobile_number)::BIGINT AS changed_ids FROM pairs
UNION ALL
SELECT 'created_at' AS column_name, count(*) FILTER (WHERE d_created_at)::BIGINT AS changed_ids FROM pairs
UNION ALL
SELECT 'platform' AS column_name, count(*) FILTER (WHERE d_platform)::BIGINT AS changed_ids FROM pairs
UNION ALL
SELECT 'email_id' AS column_name, count(*) FILTER (WHERE d_email_id)::BIGINT AS changed_ids FROM pairs
UNION ALL
SELECT 'device_id' AS column_name, count(*) FILTER (WHERE d_device_id)::BIGINT AS changed_ids FROM pairs
UNION ALL
SELECT 'name' AS column_name, count(*) FILTER (WHERE d_name)::BIGINT AS changed_ids FROM pairs
UNION ALL
SELECT 'dob' AS column_name, count(*) FILTER (WHERE d_dob)::BIGINT AS changed_ids FROM pairs
UNION ALL
SELECT 'gender' AS column_name, count(*) FILTER (WHERE d_gender)::BIGINT AS changed_ids FROM pairs
UNION ALL
SELECT 'address' AS column_name, count(*) FILTER (WHERE d_address)::BIGINT AS changed_ids FROM pairs
UNION ALL
SELECT 'city' AS column_name, count(*) FILTER (WHERE d_city)::BIGINT AS changed_ids FROM pairs
UNION ALL
SELECT 'ip' AS column_name, count(*) FILTER (WHERE d_ip)::BIGINT AS changed_ids FROM pairs
UNION ALL
SELECT 'updated_at' AS column_name, count(*) FILTER (WHERE d_updated_at)::BIGINT AS changed_ids FROM pairs
