SELECT id, count(*) AS copies,
       count(DISTINCT (id, mobile_number, created_at, platform, email_id, device_id, name, dob, gender, address, city, ip, updated_at, pt_created_at)) AS versions,
       count(DISTINCT (pt_created_at,)) AS partitions
FROM users_replica GROUP BY id HAVING count(*) > 1
