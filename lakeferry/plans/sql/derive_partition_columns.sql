SELECT id, mobile_number, created_at, platform, email_id, device_id, name, dob, gender, address,
       lower(trim(city)) AS city, ip, updated_at, CAST(created_at AS DATE) AS pt_day,
       strftime(CAST(created_at AS DATE), '%Y-%m') AS pt_month
FROM app_users
