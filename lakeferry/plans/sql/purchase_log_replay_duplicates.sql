SELECT id, mobile_number, transaction_id, created_at, platform, course_id_purchased, gateway, bank_id, payment_method, status_id, ip, updated_at, count(*) AS copies FROM purchase_log GROUP BY ALL HAVING count(*) > 1
