SELECT p.id, max_by(u.id, (u.created_at, u.id)) AS account_id, count(u.id) AS candidates
FROM purchases p LEFT JOIN app_users u ON u.mobile_number = p.mobile_number AND u.created_at <= p.created_at
GROUP BY p.id
