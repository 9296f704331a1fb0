SELECT a.id, CAST(a.created_at AS DATE) AS source_day, r.pt_created_at AS replica_day, count(*)::BIGINT AS replica_rows
FROM app_users a JOIN users_replica r ON a.id = r.id
WHERE r.pt_created_at IS DISTINCT FROM CAST(a.created_at AS DATE)
GROUP BY a.id, CAST(a.created_at AS DATE), r.pt_created_at
