WITH s AS (SELECT CAST(created_at AS DATE) AS day, count(*) AS n, sum(id)::DECIMAL(38,0) AS t FROM app_users GROUP BY 1),
r AS (SELECT pt_created_at AS day, count(*) AS n, sum(id)::DECIMAL(38,0) AS t FROM users_replica GROUP BY 1)
SELECT coalesce(s.day, r.day) AS day, coalesce(s.n, 0)::BIGINT AS source_rows,
       coalesce(s.t, 0)::DECIMAL(38,0) AS source_id_sum, coalesce(r.n, 0)::BIGINT AS replica_rows,
       coalesce(r.t, 0)::DECIMAL(38,0) AS replica_id_sum,
       coalesce(s.n, 0) = coalesce(r.n, 0) AND coalesce(s.t, 0) = coalesce(r.t, 0) AS agree
FROM s FULL OUTER JOIN r ON s.day IS NOT DISTINCT FROM r.day
