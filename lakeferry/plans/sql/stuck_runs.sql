WITH ev AS (
  SELECT DISTINCT replication_id, mapping_id, created_at, event_time, status, cols, duration_ms,
         cdc_column_max_value, replicated_record_count FROM run_events),
r AS (
  SELECT *, CASE status WHEN 'START' THEN 0 WHEN 'EXTRACTION START' THEN 1 WHEN 'EXTRACTED' THEN 2
                        WHEN 'TRANSFORMED' THEN 3 WHEN 'LOADED' THEN 4 WHEN 'FAILED' THEN 5 END AS rk
  FROM ev),
open_runs AS (
  SELECT replication_id FROM r GROUP BY replication_id
  HAVING sum(CASE WHEN status IN ('LOADED', 'FAILED') THEN 1 ELSE 0 END) = 0)
SELECT replication_id, mapping_id, created_at, status AS last_status, event_time AS last_event_time
FROM (SELECT r.*, row_number() OVER (PARTITION BY replication_id ORDER BY event_time DESC, rk DESC) AS rn
      FROM r JOIN open_runs USING (replication_id))
WHERE rn = 1
