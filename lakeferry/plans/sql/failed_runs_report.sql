WITH ev AS (
  SELECT DISTINCT replication_id, mapping_id, created_at, event_time, status, cols, duration_ms,
         cdc_column_max_value, replicated_record_count FROM run_events),
r AS (
  SELECT *, CASE status WHEN 'START' THEN 0 WHEN 'EXTRACTION START' THEN 1 WHEN 'EXTRACTED' THEN 2
                        WHEN 'TRANSFORMED' THEN 3 WHEN 'LOADED' THEN 4 WHEN 'FAILED' THEN 5 END AS rk
  FROM ev),
f AS (
  SELECT replication_id, mapping_id, created_at, event_time AS failed_at, cdc_column_max_value AS reported_watermark,
         replicated_record_count
  FROM (SELECT *, row_number() OVER (PARTITION BY replication_id ORDER BY event_time DESC) AS rn
        FROM r WHERE status = 'FAILED') WHERE rn = 1),
s AS (
  SELECT replication_id, status AS last_step FROM (
    SELECT replication_id, status,
           row_number() OVER (PARTITION BY replication_id ORDER BY event_time DESC, rk DESC) AS rn
    FROM r WHERE status <> 'FAILED') WHERE rn = 1)
SELECT f.replication_id, f.mapping_id, f.created_at, f.failed_at, s.last_step, f.reported_watermark,
       f.replicated_record_count
FROM f LEFT JOIN s USING (replication_id)
