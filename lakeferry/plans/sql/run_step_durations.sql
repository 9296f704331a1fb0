WITH ev AS (
  SELECT DISTINCT replication_id, mapping_id, created_at, event_time, status, cols, duration_ms,
         cdc_column_max_value, replicated_record_count FROM run_events),
t AS (
  SELECT replication_id, max(mapping_id) AS mapping_id,
         min(CASE WHEN status = 'START' THEN event_time END) AS t0,
         min(CASE WHEN status = 'EXTRACTED' THEN event_time END) AS t1,
         min(CASE WHEN status = 'TRANSFORMED' THEN event_time END) AS t2,
         min(CASE WHEN status = 'LOADED' THEN event_time END) AS t3
  FROM ev GROUP BY replication_id)
SELECT replication_id, mapping_id,
       trunc((epoch_us(t1) - epoch_us(t0)) / 1000)::BIGINT AS extract_ms,
       trunc((epoch_us(t2) - epoch_us(t1)) / 1000)::BIGINT AS transform_ms,
       trunc((epoch_us(t3) - epoch_us(t2)) / 1000)::BIGINT AS load_ms,
       trunc((epoch_us(t3) - epoch_us(t0)) / 1000)::BIGINT AS total_ms
FROM t WHERE t0 IS NOT NULL AND t1 IS NOT NULL AND t2 IS NOT NULL AND t3 IS NOT NULL
