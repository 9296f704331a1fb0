WITH ev AS (
  SELECT DISTINCT replication_id, mapping_id, created_at, event_time, status, cols, duration_ms,
         cdc_column_max_value, replicated_record_count FROM run_events)
SELECT mapping_id, CAST(event_time AS DATE) AS day, count(DISTINCT replication_id) AS loaded_runs,
       coalesce(sum(replicated_record_count), 0)::BIGINT AS rows_loaded
FROM ev WHERE status = 'LOADED' GROUP BY ALL
