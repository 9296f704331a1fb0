WITH ev AS (
  SELECT DISTINCT replication_id, mapping_id, created_at, event_time, status, cols, duration_ms,
         cdc_column_max_value, replicated_record_count FROM run_events),
r AS (
  SELECT replication_id, max(mapping_id) AS mapping_id, max(duration_ms) AS duration_ms,
         max(replicated_record_count) AS n
  FROM ev WHERE status = 'LOADED' AND duration_ms IS NOT NULL GROUP BY replication_id)
SELECT mapping_id, count(*) AS loaded_runs, coalesce(sum(n), 0)::BIGINT AS rows_loaded,
       sum(duration_ms) / 1000.0 AS seconds_loaded,
       CASE WHEN sum(duration_ms) > 0 THEN coalesce(sum(n), 0) / (sum(duration_ms) / 1000.0) END AS rows_per_second
FROM r GROUP BY mapping_id
