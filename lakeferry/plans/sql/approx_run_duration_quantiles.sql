-- Exact quantiles (nearest rank, lower) as the reference point for the approximate report.
WITH ev AS (
  SELECT DISTINCT replication_id, mapping_id, created_at, event_time, status, cols, duration_ms,
         cdc_column_max_value, replicated_record_count FROM run_events),
d AS (
  SELECT replication_id, max(mapping_id) AS mapping_id, max(duration_ms) AS duration_ms
  FROM ev WHERE status = 'LOADED' AND duration_ms IS NOT NULL GROUP BY replication_id)
SELECT mapping_id, count(*) AS loaded_runs,
       quantile_disc(duration_ms, 0.5)::BIGINT AS p50_ms, quantile_disc(duration_ms, 0.95)::BIGINT AS p95_ms
FROM d GROUP BY mapping_id
