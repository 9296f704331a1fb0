WITH ev AS (
  SELECT DISTINCT replication_id, mapping_id, created_at, event_time, status, cols, duration_ms,
         cdc_column_max_value, replicated_record_count FROM run_events),
runs AS (
  SELECT replication_id, max(mapping_id) AS mapping_id,
         max(CASE WHEN status = 'LOADED' THEN 1 ELSE 0 END) AS loaded,
         max(CASE WHEN status = 'FAILED' THEN 1 ELSE 0 END) AS failed
  FROM ev GROUP BY replication_id),
per AS (
  SELECT mapping_id, count(*) AS runs, sum(loaded) AS loaded_runs, sum(failed) AS failed_runs,
         sum(CASE WHEN loaded = 0 AND failed = 0 THEN 1 ELSE 0 END) AS open_runs
  FROM runs GROUP BY mapping_id),
ld AS (
  SELECT mapping_id, sum(replicated_record_count) AS rows_loaded, avg(duration_ms) AS avg_duration_ms,
         max(event_time) AS last_loaded_at
  FROM ev WHERE status = 'LOADED' GROUP BY mapping_id)
SELECT m.mapping_id, coalesce(per.runs, 0)::BIGINT AS runs, coalesce(per.loaded_runs, 0)::BIGINT AS loaded_runs,
       coalesce(per.failed_runs, 0)::BIGINT AS failed_runs, coalesce(per.open_runs, 0)::BIGINT AS open_runs,
       coalesce(ld.rows_loaded, 0)::BIGINT AS rows_loaded, ld.avg_duration_ms::DOUBLE AS avg_duration_ms,
       ld.last_loaded_at
FROM table_mappings m LEFT JOIN per USING (mapping_id) LEFT JOIN ld USING (mapping_id)
