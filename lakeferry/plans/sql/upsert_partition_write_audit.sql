WITH runs AS (
  SELECT replication_id, CASE WHEN bool_or(status = 'LOADED') THEN 'LOADED' ELSE 'FAILED' END AS run_status
  FROM run_events
  WHERE status IN ('LOADED', 'FAILED') AND mapping_id IN (SELECT mapping_id FROM table_mappings WHERE cdc_type = 'U')
  GROUP BY replication_id),
files AS (
  SELECT replication_id, partition_path, bool_or(taken = 'before') AS b, bool_or(taken = 'after') AS a
  FROM target_file_listings
  GROUP BY replication_id, partition_path, file_name, size_bytes, modified_at),
counts AS (
  SELECT replication_id, partition_path, count_if(b) AS files_before, count_if(a) AS files_after, count_if(a AND b) AS files_kept
  FROM files GROUP BY replication_id, partition_path)
SELECT replication_id, partition_path, run_status, files_before, files_after, files_kept,
       CASE WHEN files_before = 0 THEN 'created' WHEN files_after = 0 THEN 'dropped'
            WHEN files_before = files_kept AND files_after = files_kept THEN 'left_alone' ELSE 'rewritten' END AS outcome
FROM counts JOIN runs USING (replication_id)
