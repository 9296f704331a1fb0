SELECT replication_id, status, count(*) AS copies, list_sort(list(event_id)) AS event_ids,
       count(DISTINCT (mapping_id, created_at, event_time, cols, duration_ms, cdc_column_max_value,
                       replicated_record_count)) = 1 AS same_content
FROM run_events GROUP BY replication_id, status HAVING count(*) > 1
