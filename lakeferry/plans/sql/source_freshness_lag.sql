WITH m AS (
  SELECT mapping_id, source_object_name FROM table_mappings
  WHERE cdc_type IN ('I', 'U') AND source_object_name IN ('app_users', 'purchases')),
w AS (SELECT mapping_id, source_object_name,
             coalesce((SELECT max(CASE WHEN regexp_full_match(e.cdc_column_max_value, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(replace(e.cdc_column_max_value, 'T', ' ') AS TIMESTAMP) END)
                       FROM run_events e WHERE e.status = 'LOADED' AND e.mapping_id = m.mapping_id),
                      (SELECT CASE WHEN regexp_full_match(t.cdc_column_max_value, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN TRY_CAST(replace(t.cdc_column_max_value, 'T', ' ') AS TIMESTAMP) END
                       FROM table_mappings t WHERE t.mapping_id = m.mapping_id)) AS watermark
      FROM m),
src AS (SELECT 'app_users' AS name, updated_at FROM app_users UNION ALL SELECT 'purchases', updated_at FROM purchases)
SELECT w.mapping_id, w.watermark,
       (SELECT max(updated_at) FROM src WHERE src.name = w.source_object_name) AS source_max,
       (SELECT count(*) FROM src WHERE src.name = w.source_object_name AND updated_at IS NOT NULL
          AND (w.watermark IS NULL OR updated_at > w.watermark))::BIGINT AS pending_rows,
       CASE WHEN w.watermark IS NULL OR (SELECT max(updated_at) FROM src WHERE src.name = w.source_object_name) IS NULL THEN NULL
            ELSE greatest(0, trunc((epoch_us((SELECT max(updated_at) FROM src WHERE src.name = w.source_object_name)) - epoch_us(w.watermark)) / 1000000)) END::BIGINT AS lag_seconds
FROM w
