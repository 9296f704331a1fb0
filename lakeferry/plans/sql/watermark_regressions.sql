WITH runs AS (
  SELECT replication_id, max(mapping_id) AS mapping_id, max(created_at) AS created_at, max(w) AS watermark
  FROM (SELECT replication_id, mapping_id, created_at,
               CASE WHEN regexp_full_match(cdc_column_max_value, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                    THEN TRY_CAST(replace(cdc_column_max_value, 'T', ' ') AS TIMESTAMP) END AS w
        FROM run_events WHERE status = 'LOADED')
  WHERE w IS NOT NULL GROUP BY replication_id),
cmp AS (
  SELECT a.replication_id, a.mapping_id, a.created_at, a.watermark,
         (SELECT max(b.watermark) FROM runs b WHERE b.mapping_id = a.mapping_id AND b.created_at < a.created_at)
           AS previous_max
  FROM runs a)
SELECT * FROM cmp WHERE watermark < previous_max
