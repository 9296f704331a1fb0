-- Per mapping: greatest parseable watermark on LOADED events, else the configured one.
WITH h AS (
  SELECT mapping_id,
         max(CASE WHEN regexp_full_match(cdc_column_max_value, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                  THEN TRY_CAST(replace(cdc_column_max_value, 'T', ' ') AS TIMESTAMP) END) AS hw
  FROM run_events WHERE status = 'LOADED' GROUP BY mapping_id),
m AS (
  SELECT mapping_id,
         CASE WHEN regexp_full_match(cdc_column_max_value, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN TRY_CAST(replace(cdc_column_max_value, 'T', ' ') AS TIMESTAMP) END AS cw
  FROM table_mappings)
SELECT m.mapping_id, coalesce(h.hw, m.cw) AS watermark,
       CASE WHEN h.hw IS NOT NULL THEN 'history' WHEN m.cw IS NOT NULL THEN 'configured' ELSE 'none' END AS origin
FROM m LEFT JOIN h USING (mapping_id)
